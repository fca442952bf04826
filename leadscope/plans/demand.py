"""Interest, folders and sales of every model, to see where interest doesn't become sales."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import model_from_rules
from ..functions.time import local_midnight_utc
from ..operators.relational import pct
from ..sources import tables
from ..sources.brands import brand_columns, load_rules
from .folders import current_folders_where
from .leads import DEFAULT_END, DEFAULT_START
from .periods import as_date, check_period
from .sales import clean_sales


def model_demand(profiles: DataFrame, folders: DataFrame, sales: DataFrame, settings: DataFrame, rules: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per brand and canonical model: customers who asked for it, folders and sales in a period of local dates.

    The brand's rules name the models of all three alike.  They run once for
    each different text of a customer, and once for each text of a folder or sale.
    """
    start, end = as_date(start), as_date(end)
    check_period(start, end)
    brands, rule_lists = brand_columns(settings, "brand", "lead_zone"), load_rules(rules)
    named = lambda text: model_from_rules(text, "brand", rule_lists).alias("modelo")
    in_period = F.col("fecha").between(F.lit(start), F.lit(end))

    created, zone = F.col("_created_at"), F.col("lead_zone")
    near = created.between(F.lit(str(start - timedelta(days=1))).cast("timestamp"), F.lit(str(end + timedelta(days=2))).cast("timestamp"))  # in any zone, for the scan
    asked = profiles.where(near & F.col("gochat_users_ns").isNotNull()).drop("brand").join(brands, "dataset").where(
        (created >= local_midnight_utc(F.lit(start), zone)) & (created < local_midnight_utc(F.lit(end + timedelta(days=1)), zone)) & F.col("brand").isin(list(rule_lists)))
    leads = asked.select("dataset", "brand", "internal_customer_id", "model_requested").distinct().select("dataset", "internal_customer_id", named("model_requested")).distinct()

    def counted(rows: DataFrame, name: str) -> DataFrame:
        texts = rows.groupBy("dataset", "modelo").agg(F.count(F.lit(1)).alias(name))
        return texts.join(brands, "dataset").select("dataset", named("modelo"), name)

    parts = [leads.groupBy("dataset", "modelo").agg(F.count(F.lit(1)).alias("leads")),
             counted(current_folders_where(folders, in_period), "carpetas"), counted(clean_sales(sales.where(in_period)), "ventas")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = stacked.groupBy("dataset", "modelo").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("leads", "carpetas", "ventas")])
    return sums.withColumn("ventas_por_100_leads", pct(F.col("ventas"), F.col("leads"), None))


def model_demand_job(spark: SparkSession, base: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return model_demand(tables.lead_profiles(spark, base), tables.crm_folders(spark, base), tables.erp_sales(spark, base),
                        tables.brand_settings(spark, base), tables.model_rules(spark, base), start, end)
