"""Leading models, sellers and campaigns of all brands at once, with their count in the period before."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables
from ..sources.brands import brand_specs
from .deliveries import clean_deliveries
from .folders import current_folders_where
from .periods import as_date
from .sales import clean_sales

DEFAULT_AS_OF = "2026-03-31"


def leading_values(rows: DataFrame, lists: dict[str, str], day: Column, as_of, days: int, k: int) -> DataFrame:
    """The k most frequent values of some columns for each dataset, from ``as_of - days`` to ``as_of``.

    ``lists`` maps names of lists to columns.  Each row is counted once for each
    list, in one aggregation for all brands; Spark drops what ranks below k
    before the shuffle for the ranking.
    """
    start, end = as_date(as_of) - timedelta(days=days), as_date(as_of)
    values = F.array(*[F.struct(F.lit(name).alias("lista"), F.col(column).alias("valor")) for name, column in lists.items()])
    counts = rows.select("dataset", (day >= F.lit(start)).alias("_now"), F.explode(values).alias("_of")).select("dataset", "_now", "_of.*").where("valor is not null") \
        .groupBy("dataset", "lista", "valor").agg(F.count_if("_now").alias("n"), F.count_if(~F.col("_now")).alias("n_anterior")).where("n > 0")
    best = Window.partitionBy("dataset", "lista").orderBy(F.col("n").desc(), "valor")
    return counts.withColumn("puesto", F.row_number().over(best)).where(F.col("puesto") <= k).select("dataset", "lista", "puesto", "valor", "n", "n_anterior")


def both_periods(day: Column, as_of, days: int) -> Column:
    """From the first day of the period before to ``as_of``; both have days + 1 days."""
    end = as_date(as_of)
    return day.between(F.lit(end - timedelta(days=2 * days + 1)), F.lit(end))


def brand_leaderboards(folders: DataFrame, sales: DataFrame, deliveries: DataFrame, settings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows (dataset, lista, puesto, valor, n, n_anterior) of five lists for every brand in the settings.

    Folders count by model and seller over 90 days, sales likewise over 60, and
    deliveries by campaign over 30.  Null values aren't ranked.
    """
    day = F.col("fecha")
    sent = F.to_date("created_at")
    lists = [
        leading_values(current_folders_where(folders, both_periods(day, as_of, 90)), {"carpetas_modelo": "modelo", "carpetas_vendedor": "vendedor"}, day, as_of, 90, 15),
        leading_values(clean_sales(sales.where(both_periods(day, as_of, 60))), {"ventas_modelo": "modelo", "ventas_vendedor": "vendedor"}, day, as_of, 60, 15),
        leading_values(clean_deliveries(deliveries.where(both_periods(sent, as_of, 30) & F.col("metric").isNotNull())), {"campanas": "campaign_name"}, sent, as_of, 30, 20)]
    brands = settings.sparkSession.createDataFrame([(s.dataset,) for s in brand_specs(settings)], "dataset string")
    return reduce(DataFrame.unionByName, lists).join(F.broadcast(brands), "dataset", "left_semi")


def brand_leaderboards_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return brand_leaderboards(tables.crm_folders(spark, base), tables.erp_sales(spark, base), tables.mail_deliveries(spark, base), tables.brand_settings(spark, base), as_of)
