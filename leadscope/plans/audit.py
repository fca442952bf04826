"""Rows that reports would lose unnoticed: repeated, unreadable, or matching nothing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import json_valid
from ..functions.text import lower_trim
from ..sources import tables
from ..sources.brands import brand_specs
from ..sources.ingest import _row_id
from . import broadcast as bc
from .chats import MESSAGE_EVENT

REPEATED, UNKNOWN_BRAND, BAD_JSON, SIMILAR_NAME, UNKNOWN_CUSTOMER = "repetida", "marca_desconocida", "json_invalido", "nombre_parecido", "cliente_desconocido"
#: The column that names a customer, in the tables where it must be known.
CUSTOMER = {"crm_events": "internal_customer_id", "erp_sales": "cio_matching"}


def input_audit(inputs: Mapping[str, DataFrame], settings: DataFrame) -> DataFrame:
    """Per table, brand and control: all rows, and those that fail it.  ``inputs`` maps table names to tables.

    Controls are: copies of a row beyond the first, a dataset without settings,
    payloads that aren't JSON, event names that differ from a known one only by
    case or spaces, and customers without a profile in the same dataset.

    Each table is read once.  Equal rows fail the same controls, so they are
    counted first, as one short row each; then the rows of each customer, and
    only these counts are compared with the profiles.
    """
    specs = brand_specs(settings)
    names = sorted({s.broadcast_event for s in specs if s.broadcast_event} | {bc.REPLY_EVENT, MESSAGE_EVENT, bc.FAILED_TEMPLATE_EVENT})
    brands = [s.dataset for s in specs]

    def controls(table: str) -> dict[str, Column]:
        found = {UNKNOWN_BRAND: ~F.coalesce(F.col("dataset").isin(brands), F.lit(False))}
        if table == "crm_events":
            found[BAD_JSON] = F.col("data").isNotNull() & ~json_valid("data")
            found[SIMILAR_NAME] = F.coalesce(~F.col("name").isin(names) & lower_trim("name").isin(names), F.lit(False))
        return found

    def counted(table: str, rows: DataFrame) -> DataFrame:
        """tabla, dataset, customer, filas, and the number of failures of each control that applies."""
        checks, customer = controls(table), CUSTOMER.get(table)
        customer = F.col(customer) if customer else F.lit(None).cast("string")
        distinct = rows.select("dataset", customer.alias("customer"), _row_id(rows.columns).alias("_row"), *[c.alias(name) for name, c in checks.items()]) \
            .groupBy("dataset", "customer", "_row", *checks).agg(F.count(F.lit(1)).alias("_n"))
        fails = [F.sum(F.when(F.col(name), F.col("_n")).otherwise(0)).alias(name) for name in checks]
        return distinct.groupBy(F.lit(table).alias("tabla"), "dataset", "customer").agg(F.sum("_n").alias("filas"), F.sum(F.col("_n") - 1).alias(REPEATED), *fails)

    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [counted(*each) for each in inputs.items()])
    known = inputs["lead_profiles"].select("dataset", F.col("internal_customer_id").alias("customer"), F.lit(True).alias("_known")).distinct()
    named = counts.where("customer is not null").join(known, ["dataset", "customer"], "left").withColumn(UNKNOWN_CUSTOMER, F.when(F.col("_known"), 0).otherwise(F.col("filas"))).drop("_known")
    others = counts.where("customer is null").withColumn(UNKNOWN_CUSTOMER, F.when(F.col("tabla").isin(list(CUSTOMER)), F.lit(0).cast("long")))
    every = [REPEATED, UNKNOWN_BRAND, BAD_JSON, SIMILAR_NAME, UNKNOWN_CUSTOMER]
    totals = named.unionByName(others).groupBy("tabla", "dataset").agg(F.sum("filas").alias("filas"), *[F.sum(name).alias(name) for name in every])
    return totals.unpivot(["tabla", "dataset", "filas"], every, "control", "malas").where("malas is not null").select("tabla", "dataset", "control", "filas", "malas")


def input_audit_job(spark: SparkSession, base: str) -> DataFrame:
    names = ("lead_profiles", "crm_events", "mail_deliveries", "crm_folders", "erp_sales")
    return input_audit({name: tables.read_table(spark, base, name) for name in names}, tables.brand_settings(spark, base))
