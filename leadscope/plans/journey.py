"""The first date of each step from lead to sale, for every customer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import json_field
from ..sources import tables
from . import broadcast as bc
from .chats import MESSAGE_EVENT
from .sales import clean_sales

KEYS = bc.KEYS
STEPS = {"primer_registro": "timestamp", "primer_mensaje": "timestamp", "primera_difusion": "timestamp", "primer_comercial": "timestamp", "primera_venta": "date", "ventas": "long"}


def customer_journey(profiles: DataFrame, events: DataFrame, sales: DataFrame, settings, excluded_agents: Sequence[str] = bc.DEFAULT_EXCLUDED_AGENTS) -> DataFrame:
    """One row per customer with a profile or an event: when each step first happened, null if never.

    Steps are the first saved profile, chat message, broadcast of the brand,
    reply by a commercial agent and sale, each independent of the others; then
    the number of sales.  The three tables are reduced to one row per customer
    before they are stacked, so a busy customer costs no more than others.
    """
    cfg = bc.BroadcastConfig(settings)
    name, agent = F.col("name"), json_field("data", "agent_name")
    first = lambda condition: F.min(F.when(condition, F.col("timestamp")))
    commercial = (name == bc.REPLY_EVENT) & F.when(name == bc.REPLY_EVENT, agent.isNotNull() & ~agent.isin(list(excluded_agents)))
    parts = [
        profiles.groupBy(*KEYS).agg(F.min("_created_at").alias("primer_registro")).withColumn("_known", F.lit(True)),
        events.select(*KEYS, "timestamp", "name", "data").join(cfg.cols("broadcast_event"), "dataset", "left").groupBy(*KEYS).agg(
            first(name == MESSAGE_EVENT).alias("primer_mensaje"), first(name == F.col("broadcast_event")).alias("primera_difusion"), first(commercial).alias("primer_comercial")).withColumn("_known", F.lit(True)),
        clean_sales(sales.where("cio_matching is not null")).groupBy("dataset", F.col("cio_matching").alias("internal_customer_id")).agg(
            F.min("fecha").alias("primera_venta"), F.count(F.lit(1)).alias("ventas")).withColumn("_known", F.lit(False))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    steps = stacked.groupBy(*KEYS).agg(F.max("_known").alias("_known"), *[F.min(step).cast(kind).alias(step) for step, kind in STEPS.items()])
    return steps.where("_known").drop("_known").fillna(0, ["ventas"])


def customer_journey_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_journey(tables.lead_profiles(spark, base), tables.crm_events(spark, base), tables.erp_sales(spark, base), tables.brand_settings(spark, base))
