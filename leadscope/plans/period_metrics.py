"""Customers reached and median reply time of any period, from stored summaries of single days.

A day's summary holds two sketches: one of the customers that the promo was
sent to, one of the minutes until somebody replied.  Sketches of several days
merge into that of the period, in which a customer seen on several days counts
once.  So a period is answered from one small row a day, however many events
there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from ..functions.json import json_field
from ..functions.text import lower_trim
from ..functions.time import wall_clock
from ..session import checkpoint_root, work_dir
from ..sources import tables
from ..sources.changes import ChangeTable
from . import broadcast as bc
from .periods import PRESETS, as_date, period_bounds

#: 2^14 customers are kept, so up to that many are counted exactly and more within about 1 %; medians are off by well under 1 % of the ranks.
CUSTOMERS_LOG2, MINUTES_SIZE = 14, 800
DAY = ["dataset", "fecha"]
SUMMARY = StructType([StructField("dataset", StringType()), StructField("fecha", DateType()), StructField("enviados", BinaryType()), StructField("minutos", BinaryType()), StructField("huella", LongType())])


def daily_summaries(events: DataFrame, profiles: DataFrame, settings, since=bc.DEFAULT_SINCE) -> DataFrame:
    """One row for each brand and local date on which the promo reached somebody or a customer got the first broadcast.

    ``huella`` is a checksum of what the sketches were made from, as sketches of
    equal data can differ.
    """
    cfg = bc.BroadcastConfig(settings)
    brands = cfg.cols("promo_value", "broadcast_zone")
    local_date = lambda time: F.to_date(wall_clock(time, F.col("broadcast_zone"))).alias("fecha")
    tagged = profiles.select(*bc.KEYS, "_created_at", "promo").join(brands, "dataset").where(lower_trim("promo") == F.col("promo_value"))
    failed = events.where((F.col("name") == bc.FAILED_TEMPLATE_EVENT) & (F.col("timestamp") >= bc.since_instant(since))).join(brands, "dataset").where(json_field("data", "message_template") == F.col("promo_value"))
    checksum = lambda *columns: F.bit_xor(F.xxhash64(*columns)) + F.count(F.lit(1))
    sent = tagged.select(*bc.KEYS, local_date("_created_at")).unionByName(failed.select(*bc.KEYS, local_date("timestamp"))).distinct() \
        .groupBy(*DAY).agg(F.theta_sketch_agg("internal_customer_id", CUSTOMERS_LOG2).alias("enviados"), checksum("internal_customer_id").alias("_sent"))
    replies = bc.business_minutes_to_any_reply(events, cfg, since).where("minutos is not null").groupBy("dataset", F.to_date("desde").alias("fecha")) \
        .agg(F.kll_sketch_agg_bigint("minutos", MINUTES_SIZE).alias("minutos"), checksum("internal_customer_id", "minutos").alias("_replies"))
    return sent.join(replies, DAY, "full").select(*DAY, "enviados", "minutos", F.xxhash64("_sent", "_replies").alias("huella"))


def summary_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, SUMMARY, DAY)


def store_summaries(table: ChangeTable, summaries: DataFrame) -> None:
    """Write the days that are new or have changed."""
    checkpoint_root(table.spark)
    known = table.read().select(*DAY, F.col("huella").alias("_known"))
    changed = summaries.join(known, DAY, "left").where(~F.col("huella").eqNullSafe(F.col("_known"))).select(*SUMMARY.fieldNames()).checkpoint()
    if not changed.isEmpty():
        table.append(changed.coalesce(1))  # one small row a day


def period_metrics(summaries: DataFrame, settings, periods: dict[str, tuple]) -> DataFrame:
    """Per brand and named period (first and last local date): customers reached, 0 if none, and median minutes, null if none."""
    spark = summaries.sparkSession
    named = F.broadcast(spark.createDataFrame([(name, a, b) for name, (a, b) in periods.items()], "preset string, desde date, hasta date"))
    within = summaries.join(named, F.col("fecha").between(F.col("desde"), F.col("hasta")))
    merged = within.groupBy("dataset", "preset").agg(F.theta_union_agg("enviados", CUSTOMERS_LOG2).alias("_sent"), F.kll_merge_agg_bigint("minutos", MINUTES_SIZE).alias("_minutes"), F.count("minutos").alias("_days"))
    found = merged.select("dataset", "preset", F.theta_sketch_estimate("_sent").alias("_n"), F.when(F.col("_days") > 0, F.kll_sketch_get_quantile_bigint("_minutes", F.lit(0.5))).alias("mediana_min_aprox"))
    return bc.BroadcastConfig(settings).cols().join(named).join(found, ["dataset", "preset"], "left").select(
        "dataset", "preset", "desde", "hasta", F.coalesce(F.round("_n"), F.lit(0)).cast("long").alias("enviados_aprox"), "mediana_min_aprox")


def period_metrics_job(spark: SparkSession, base: str, as_of="2026-03-31", path: str | None = None) -> DataFrame:
    """Bring the summaries at ``path`` up to date, and answer all named periods from them."""
    settings = tables.brand_settings(spark, base)
    table = summary_table(spark, path or work_dir(spark, "daily_summaries"))
    store_summaries(table, daily_summaries(tables.crm_events(spark, base), tables.lead_profiles(spark, base), settings))
    return period_metrics(table.read(), settings, {p: period_bounds(p, as_date(as_of)) for p in PRESETS})
