"""How many leads stand in each class at the end of every day, and how many entered or left it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import LEAD_CLASS_ORDER, lead_class
from ..functions.time import wall_clock
from ..sources import tables
from ..sources.brands import brand_columns
from .periods import as_date, check_period

KEYS = ["dataset", "internal_customer_id"]
DEFAULT_START = "2025-06-01"
DEFAULT_END = "2026-03-31"


def newest_class() -> Column:
    """What to take the greatest of to find the class of the newest profile version.

    Of versions created at the same instant, the class that comes first in
    report order wins.  ``class_of`` gives the class of the result.
    """
    place = F.array_position(F.array(*map(F.lit, LEAD_CLASS_ORDER)), lead_class("etapa_funnel", "clasificacion_de_lead"))
    return F.struct(F.col("_created_at").alias("at"), (-place).cast("int").alias("place"))


def class_of(newest: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, LEAD_CLASS_ORDER)), -newest["place"])


def lead_stock_daily(profiles: DataFrame, settings: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per brand, local date and lead class: leads at the end of the day, and those who entered and left.

    A customer with a chat user is in the class of the newest profile version
    so far, also on days without one.  Only changes of class are counted, by
    day; the stock is their running sum.  So no customer is repeated for each
    day, and a customer has at most one row a day however many versions there are.
    """
    start, end = as_date(start), as_date(end)
    check_period(start, end)
    before = start - timedelta(days=1)  # stands for all days up to the start
    day = F.greatest(F.to_date(wall_clock("_created_at", F.col("lead_zone"))), F.lit(before))
    days = profiles.where("gochat_users_ns is not null").join(brand_columns(settings, "lead_zone"), "dataset") \
        .groupBy(*KEYS, day.alias("fecha")).agg(F.max(newest_class()).alias("_newest")).where(F.col("fecha") <= F.lit(end))
    moves = days.select("*", class_of(F.col("_newest")).alias("_to")) \
        .withColumn("_from", F.lag("_to").over(Window.partitionBy(*KEYS).orderBy("fecha"))).where("not _to <=> _from")
    entry = lambda name, entered: F.struct(F.col(name).alias("clasificacion"), F.lit(entered).alias("_in"))
    counts = moves.select("dataset", "fecha", F.explode(F.array(entry("_to", 1), entry("_from", 0))).alias("_move")) \
        .groupBy("dataset", "fecha", "_move.clasificacion").agg(F.sum("_move._in").alias("entraron"), F.sum(1 - F.col("_move._in")).alias("salieron"))

    grid = brand_columns(settings).select("dataset", F.explode(F.sequence(F.lit(before), F.lit(end))).alias("fecha")) \
        .select("*", F.explode(F.array(*map(F.lit, LEAD_CLASS_ORDER))).alias("clasificacion"))
    so_far = Window.partitionBy("dataset", "clasificacion").orderBy("fecha")
    return grid.join(counts, ["dataset", "fecha", "clasificacion"], "left").fillna(0, ["entraron", "salieron"]) \
        .select("dataset", "fecha", "clasificacion", F.sum(F.col("entraron") - F.col("salieron")).over(so_far).alias("leads"), "entraron", "salieron") \
        .where(F.col("fecha") >= F.lit(start))


def lead_stock_daily_job(spark: SparkSession, base: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return lead_stock_daily(tables.lead_profiles(spark, base), tables.brand_settings(spark, base), start, end)
