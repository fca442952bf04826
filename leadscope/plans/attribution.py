"""What leads to sales: the contacts before each sale, and what broadcasts add."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import local_midnight_utc, wall_clock
from ..sources import tables
from ..sources.brands import brand_columns
from . import broadcast as bc
from .chats import MESSAGE_EVENT
from .lead_stock import class_of, newest_class
from .periods import as_date
from .sales import clean_sales

KEYS = bc.KEYS
CONTACTS = (bc.REPLY_EVENT, MESSAGE_EVENT, "email_opened", "email_clicked", "page_viewed")
NO_CONTACT = "Sin contacto"
DEFAULT_MONDAYS = tuple(date(2026, 1, 5) + timedelta(weeks=i) for i in range(9))


def sale_attribution(sales: DataFrame, events: DataFrame, settings: DataFrame, days: int = 60) -> DataFrame:
    """Per brand and kind of contact: sales it preceded, sales it was the last contact of, and its share of the credit.

    Contacts of a sale are the customer's broadcasts, chat messages, mail and
    page events on the ``days`` local dates before it.  Each sale is worth one
    credit, split by the number of contacts of each kind.  Events are reduced to
    one row per customer, day and kind before they meet the sales, so a busy
    customer costs no more than the days of the period.
    """
    sold = clean_sales(sales).join(brand_columns(settings), "dataset").select("dataset", "documento", "fecha", F.col("cio_matching").alias("internal_customer_id"))
    named = F.col("name").isin(*CONTACTS) | (F.col("name") == F.col("broadcast_event"))
    contacts = events.join(brand_columns(settings, "broadcast_event", "broadcast_zone"), "dataset").where(named) \
        .select(*KEYS, F.to_date(wall_clock("timestamp", F.col("broadcast_zone"))).alias("_day"), "name", "timestamp", "event_id").distinct()
    # The latest event is the least by time backwards; at one instant, the smallest event_id.
    daily = contacts.groupBy(*KEYS, "_day", "name").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct((-F.unix_micros("timestamp")).alias("back"), "event_id")).alias("_last"))

    on = [sold[key] == daily[key] for key in KEYS] + [F.col("_day").between(F.date_sub("fecha", days), F.date_sub("fecha", 1))]
    known = sold.where("internal_customer_id is not null").join(daily, on, "left").select(sold["dataset"], "documento", "name", "_n", "_last")
    unknown = sold.where("internal_customer_id is null").select("dataset", "documento")
    kinds = known.unionByName(unknown, allowMissingColumns=True).groupBy("dataset", "documento", F.coalesce("name", F.lit(NO_CONTACT)).alias("contacto")).agg(
        F.coalesce(F.sum("_n"), F.lit(1)).alias("_n"), F.min("_last").alias("_last"))
    sale = Window.partitionBy("dataset", "documento")
    shares = kinds.select("dataset", "contacto", (F.col("_n") / F.sum("_n").over(sale)).alias("_credit"), F.col("_last").eqNullSafe(F.min("_last").over(sale)).alias("_is_last"))
    return shares.groupBy("dataset", "contacto").agg(F.count(F.lit(1)).alias("ventas"), F.count_if("_is_last").alias("ultimas"), F.sum("_credit").alias("credito"))


def broadcast_uplift(profiles: DataFrame, events: DataFrame, sales: DataFrame, settings: DataFrame, mondays: Sequence = DEFAULT_MONDAYS, days: int = 30) -> DataFrame:
    """Per brand: customers reached by a first broadcast, buyers among them, and how many would have bought anyway.

    In each week, customers with a profile but no broadcast or purchase so far
    either get a broadcast or are the control.  Both are compared within the
    same week and lead class: receivers are expected to buy as often, within
    ``days`` days from the Monday, as the control does.

    First broadcast, first purchase and the class before each week are all that
    matters, so every table is reduced to one row per customer before the joins.
    """
    zones, mondays = brand_columns(settings, "broadcast_event", "broadcast_zone"), [as_date(m) for m in mondays]
    starts = lambda monday: local_midnight_utc(F.lit(monday), F.col("broadcast_zone"))
    classes = profiles.join(zones, "dataset").groupBy(*KEYS).agg(*[
        F.max(F.when(F.col("_created_at") < starts(monday), newest_class())).alias(f"_class{i}") for i, monday in enumerate(mondays)])
    reached = events.join(zones, "dataset").where("name = broadcast_event").groupBy(*KEYS).agg(F.min(wall_clock("timestamp", F.col("broadcast_zone"))).alias("_reached"))
    bought = sales.where("cio_matching is not null").groupBy("dataset", F.col("cio_matching").alias("internal_customer_id")).agg(F.min("fecha").alias("_bought"))

    weeks = F.array(*[F.struct(F.lit(monday).alias("monday"), F.col(f"_class{i}").alias("newest")) for i, monday in enumerate(mondays)])
    monday, sent = F.col("week.monday"), F.to_date("_reached")
    candidates = classes.join(reached, KEYS, "left").join(bought, KEYS, "left").select("dataset", "_reached", "_bought", F.explode(weeks).alias("week")) \
        .where(F.col("week.newest").isNotNull() & F.coalesce(sent >= monday, F.lit(True)) & F.coalesce(F.col("_bought") >= monday, F.lit(True)))
    receives, buys = F.coalesce(sent < F.date_add(monday, 7), F.lit(False)), F.coalesce(F.col("_bought") < F.date_add(monday, days), F.lit(False))
    groups = candidates.groupBy("dataset", monday.alias("_monday"), class_of(F.col("week.newest")).alias("_class")).agg(
        F.count_if(receives).alias("_reached"), F.count_if(receives & buys).alias("_buyers"), F.count_if(~receives).alias("_control"), F.count_if(~receives & buys).alias("_control_buyers"))
    totals = groups.where("_control > 0 and _reached > 0").groupBy("dataset").agg(
        F.sum("_reached").alias("difundidos"), F.sum("_buyers").alias("compradores"), F.sum(F.col("_reached") * F.col("_control_buyers") / F.col("_control")).alias("esperados"))
    return totals.withColumn("efecto_pct", (F.col("compradores") - F.col("esperados")) / F.col("difundidos") * 100)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def sale_attribution_job(spark: SparkSession, base: str, days: int = 60) -> DataFrame:
    return sale_attribution(tables.erp_sales(spark, base), tables.crm_events(spark, base), tables.brand_settings(spark, base), days)


def broadcast_uplift_job(spark: SparkSession, base: str, mondays: Sequence = DEFAULT_MONDAYS, days: int = 30) -> DataFrame:
    return broadcast_uplift(tables.lead_profiles(spark, base), tables.crm_events(spark, base), tables.erp_sales(spark, base), tables.brand_settings(spark, base), mondays, days)
