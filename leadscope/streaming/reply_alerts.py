"""Alerts for customers who have waited too long for a chat answer, kept current from the stream of events.

Every micro-batch adds its chat messages to a stored history, unless they are
there already, and computes the waits of the customers in the batch anew.  So
repeated messages change nothing, and a late answer takes back the alert that
it disproves.  A wait without answer is stored together with the instant at which
it becomes an alert, and shows as one once any event is that late: no further
message of the customer is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType, TimestampType

from ..functions.time import BusinessCalendar, business_deadline, wall_clock
from ..plans import broadcast as bc
from ..plans.broadcast_store import customer_bucket
from ..plans.chats import MESSAGE_EVENT, brand_zones, chat_waits
from ..session import checkpoint_root, work_dir
from ..sources import tables
from ..sources.changes import ChangeTable
from ..sources.store import append_new, partition_filter, read_or_empty

KEYS = bc.KEYS
PLACE = ["dataset", "bucket"]
DEFAULT_MINUTES = 240

_CUSTOMER = [StructField("dataset", StringType()), StructField("internal_customer_id", StringType()), StructField("bucket", IntegerType())]
MESSAGES = StructType([*_CUSTOMER, StructField("timestamp", TimestampType()), StructField("event_id", StringType()), StructField("name", StringType())])
WAITS = ArrayType(StructType([StructField(name, TimestampType()) for name in ("espera_desde", "alerta", "respondido")]))
LATEST = StructType([StructField("latest", TimestampType())])


def long_waits(messages: DataFrame, settings: DataFrame, minutes: int = DEFAULT_MINUTES, calendar: BusinessCalendar | None = None) -> DataFrame:
    """Waits that took at least some business minutes, or are still open, and the instant at which those are over."""
    waits = chat_waits(messages.withColumn("data", F.lit(None).cast("string")), settings, calendar).join(brand_zones(settings), "dataset")
    zone = F.col("broadcast_zone")
    due = waits.withColumn("_since", wall_clock("espera_desde", zone)).withColumn("_due", business_deadline("_since", minutes - 1, calendar))
    return due.select(*KEYS, "espera_desde", F.to_utc_timestamp(F.col("_due").cast("timestamp"), zone).alias("alerta"), "respondido") \
        .where("respondido is null or alerta <= respondido")


class ReplyAlerts:
    """The messages so far, and one row per customer with the long waits, under one root folder.

    A customer can have only a few long waits a day, so these rows stay short.
    """

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame, minutes: int = DEFAULT_MINUTES, calendar: BusinessCalendar | None = None):
        self.spark, self.settings, self.minutes, self.calendar = spark, settings, minutes, calendar
        checkpoint_root(spark)
        self.messages_path, self.latest_path = os.path.join(root, "messages"), os.path.join(root, "latest")
        self.waits = ChangeTable(spark, os.path.join(root, "waits"), StructType([*_CUSTOMER, StructField("esperas", WAITS)]), KEYS, PLACE)

    def latest(self):
        """The time of the latest event so far, of whatever kind."""
        return read_or_empty(self.spark, self.latest_path, LATEST).agg(F.max("latest")).first()[0]

    def read(self) -> DataFrame:
        """The alerts as of the latest event; ``respondido`` is null while the customer still waits."""
        found = self.waits.read().select(*KEYS, F.inline("esperas"))
        return found.where(F.col("respondido").isNotNull() | (F.col("alerta") <= F.lit(self.latest())))

    def apply(self, events: DataFrame) -> None:
        """Take in new events; the same ones may come again.

        They are read twice: for their customers and latest time, and for the messages to store.
        """
        is_chat = F.coalesce(F.col("name").isin(MESSAGE_EVENT, bc.REPLY_EVENT), F.lit(False))
        # All other events count only with their time, so they share one group.
        customer = [F.when(is_chat, F.col(name)).alias(name) for name in (*KEYS, "bucket")]
        seen = customer_bucket(events).groupBy(*customer, is_chat.alias("chat")).agg(F.max("timestamp").alias("latest")).checkpoint()
        touched = seen.where("chat").select(*KEYS, "bucket")
        chats = customer_bucket(events.where(is_chat)).select(*MESSAGES.fieldNames())
        append_new(chats.dropDuplicates(["event_id"]), self.messages_path, ["event_id"], PLACE, MESSAGES, touched)
        if not touched.isEmpty():
            places = partition_filter(touched)
            messages = read_or_empty(self.spark, self.messages_path, MESSAGES).where(places).join(touched, [*KEYS, "bucket"], "left_semi")
            waits = long_waits(messages, self.settings, self.minutes, self.calendar).groupBy(*KEYS).agg(
                F.sort_array(F.collect_list(F.struct("espera_desde", "alerta", "respondido"))).alias("esperas"))
            none = F.array().cast(WAITS)
            known = self.waits.read(places).select(*KEYS, F.col("esperas").alias("_known"))
            now = touched.join(waits, KEYS, "left").join(known, KEYS, "left").withColumn("esperas", F.coalesce("esperas", none))
            self.waits.append(now.where(F.col("esperas") != F.coalesce("_known", none)))
        latest, before = seen.agg(F.max("latest")).first()[0], self.latest()
        if latest is not None and (before is None or latest > before):
            self.spark.createDataFrame([(latest,)], LATEST).coalesce(1).write.mode("append").parquet(self.latest_path)


def start_reply_alerts(events: DataFrame, alerts: ReplyAlerts, checkpoint: str, available_now: bool = True):
    """Start the stream, over what is there now or for good; returns the StreamingQuery."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    needed = events.select("event_id", *KEYS, "timestamp", "name")  # a micro-batch is always read with all its columns
    return needed.writeStream.foreachBatch(lambda batch, _: alerts.apply(batch)).option("checkpointLocation", checkpoint).trigger(**trigger).queryName("reply_alerts").start()


def late_reply_alerts_job(spark: SparkSession, base: str, root: str | None = None, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Stream the event files of ``base`` into alerts stored under ``root``, and return those."""
    root = root or work_dir(spark, "reply_alerts")
    alerts = ReplyAlerts(spark, os.path.join(root, "store"), tables.brand_settings(spark, base), minutes)
    start_reply_alerts(tables.event_stream(spark, tables.table_path(base, "crm_events")), alerts, os.path.join(root, "checkpoint")).awaitTermination()
    return alerts.read()
