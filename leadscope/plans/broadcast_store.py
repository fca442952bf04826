"""Stored broadcast lead table kept current by merging new input.

New crm_events rows (and, optionally, new profile versions) are appended to
stored history tables, idempotently by event id / row content.  Histories and
the lead table are partitioned by dataset and a hash bucket of the customer.
A merge recomputes, from full history, the customers that the new rows touch
(only the partitions that hold them are read) and appends those whose row has
changed.  Because leads are a deterministic function of all rows received so
far, repeated and late events give the same table as if they had arrived in
time, and a merge that stopped midway is completed by running it again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.time import BusinessCalendar
from ..session import checkpoint_root
from ..sources.ingest import _row_id
from ..sources.schemas import CRM_EVENTS, LEAD_PROFILES
from ..sources.changes import ChangeTable
from ..sources.store import append_new, partition_filter, read_or_empty, rebalanced
from . import broadcast as bc

KEYS = bc.KEYS
LEADS_SCHEMA = bc.LEADS_SCHEMA
_EVENTS_STORED = StructType(list(CRM_EVENTS.fields) + [StructField("bucket", IntegerType())])
_PROFILES_STORED = StructType(list(LEAD_PROFILES.fields) + [StructField("bucket", IntegerType())])
_LEADS_STORED = StructType(list(LEADS_SCHEMA.fields) + [StructField("bucket", IntegerType())])
# Customer hash buckets per dataset; a merge reads only the
# buckets its rows touch, so more buckets mean smaller merges.
DEFAULT_BUCKETS = 64


def customer_bucket(df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("internal_customer_id"), F.lit(buckets)).cast("int"))


class BroadcastLeadStore:
    """Event history, profile history and the broadcast lead table under one root folder.

    ``static_profiles`` (optional) replaces the stored profile history with a
    fixed table, for runs where only events arrive.
    """

    def __init__(self, spark: SparkSession, root: str, settings: DataFrame, since=bc.DEFAULT_SINCE,
                 excluded_agents: Sequence[str] = bc.DEFAULT_EXCLUDED_AGENTS,
                 calendar: BusinessCalendar | None = None, static_profiles: DataFrame | None = None,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        checkpoint_root(spark)
        self.settings = settings
        self.since, self.excluded, self.calendar = since, tuple(excluded_agents), calendar
        self.events_path = os.path.join(root, "event_history")
        self.profiles_path = os.path.join(root, "profile_history")
        self.static_profiles = static_profiles
        self.leads = ChangeTable(spark, os.path.join(root, "leads"), _LEADS_STORED, KEYS, ["dataset", "bucket"])

    def read(self) -> DataFrame:
        """The stored lead table."""
        return self.leads.read().select(*LEADS_SCHEMA.fieldNames())

    def _events(self, touched: DataFrame, places: Column, config: bc.BroadcastConfig) -> DataFrame:
        """Stored broadcasts and replies of the touched customers."""
        needed = F.col("name").isin(*config.event_names, bc.REPLY_EVENT) & (F.col("timestamp") >= bc.since_instant(self.since))
        stored = read_or_empty(self.spark, self.events_path, _EVENTS_STORED).where(places & needed)
        return stored.join(touched, KEYS, "left_semi").select(*CRM_EVENTS.fieldNames())

    def _profiles(self, touched: DataFrame, places: Column) -> DataFrame:
        if self.static_profiles is not None:
            return self.static_profiles.join(touched, KEYS, "left_semi").select(*LEAD_PROFILES.fieldNames())
        stored = read_or_empty(self.spark, self.profiles_path, _PROFILES_STORED).where(places)
        return stored.join(touched, KEYS, "left_semi").select(*LEAD_PROFILES.fieldNames())

    def _append_events(self, events: DataFrame, customers: DataFrame) -> None:
        batch = customer_bucket(events.select(*CRM_EVENTS.fieldNames()).dropDuplicates(["event_id"]), self.buckets)
        append_new(batch, self.events_path, ["event_id"], ["dataset", "bucket"], _EVENTS_STORED, customers)

    def _append_profiles(self, profiles: DataFrame, customers: DataFrame) -> None:
        cols = LEAD_PROFILES.fieldNames()
        batch = customer_bucket(profiles.select(*cols).withColumn("_row", _row_id(cols)).dropDuplicates(["_row"]),
                                self.buckets)
        stored = read_or_empty(self.spark, self.profiles_path, _PROFILES_STORED).where(partition_filter(customers))
        known = stored.select("dataset", "bucket", _row_id(cols).alias("_row"))
        new = batch.join(known, ["dataset", "bucket", "_row"], "left_anti").drop("_row")
        rebalanced(new, ["dataset", "bucket"]).write.mode("append").partitionBy("dataset", "bucket") \
            .parquet(self.profiles_path)

    def _touched(self, **given: DataFrame | None) -> DataFrame:
        """The customers of the new rows with their bucket, and which of the given tables have rows of theirs.

        They tell which stored partitions matter, so the new rows needn't be read again for that.
        """
        keys = [rows.select(*KEYS, *[F.lit(name == table).alias(name) for name in given]) for table, rows in given.items() if rows is not None]
        customers = reduce(DataFrame.unionByName, keys).groupBy(*KEYS).agg(*[F.bool_or(name).alias(name) for name in given])
        return customer_bucket(customers, self.buckets).checkpoint()

    def apply(self, events: DataFrame | None = None, profiles: DataFrame | None = None) -> DataFrame:
        """Merge new rows; returns the stored lead table."""
        self.merge(events, profiles)
        return self.read()

    def merge(self, events: DataFrame | None = None, profiles: DataFrame | None = None) -> None:
        """Merge new rows.

        The leads are computed in several passes over the touched customers'
        events.  These are kept on the executors' disks meanwhile, so that each
        merge reads the stored history once.
        """
        if events is None and profiles is None:
            return
        touched = self._touched(events=events, profiles=profiles)
        if events is not None:
            self._append_events(events, touched.where("events"))
        if profiles is not None:
            self._append_profiles(profiles, touched.where("profiles"))
        places = partition_filter(touched)
        config = bc.BroadcastConfig(self.settings)
        history = self._events(touched, places, config).persist(StorageLevel.DISK_ONLY)
        try:
            fresh = bc.broadcast_leads(history, self._profiles(touched, places), config, self.since, self.excluded, self.calendar)
            columns = _LEADS_STORED.fieldNames()
            changed = customer_bucket(fresh, self.buckets).select(*columns).subtract(self.leads.read(places).select(*columns))
            self.leads.append(changed)
        finally:
            history.unpersist()


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def broadcast_leads_upsert_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the event and profile tables of ``base`` into a stored lead table; every run merges."""
    from ..session import work_dir
    from ..sources import tables
    store = BroadcastLeadStore(spark, root or work_dir(spark, "broadcast_leads_store"),
                               tables.brand_settings(spark, base))
    return store.apply(events=tables.crm_events(spark, base),
                       profiles=tables.lead_profiles(spark, base))


def broadcast_leads_stream_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the event files of ``base`` into a stored lead table (profiles static)."""
    from ..session import work_dir
    from ..sources import tables
    from ..streaming.broadcast_stream import run_to_end, stream_paths
    store_root, checkpoint = stream_paths(root or work_dir(spark, "broadcast_leads_stream"))
    store = BroadcastLeadStore(spark, store_root, tables.brand_settings(spark, base),
                               static_profiles=tables.lead_profiles(spark, base))
    return run_to_end(spark, tables.table_path(base, "crm_events"), store, checkpoint)


def deliveries_stream_daily_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the delivery files of ``base`` into per-day metric counts."""
    from ..session import work_dir
    from ..sources import tables
    from ..streaming import deliveries_stream
    root = root or work_dir(spark, "deliveries_stream")
    return deliveries_stream.run_to_end(spark, tables.table_path(base, "mail_deliveries"),
                                        os.path.join(root, "store"), os.path.join(root, "checkpoint"))
