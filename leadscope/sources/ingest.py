"""Loading raw extract files into clean stored tables.

Every loader reads files with the declared schema, drops repeated rows
(copies share their id), and appends only rows whose id is not stored yet, so
loading the same files again, or again after a stop, leaves the table as it
is.  A Spark write commits all its files at job end, so a stopped load adds
nothing and its rerun adds the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.json import parse_payload
from .schemas import CRM_EVENTS, ERP_SALES, LEAD_PROFILES, MAIL_DELIVERIES
from .store import append_new, in_range_of, read_or_empty, rebalanced


def _with_fields(schema: StructType, *extra: StructField) -> StructType:
    return StructType(list(schema.fields) + list(extra))


def _read(spark: SparkSession, paths, schema: StructType) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).parquet(*paths)


_DELIVERIES_STORED = _with_fields(MAIL_DELIVERIES, StructField("date", DateType()))
_EVENTS_STORED = _with_fields(CRM_EVENTS, StructField("date", DateType()))


def ingest_deliveries(spark: SparkSession, source, table: str) -> DataFrame:
    """Delivery metric files -> table partitioned by dataset and UTC date, one row per delivery_id."""
    rows = _read(spark, source, MAIL_DELIVERIES).withColumn("date", F.to_date("created_at"))
    append_new(rows.dropDuplicates(["delivery_id"]), table, ["delivery_id"], ["dataset", "date"], _DELIVERIES_STORED, rows)
    return read_or_empty(spark, table, _DELIVERIES_STORED).select(*MAIL_DELIVERIES.fieldNames())


def ingest_events(spark: SparkSession, source, table: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """CRM event files -> clean table and quarantine table (invalid JSON payloads).

    Both are partitioned by dataset and UTC date and hold each event_id once.
    Late rows land in their own (older) date partition.
    """
    rows = _read(spark, source, CRM_EVENTS).withColumn("date", F.to_date("timestamp"))
    raw = (rows.withColumn("_ok", F.col("data").isNull() | parse_payload("data").isNotNull())
           .dropDuplicates(["event_id"]))
    append_new(raw.where("_ok").drop("_ok"), table, ["event_id"], ["dataset", "date"], _EVENTS_STORED, rows)
    append_new(raw.where("not _ok").drop("_ok"), quarantine, ["event_id"], ["dataset", "date"], _EVENTS_STORED, rows)
    cols = CRM_EVENTS.fieldNames()
    return (read_or_empty(spark, table, _EVENTS_STORED).select(*cols),
            read_or_empty(spark, quarantine, _EVENTS_STORED).select(*cols))


def ingest_sales(spark: SparkSession, source, table: str) -> DataFrame:
    """ERP sales files -> table partitioned by dataset, one row per documento."""
    batch = _read(spark, source, ERP_SALES).dropDuplicates(["documento"])
    append_new(batch, table, ["documento"], ["dataset"], ERP_SALES)
    return read_or_empty(spark, table, ERP_SALES).select(*ERP_SALES.fieldNames())


def _row_id(cols) -> F.Column:
    """SHA-256 of a row's full content, times to the microsecond: equal rows, equal ids."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)


def ingest_profiles(spark: SparkSession, source, table: str) -> DataFrame:
    """Profile version files -> history table partitioned by dataset, each distinct row once."""
    cols = LEAD_PROFILES.fieldNames()
    rows = _read(spark, source, LEAD_PROFILES)
    batch = rows.withColumn("_row", _row_id(cols)).dropDuplicates(["_row"])
    stored = in_range_of(read_or_empty(spark, table, LEAD_PROFILES), rows, ["dataset", "_created_at"])  # equal rows have equal times
    known = stored.select("dataset", _row_id(cols).alias("_row"))
    new = batch.join(known, ["dataset", "_row"], "left_anti").drop("_row")
    rebalanced(new, ["dataset"]).write.mode("append").partitionBy("dataset").parquet(table)
    return read_or_empty(spark, table, LEAD_PROFILES).select(*cols)


def profile_versions(history: DataFrame) -> DataFrame:
    """Per customer: latest version time and number of distinct versions."""
    return history.groupBy("internal_customer_id", "dataset").agg(
        F.max("_created_at").alias("_created_at"), F.count(F.lit(1)).alias("n_versions"))
