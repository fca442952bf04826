"""Customer profile history: latest version per customer, its merged current
table, loading of version files, and JSON payload fields of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.json import json_field, parse_payload
from ..operators.relational import latest_by_key
from ..session import work_dir
from ..sources import ingest, tables
from ..sources.changes import ChangeTable
from ..sources.schemas import LEAD_PROFILES

KEYS = ["dataset", "internal_customer_id"]
CURRENT_COLUMNS = ["internal_customer_id", "dataset", "_created_at", "promo", "promo_aceptada",
                   "agente_asignado"]
CURRENT_SCHEMA = StructType([LEAD_PROFILES[c] for c in CURRENT_COLUMNS])
PAYLOAD_FIELDS = ["agent_name", "message_template", "campaign"]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Latest saved version of every customer (all columns); ties on time go to the greatest row."""
    return latest_by_key(profiles, KEYS, ["_created_at"], LEAD_PROFILES.fieldNames())


def current_profile_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, CURRENT_SCHEMA, KEYS, ["dataset"])


def upsert_current_profiles(table: ChangeTable, batch: DataFrame) -> DataFrame:
    """Write the customers for whom a batch has a strictly newer version; returns all current rows.

    On equal times the stored row stays; among rows of the batch with equal
    times the greatest counts.
    """
    best = latest_by_key(batch.select(*CURRENT_COLUMNS), KEYS, ["_created_at"], CURRENT_COLUMNS)
    stored = table.read().select(*KEYS, F.col("_created_at").alias("_stored"))
    newer = best.join(stored, KEYS, "left").where(F.col("_stored").isNull() | (F.col("_created_at") > F.col("_stored"))).select(*CURRENT_COLUMNS)
    table.append(newer)
    return table.read()


def event_payload_fields(events: DataFrame) -> DataFrame:
    """Per distinct event: JSON validity and the scalar fields agent_name, message_template, campaign."""
    ev = events.dropDuplicates(["event_id"]).withColumn("_v", parse_payload("data"))
    return ev.select("event_id", "name", F.coalesce(F.col("_v").isNotNull(), F.lit(False)).alias("json_ok"),
                     *[json_field("data", f, F.col("_v")).alias(f) for f in PAYLOAD_FIELDS])


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def latest_profiles_job(spark, base):
    return latest_profiles(tables.lead_profiles(spark, base))


def latest_profiles_upsert_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge all profile versions of ``base`` into a stored current-profile table.

    Every run merges: the source may have grown, and merging known versions
    again changes nothing.
    """
    return upsert_current_profiles(current_profile_table(spark, root or work_dir(spark, "current_profiles")), tables.lead_profiles(spark, base))


def event_payload_fields_job(spark, base):
    return event_payload_fields(tables.crm_events(spark, base))


def events_ingest_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    root = root or work_dir(spark, "events")
    clean, _ = ingest.ingest_events(spark, tables.table_path(base, "crm_events"), f"{root}/events",
                                    f"{root}/quarantine")
    return clean


def profiles_ingest_job(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    history = ingest.ingest_profiles(spark, tables.table_path(base, "lead_profiles"),
                                     table or work_dir(spark, "profile_history"))
    return ingest.profile_versions(history)
