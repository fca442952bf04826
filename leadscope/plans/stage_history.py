"""From when to when every lead stood in each stage of the sales funnel, as a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType, TimestampType

from ..functions.text import lower_trim
from ..session import checkpoint_root, work_dir
from ..sources import tables
from ..sources.changes import ChangeTable
from ..sources.store import partition_filter
from .broadcast_store import customer_bucket

KEYS = ["dataset", "internal_customer_id"]
#: ``tiempos`` holds the times of a run's versions, so that later ones can be fitted in without the profiles.
STORED = StructType([StructField(n, t) for n, t in [
    ("dataset", StringType()), ("internal_customer_id", StringType()), ("desde", TimestampType()), ("hasta", TimestampType()),
    ("etapa", StringType()), ("tiempos", ArrayType(TimestampType())), ("bucket", IntegerType())]])


def stage_versions(profiles: DataFrame) -> DataFrame:
    """One row per customer and time of a version: its stage in lower case, trimmed, null if blank; the greatest of several."""
    stage = F.nullif(lower_trim("etapa_funnel"), F.lit(""))
    return profiles.groupBy(*KEYS, F.col("_created_at").alias("tiempo")).agg(F.max(stage).alias("etapa"))


def stage_runs(versions: DataFrame) -> DataFrame:
    """Successive versions in the same stage as one row, which ends where the next one starts."""
    in_time = Window.partitionBy(*KEYS).orderBy("tiempo")
    starts = versions.withColumn("_starts", F.row_number().over(in_time).eqNullSafe(1) | ~F.col("etapa").eqNullSafe(F.lag("etapa").over(in_time)))
    runs = starts.withColumn("_run", F.count_if("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .groupBy(*KEYS, "_run").agg(F.min("tiempo").alias("desde"), F.max("etapa").alias("etapa"), F.sort_array(F.collect_list("tiempo")).alias("tiempos"))
    return runs.withColumn("hasta", F.lead("desde").over(Window.partitionBy(*KEYS).orderBy("desde"))).drop("_run")


def stage_table(spark: SparkSession, path: str) -> ChangeTable:
    return ChangeTable(spark, path, STORED, KEYS, ["bucket"])


def merge_stages(table: ChangeTable, profiles: DataFrame) -> DataFrame:
    """Fit profile versions into the stored history, in whatever order they come, and return all of it.

    Only customers with a version that the history lacks are computed again and
    written; known versions change nothing.
    """
    checkpoint_root(table.spark)
    batch = customer_bucket(stage_versions(profiles)).checkpoint()
    stored = table.read(partition_filter(batch, within_dataset=False)).select(*KEYS, "bucket", F.explode("tiempos").alias("tiempo"), "etapa")
    known = stored.select(*KEYS, "tiempo", F.col("etapa").alias("_stored"), F.lit(True).alias("_known"))
    later = F.col("_known").isNull() | (F.col("_stored").isNull() & F.col("etapa").isNotNull()) | (F.col("etapa") > F.col("_stored"))
    changed = batch.join(known, [*KEYS, "tiempo"], "left").where(later).select(*KEYS).distinct().checkpoint()
    if not changed.isEmpty():
        versions = stored.unionByName(batch).join(changed, KEYS, "left_semi").groupBy(*KEYS, "tiempo").agg(F.max("etapa").alias("etapa"))
        table.append(customer_bucket(stage_runs(versions)))
    return stage_history(table)


def stage_history(table: ChangeTable) -> DataFrame:
    return table.read().select(*KEYS, "desde", "hasta", "etapa", F.size("tiempos").cast("long").alias("versiones"))


def lead_stage_history_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge all profile versions of ``base`` into the history stored at ``path``."""
    return merge_stages(stage_table(spark, path or work_dir(spark, "stage_history")), tables.lead_profiles(spark, base))
