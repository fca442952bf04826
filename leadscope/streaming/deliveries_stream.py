"""Per-day delivery metric counts maintained from a stream of delivery files.

Every micro-batch appends its unseen deliveries to a stored delivery table
(partitioned by dataset and UTC date, one row per delivery_id) and recounts
only the (dataset, date) partitions it touched; the scan skips all others.
Counts per (dataset, date, metric) are distinct delivery ids, null metric kept
as its own group.  The new counts of those days are appended and replace the
earlier ones on reading.  They follow from the stored deliveries, so restarts
and repeated deliveries never double count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ..session import checkpoint_root
from ..sources.changes import ChangeTable
from ..sources.schemas import MAIL_DELIVERIES
from ..sources.store import append_new, partition_filter, read_or_empty
from ..sources.tables import stream_location

COUNTS_SCHEMA = StructType([StructField("dataset", StringType()), StructField("date", DateType()),
                            StructField("metric", StringType()), StructField("n", LongType())])
_STORED = StructType(list(MAIL_DELIVERIES.fields) + [StructField("date", DateType())])
DAY = ["dataset", "date"]


class DailyDeliveryCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        checkpoint_root(spark)
        self.deliveries_path = os.path.join(root, "deliveries")
        self.counts = ChangeTable(spark, os.path.join(root, "daily_counts"), COUNTS_SCHEMA, DAY, ["dataset"])

    def read(self) -> DataFrame:
        return self.counts.read()

    def apply(self, batch: DataFrame) -> None:
        batch = batch.select(*MAIL_DELIVERIES.fieldNames()).dropDuplicates(["delivery_id"]) \
            .withColumn("date", F.to_date("created_at"))
        append_new(batch, self.deliveries_path, ["delivery_id"], DAY, _STORED)
        stored = read_or_empty(self.spark, self.deliveries_path, _STORED).where(partition_filter(batch, "date"))
        self.counts.append(stored.groupBy(*DAY, "metric").agg(F.count_distinct("delivery_id").alias("n")))


def run_to_end(spark: SparkSession, source: str, root: str, checkpoint: str,
               max_files_per_trigger: int | None = None, name: str = "deliveries_daily") -> DataFrame:
    """Consume all available delivery files, then return the stored counts."""
    counts = DailyDeliveryCounts(spark, root)
    reader = spark.readStream.schema(MAIL_DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        counts.apply(batch)

    folder, name_glob = stream_location(source)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    else:
        reader = reader.option("recursiveFileLookup", True)
    q = (reader.parquet(folder).writeStream.foreachBatch(merge_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName(name).start())
    q.awaitTermination()
    return counts.read()
