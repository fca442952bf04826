"""Broadcast leads maintained from a stream of CRM events.

The event files are read as a stream in arrival order; every micro-batch is
merged into a ``BroadcastLeadStore`` through ``foreachBatch``.  The stream
checkpoint records which files each micro-batch covered, and merging a
micro-batch again changes nothing, so a stop and restart at any point neither
loses nor doubles rows, even with a new checkpoint.  Late events (even days late) are merged like
any other because touched customers are recomputed from their full history;
no watermark drops rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans.broadcast_store import BroadcastLeadStore
from ..sources.schemas import CRM_EVENTS
from ..sources.tables import stream_location


def start_broadcast_leads_stream(spark: SparkSession, events_source: str, store: BroadcastLeadStore,
                                 checkpoint: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None, name: str = "broadcast_leads"):
    """Start the stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(CRM_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_glob = stream_location(events_source)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    else:
        reader = reader.option("recursiveFileLookup", True)
    stream = reader.parquet(folder)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        store.merge(events=batch)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()


def run_to_end(spark: SparkSession, events_source: str, store: BroadcastLeadStore, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available, then return the stored lead table."""
    q = start_broadcast_leads_stream(spark, events_source, store, checkpoint, True, max_files_per_trigger)
    q.awaitTermination()
    return store.read()


def stream_paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "store"), os.path.join(root, "checkpoint")
