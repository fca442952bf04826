"""Reading and appending partitioned Parquet tables, without reading more of them than a batch needs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def partition_filter(touched: DataFrame, column: str = "bucket", within_dataset: bool = True) -> Column:
    """The partitions that some rows belong to, as literals, so that scans skip the others.

    There is one list of values for each dataset, or one for all; both are as
    short as the list of folders.
    """
    if not within_dataset:
        return F.col(column).isin([r[0] for r in touched.select(column).distinct().collect()])
    found = touched.groupBy("dataset").agg(F.collect_set(column).alias("places")).collect()
    return reduce(Column.__or__, [(F.col("dataset") == r.dataset) & F.col(column).isin(r.places) for r in found], F.lit(False))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet table at ``path``, or an empty frame with ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def in_range_of(stored: DataFrame, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``stored`` without the partitions outside the range that ``rows`` reach.

    The lowest and highest value of each column are literals in the filter, so
    the scan skips the other folders (for columns within files, the other row
    groups); a join alone wouldn't prune them.
    """
    ends = rows.agg(*[end(c).alias(f"{name}_{c}") for c in partition_by for name, end in (("low", F.min), ("high", F.max))]).first()
    for c in partition_by:
        stored = stored.where(F.col(c).between(F.lit(ends[f"low_{c}"]), F.lit(ends[f"high_{c}"])))
    return stored


def append_new(batch: DataFrame, table_path: str, keys: Sequence[str], partition_by: Sequence[str],
               schema: StructType, source: DataFrame | None = None) -> None:
    """Append the batch rows whose keys are not yet stored (idempotent append).

    Keys are compared within their partition, and only partitions in the range
    of the batch are read.  ``source`` has the partition columns of the same
    rows, or of more, where they are cheaper to read than from ``batch``.
    """
    spark = batch.sparkSession
    stored = read_or_empty(spark, table_path, schema).select(*partition_by, *keys)
    stored = in_range_of(stored, batch if source is None else source, partition_by)
    new = batch.join(stored, list(partition_by) + list(keys), "left_anti")
    rebalanced(new, partition_by).write.mode("append").partitionBy(*partition_by).parquet(table_path)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The REBALANCE hint lets AQE split a very large output partition over
    several tasks and merge small ones, so each folder gets few files and no
    single task writes a hot partition alone.
    """
    return df.hint("rebalance", *partition_by)
