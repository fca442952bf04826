"""Stored tables that are kept current by appending what has changed.

A table is plain Parquet, one folder for each batch.  A batch holds the complete
new rows of the keys that changed, and readers take each key's rows from its
newest batch.  So a small batch writes few rows, and no stored row is copied.  As the rows of a key follow from all input so far, a batch
that was written only in part is made good by running it again.  Batches of one
table must not be written at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .store import read_or_empty, rebalanced


class ChangeTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], partition_by: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.partition_by = list(keys), list(partition_by)

    def _all(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, StructType([*self.schema.fields, StructField("batch", LongType())]))

    def read(self, places: Column | None = None) -> DataFrame:
        """The current rows; with ``places``, a condition on partition columns, only those of some partitions."""
        rows = self._all() if places is None else self._all().where(places)
        newest = F.max("batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where("batch = _newest").select(*self.schema.fieldNames())

    def append(self, rows: DataFrame) -> None:
        """Replace all rows of the keys in ``rows``."""
        batch = (self._all().agg(F.max("batch")).first()[0] or 0) + 1
        rows = rows.select(*self.schema.fieldNames())
        if self.partition_by:
            rows = rebalanced(rows, self.partition_by)
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(f"{self.path}/batch={batch}")
