"""How often a frame's rows are read."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """The same rows, and a function that tells how many times they have been read so far."""
    spark, total = df.sparkSession, df.count()
    rows_read = spark.sparkContext.accumulator(0)

    def seen(row):
        rows_read.add(1)
        return row

    return spark.createDataFrame(df.rdd.map(seen), df.schema, verifySchema=False), lambda: rows_read.value / total
