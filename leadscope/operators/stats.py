"""Exact medians and approximate distinct counts that scale.

``exact_median`` first counts rows per distinct value (a combinable
aggregate), then walks the ordered distinct values of each group with a
running sum.  Memory and the window size depend on the number of distinct
values, not on the number of rows, which suits integer measures such as
business minutes.

``distinct_count_approx`` uses HyperLogLog++ per group and recounts exactly the
groups whose estimate is small, so small groups are exact and large groups are
within the sketch's error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def median_from_counts(counts: DataFrame, value: str, count: str, by: Sequence[str] = (),
                       out: str = "median", extra: dict | None = None) -> DataFrame:
    """Exact median per group from (group, value, count) rows with distinct values.

    Rows with a null value count for ``extra`` aggregates (Columns over the
    count rows) but not for the median, which is null for a group without
    non-null values.  One window pass plus one aggregation.
    """
    by = list(by)
    present = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0))
    w_order = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_first()) if by else \
        Window.orderBy(F.col(value).asc_nulls_first())
    w_all = Window.partitionBy(*by) if by else Window.partitionBy()
    ranked = (counts.withColumn("_cum", F.sum(present).over(w_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum(present).over(w_all)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    valid = F.col(value).isNotNull()
    extra = extra or {}
    agg = ranked.groupBy(*by).agg(
        F.min(F.when(valid & (F.col("_cum") >= lo), F.col(value))).alias("_lo"),
        F.min(F.when(valid & (F.col("_cum") >= hi), F.col(value))).alias("_hi"),
        *[c.alias(n) for n, c in extra.items()])
    return agg.select(*by, ((F.col("_lo") + F.col("_hi")) / 2.0).cast("double").alias(out), *extra)


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact median (mean of the two middle values) of non-null ``value`` per group.

    Groups whose values are all null are absent; join back to keep them.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    return median_from_counts(counts, value, "_c", by, out)


# Largest list of small groups joined by broadcast in the exact recount.
MAX_BROADCAST_GROUPS = 200_000


def distinct_count_approx(df: DataFrame, by: Sequence[str], value: str, out: str = "n_aprox",
                          rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct non-null ``value`` per group, exact for small groups.

    Groups estimated under twice ``exact_below`` are recounted exactly (the
    margin covers the sketch error); only their rows take part in the recount.
    """
    by = list(by)
    checkpoint_root(df.sparkSession)
    # One row per group, written once to the shared checkpoint folder: the
    # size check and the final join both read it instead of re-scanning df.
    est = df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).alias("_est")).checkpoint()
    small = est.where(F.col("_est") < F.lit(2 * exact_below)).select(*by)
    if small.limit(MAX_BROADCAST_GROUPS + 1).count() <= MAX_BROADCAST_GROUPS:
        small = F.broadcast(small)  # bounded: rows of large groups are not shuffled for the recount
    exact = (df.join(small, by, "left_semi").where(F.col(value).isNotNull())
             .select(*by, value).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, by, "left")
            .select(*by, F.coalesce("_exact", "_est").cast("long").alias(out)))
