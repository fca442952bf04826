"""Generic relational building blocks.

Every operator returns a lazy DataFrame.  Per-key selections use combinable
aggregates (``max(struct(...))``) instead of ``row_number`` windows, so rows of
one very frequent key are pre-combined in every map task before the shuffle
instead of landing in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` then by the other columns.

    Nulls in an order column count as lowest.  Exact repeated rows collapse to
    one.  Output columns keep the input order.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + \
             [F.col(c).alias(f"r{i}") for i, c in enumerate(rest)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    mapping = {c: f"_best.o{i}" for i, c in enumerate(order)}
    mapping.update({c: f"_best.r{i}" for i, c in enumerate(rest)})
    return best.select(*[F.col(c) if c in keys else F.col(mapping[c]).alias(c) for c in columns])


def first_k(df: DataFrame, order: Sequence[Column], k: int | None, by: Sequence[str] = ()) -> DataFrame:
    """The first k rows in an order, or those of each group; all rows without ``k``."""
    if k is None:
        return df
    if not by:
        return df.orderBy(*order).limit(k)
    return df.withColumn("_place", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("_place") <= k).drop("_place")


def value_counts(df: DataFrame, col: str, k: int | None = None, name: str = "n",
                 keep_null: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Rows per value of ``col`` (null dropped unless asked), for each group of ``by``.

    With ``k`` the first k rows by count desc, then value asc.
    """
    src = df if keep_null else df.where(F.col(col).isNotNull())
    out = src.groupBy(*by, col).agg(F.count(F.lit(1)).alias(name))
    return first_k(out, [F.col(name).desc(), F.col(col).asc_nulls_last()], k, by)


def exclusive_running_sum(df: DataFrame, n: str, order: str, out: str = "base") -> DataFrame:
    """Sum of ``n`` over all rows before this one in ``order`` (0 for the first).

    Meant for a handful of category rows; the window has no partition key.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, F.coalesce(F.sum(n).over(w), F.lit(0)).cast("long"))


def pct(numerator: Column, denominator: Column, when_zero=0.0) -> Column:
    """numerator / denominator * 100 with a guard for a zero denominator."""
    zero = F.lit(when_zero).cast("double") if when_zero is not None else F.lit(None).cast("double")
    return F.when(denominator > 0, numerator.cast("double") * 100.0 / denominator).otherwise(zero)


def with_shown_total(kept: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Attach ``shown`` (rows kept) and ``total`` (rows before the filter) to every row.

    The counts are scalar subqueries: each is one aggregate job whose single
    value is injected into the projection, with no join.
    """
    shown = kept.select(F.count(F.lit(1))).scalar()
    total = all_rows.select(F.count(F.lit(1))).scalar()
    return kept.withColumn("shown", shown).withColumn("total", total)


def filter_in(df: DataFrame, choices: Mapping[str, Sequence | None]) -> DataFrame:
    """Keep rows whose column values are in the chosen sets.

    ``None`` means no restriction on that column; an empty set keeps no row.
    """
    for col, values in choices.items():
        if values is None:
            continue
        values = list(values)
        df = df.where(F.col(col).isin(values)) if values else df.where(F.lit(False))
    return df


def drill(df: DataFrame, equals: Mapping[str, object | None]) -> DataFrame:
    """Chained equality filters; a ``None`` value leaves that column free."""
    for col, value in equals.items():
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def categories(spark, labels: Sequence[str], label_col: str, ord_col: str = "ord") -> DataFrame:
    """Small dimension of ordered labels (label, ord 1..n)."""
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels, start=1)],
                                 f"{label_col} string, {ord_col} int")
