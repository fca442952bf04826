"""The next event of a kind after every event, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(events: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, is_target: Column, carried: Sequence[str], out: str, slice_seconds: int = 86_400) -> DataFrame:
    """Rows that aren't targets, with the first target event strictly later than each.

    ``out`` is a struct ``(ts, tiebreak, *carried)``, null where no target
    follows; of targets at the same instant the smallest tiebreak counts.  Rows
    with equal tiebreak are copies and come out once.

    Each key is cut into slices of time, so a key with a large share of all rows
    is spread over as many tasks as it has slices.  Only where the rest of a
    slice has no target, the first one of a later slice is looked up, from one
    row for each key and slice.
    """
    keys, part = list(keys), "_slice"
    target = F.when(F.col("_target"), F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tiebreak"), *carried))
    sliced = events.withColumns({"_target": F.coalesce(is_target, F.lit(False)), part: F.floor(F.unix_seconds(ts) / slice_seconds)})

    # From the last instant of a slice to its first; at one instant targets come last, as they don't follow each other.
    backwards = Window.partitionBy(*keys, part).orderBy(F.col(ts).desc(), "_target", F.col(tiebreak).desc())
    within = sliced.select(
        "*", F.last(target, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_within"),
        F.lag(tiebreak).over(backwards).eqNullSafe(F.col(tiebreak)).alias("_copy")).where("not _target and not _copy")

    firsts = sliced.groupBy(*keys, part).agg(F.min(target).alias("_first"))
    later = Window.partitionBy(*keys).orderBy(F.col(part).desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = firsts.select(*keys, part, F.last("_first", ignorenulls=True).over(later).alias("_beyond")).where("_beyond is not null")
    return within.join(beyond, [*keys, part], "left").select(*events.columns, F.coalesce("_within", "_beyond").alias(out))
