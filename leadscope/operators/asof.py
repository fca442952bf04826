"""Forward as-of join: for every key, the first events strictly after its anchor.

``anchor`` of a key = earliest timestamp among its anchor events.  For each
named condition the operator returns the earliest later event satisfying it,
as a struct ``(ts, tiebreak, carried...)`` (ties on ts broken by the tiebreak
column), so every step is a ``min`` and combines map-side.

Plan: anchors are a partial/final ``min`` aggregate.  Candidate events are
joined to their key's anchor (equi-join on the key, range condition
``ts > anchor``) and reduced with ``min``.  Keys that hold a large share of the
events are found from a sample and spread over several salt buckets; their
anchor row is replicated once per bucket, so one customer with a third of all
events still spreads over many tasks.  Salting never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound on the number of heavy keys that get salted (their list is broadcast).
MAX_HEAVY_KEYS = 10_000


def heavy_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int,
               sample_fraction: float = 0.01, seed: int = 17,
               max_salt: int = 1024) -> DataFrame:
    """Keys whose estimated row count exceeds ``rows_per_task``, with a salt count (None if none).

    Estimated from a Bernoulli sample; a key missed or over-estimated only
    changes the work split, never the result.  At most MAX_HEAVY_KEYS keys (the
    largest) are kept, so the list has a proven size bound.
    """
    spark = df.sparkSession
    est = (df.select(*keys).sample(False, sample_fraction, seed)
           .groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(sample_fraction)).alias("est"))
           .where(F.col("est") > F.lit(rows_per_task))
           .orderBy(F.col("est").desc(), *[F.col(k) for k in keys])
           .limit(MAX_HEAVY_KEYS))
    rows = est.collect()
    if not rows:
        return None
    data = [tuple(r[k] for k in keys) + (int(min(max_salt, max(2, math.ceil(r["est"] / rows_per_task)))),)
            for r in rows]
    schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys) + ", _salts int"
    return spark.createDataFrame(data, schema)


def first_after_anchor(events: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                       is_anchor: Column, is_candidate: Column,
                       firsts: Mapping[str, tuple[Column, Sequence[str]]],
                       rows_per_task: int | None = 2_000_000,
                       sample_fraction: float = 0.01) -> DataFrame:
    """Anchor and first later events per key.

    ``firsts`` maps an output name to ``(condition, carried columns)``; the
    output column is null or a struct ``(ts, tiebreak, *carried)`` of the
    earliest candidate event with ``ts > anchor`` satisfying the condition.
    Keys without anchor events are absent; anchored keys without such events
    keep null structs.  ``rows_per_task=None`` disables salting.
    """
    keys = list(keys)
    anchors = (events.where(is_anchor).groupBy(*keys).agg(F.min(ts).alias("_anchor")))

    flags = {name: cond for name, (cond, _) in firsts.items()}
    carried = sorted({c for _, (_, cs) in firsts.items() for c in cs})
    cand = events.where(is_candidate).select(
        *keys, F.col(ts).alias("_ts"), F.col(tiebreak).alias("_tb"),
        *[F.col(c) for c in carried], *[cond.alias(f"_is_{name}") for name, cond in flags.items()])

    heavy = heavy_keys(cand, keys, rows_per_task, sample_fraction) if rows_per_task else None
    if heavy is not None:
        heavy = F.broadcast(heavy)
        cand = (cand.join(heavy, keys, "left")
                .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                            .otherwise(F.pmod(F.xxhash64("_tb"), F.col("_salts")).cast("int")))
                .drop("_salts"))
        anchors = (anchors.join(heavy, keys, "left")
                   .withColumn("_salt", F.explode(F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                                                  .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
                   .drop("_salts"))
        join_keys = keys + ["_salt"]
    else:
        join_keys = keys

    a, c = anchors.alias("a"), cand.alias("c")
    cond = [F.col(f"a.{k}") == F.col(f"c.{k}") for k in join_keys] + [F.col("c._ts") > F.col("a._anchor")]
    joined = a.join(c, cond, "left").select(
        *[F.col(f"a.{k}").alias(k) for k in keys], F.col("a._anchor").alias("_anchor"),
        *[F.col(f"c.{x}").alias(x) for x in ["_ts", "_tb", *carried, *[f"_is_{n}" for n in flags]]])

    aggs = [F.min("_anchor").alias("anchor")]
    for name, (_, cs) in firsts.items():
        value = F.struct(F.col("_ts").alias("ts"), F.col("_tb").alias("tiebreak"),
                         *[F.col(x).alias(x) for x in cs])
        aggs.append(F.min(F.when(F.col(f"_is_{name}"), value)).alias(name))
    return joined.groupBy(*keys).agg(*aggs)
