"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

MAX_ROUNDS = 200


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over undirected edges (u, v), u != v.

    Large-star links every larger neighbour of u to the smallest node of u's
    closed neighbourhood; small-star links u and its smaller neighbours to the
    smallest of them.  Both are a ``min`` aggregate per node and a join.
    """
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if large:
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        smaller = both.where(F.col("v") < F.col("u"))
        m = smaller.groupBy("u").agg(F.min("v").alias("m"))
        out = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(m.select("u", F.col("m").alias("v")))
    return _ordered(out)


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def component_roots(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(u, v) links -> (node, root) with the smallest node of its component, for every linked node but the roots.

    Alternating large-star and small-star contraction (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until the links stop
    changing, which takes O(log^2 n) rounds.  Each round is checkpointed, so a
    lost executor repeats one round only.  Rounds are compared by the number of
    links and a checksum over them.
    """
    checkpoint_root(edges.sparkSession)
    state = lambda graph: tuple(graph.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
    graph = _ordered(edges).checkpoint()
    before = state(graph)
    for _ in range(max_rounds):
        if not before[0]:
            break
        graph = _stars(_stars(graph, large=True), large=False).checkpoint()
        now = state(graph)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return graph.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("root"))
