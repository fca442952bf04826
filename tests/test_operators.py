"""Operators against brute-force Python on small inputs the tests build."""

import random
import statistics
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from leadscope.operators.asof import first_after_anchor
from leadscope.operators.relational import (filter_in, latest_by_key, value_counts, with_shown_total)
from leadscope.operators.stats import distinct_count_approx, exact_median
from leadscope.plans.identity import connected_components
from leadscope.plans.sales import days_histogram


def test_latest_by_key_ties_and_nulls(spark):
    rows = [("k1", 1, "a"), ("k1", 2, None), ("k1", 2, "b"), ("k2", None, "z"), ("k2", None, "y"),
            ("k3", 5, "q"), ("k3", 5, "q")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in latest_by_key(df, ["k"], ["t"]).collect()}
    assert got == {"k1": (2, "b"), "k2": (None, "z"), "k3": (5, "q")}


def _events(n_keys=30, hot_rows=3000, seed=3):
    rnd = random.Random(seed)
    t0 = datetime(2026, 1, 1)
    rows, eid = [], 0
    for k in range(n_keys):
        n = hot_rows if k == 0 else rnd.randint(0, 40)
        for _ in range(n):
            eid += 1
            kind = rnd.choice(["b", "r", "r", "r", "x"])
            agent = rnd.choice([None, "A", "B", "S"])
            rows.append((f"k{k}", f"e{eid:06d}", t0 + timedelta(minutes=rnd.randint(0, 5000)), kind, agent))
    # same instant for two replies of one key: the smaller event id wins
    rows += [("k1", "e900001", t0 + timedelta(minutes=6000), "r", "B"),
             ("k1", "e900000", t0 + timedelta(minutes=6000), "r", "A")]
    return rows


def _brute_first(rows):
    out = {}
    for k in {r[0] for r in rows}:
        rs = [r for r in rows if r[0] == k]
        anchors = [r[2] for r in rs if r[3] == "b"]
        if not anchors:
            continue
        a = min(anchors)
        later = sorted((r[2], r[1], r[4]) for r in rs if r[3] == "r" and r[2] > a)
        com = [x for x in later if x[2] is not None and x[2] != "S"]
        out[k] = (a, com[0] if com else None, later[0][0] if later else None)
    return out


def test_first_after_anchor_salted_equals_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, id string, ts timestamp_ntz, kind string, agent string")
    expected = _brute_first(rows)
    for rows_per_task in (None, 200, 20):
        got = first_after_anchor(
            df, ["k"], "ts", "id", F.col("kind") == "b", F.col("kind") == "r",
            {"com": (F.col("agent").isNotNull() & (F.col("agent") != "S"), ["agent"]), "any": (F.lit(True), [])},
            rows_per_task=rows_per_task, sample_fraction=0.5).collect()
        res = {r.k: (r.anchor, tuple(r.com) if r.com else None, r["any"].ts if r["any"] else None) for r in got}
        assert res == expected


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 50) if rnd.random() > 0.1 else None) for g in "abc" for _ in range(rnd.randint(1, 60))]
    rows.append(("d", None))
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    for g in "abc":
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g] == statistics.median(vals)
    assert "d" not in got
    assert exact_median(df, "v").first()[0] == statistics.median([v for _, v in rows if v is not None])


def test_distinct_count_approx_exact_small_close_large(spark):
    small = spark.createDataFrame([("s", f"r{i % 700}") for i in range(2000)] + [("s", None)], "g string, v string")
    large = spark.range(0, 60000).select(F.lit("l").alias("g"), (F.col("id") % 50000).cast("string").alias("v"))
    got = {r.g: r.n_aprox for r in distinct_count_approx(small.unionByName(large), ["g"], "v").collect()}
    assert got["s"] == 700
    assert abs(got["l"] - 50000) <= 0.05 * 50000


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), f"key{rnd.randint(0, 90)}") for _ in range(100)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    ndf = spark.createDataFrame([(n,) for n in nodes], "internal_customer_id string")
    edf = spark.createDataFrame(edges, "internal_customer_id string, key string")
    got = {r.internal_customer_id: r.label for r in connected_components(ndf, edf).collect()}
    assert got == expected


def test_histogram_nice_steps(spark):
    vals = [-3, 0, 1, 5, 7, 44, 98, None]
    df = spark.createDataFrame([(v,) for v in vals], "dias_hasta_venta long")
    got = sorted(tuple(r) for r in days_histogram(df).collect())
    # range 101 -> step 5 (101 / 5 <= 30)
    assert got == [(-5, 0, 1), (0, 5, 2), (5, 10, 2), (40, 45, 1), (95, 100, 1)]
    assert days_histogram(df.where("false")).count() == 0


def test_value_counts_filter_in_and_shown_total(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "x string, y int")
    assert [tuple(r) for r in value_counts(df, "x", 2).collect()] == [("a", 2), ("b", 1)]
    assert filter_in(df, {"x": []}).count() == 0
    assert filter_in(df, {"x": None}).count() == 5
    kept = with_shown_total(df.where("y > 2"), df).select("shown", "total").distinct().collect()
    assert [tuple(r) for r in kept] == [(3, 5)]


def test_connected_components_long_chain(spark):
    # a path of 60 customers linked pairwise through shared keys, ids shuffled
    rnd = random.Random(2)
    nodes = [f"n{i:03d}" for i in range(60)]
    order = nodes[:]
    rnd.shuffle(order)
    edges = [(order[i], f"k{i}") for i in range(59)] + [(order[i + 1], f"k{i}") for i in range(59)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "internal_customer_id string")
    edf = spark.createDataFrame(edges, "internal_customer_id string, key string")
    labels = {r.label for r in connected_components(ndf, edf, max_rounds=60).collect()}
    assert labels == {"n000"}


def test_broadcast_leads_with_one_customer_holding_a_third(spark, small):
    from leadscope.operators.asof import heavy_keys
    from leadscope.plans import broadcast
    from leadscope.sources import tables
    events, prof, settings = (tables.crm_events(spark, small), tables.lead_profiles(spark, small),
                              tables.brand_settings(spark, small))
    leads = broadcast.broadcast_leads(events, prof, settings, rows_per_task=None)
    hot = leads.where("respondio_agente = 1").orderBy("dataset", "internal_customer_id").first()
    n = events.count()
    # Made-up replies for the test: copies of the hot customer's events with new ids
    # and later times, until that customer holds about a third of all rows.
    base = events.where((F.col("dataset") == hot.dataset) & (F.col("internal_customer_id") == hot.internal_customer_id))
    copies = max(1, (n // 2) // max(1, base.count()))
    extra = (base.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
             .select(F.concat(F.col("event_id"), F.lit("_"), F.col("_i").cast("string")).alias("event_id"),
                     "dataset", "internal_customer_id",
                     (F.col("timestamp") + F.expr("make_dt_interval(0, 0, 0, _i + 1)")).alias("timestamp"),
                     "name", "data"))
    skewed = events.unionByName(extra)
    keys = ["dataset", "internal_customer_id"]
    found = heavy_keys(skewed.select(*keys), keys, rows_per_task=200, sample_fraction=0.2)
    assert found is not None
    assert (hot.dataset, hot.internal_customer_id) in {(r.dataset, r.internal_customer_id) for r in found.collect()}
    plain = broadcast.broadcast_leads(skewed, prof, settings, rows_per_task=None)
    salted = broadcast.broadcast_leads(skewed, prof, settings, rows_per_task=200)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
