"""Waits and follow-ups in chats: plain versions, hot customers and the inverted business calendar."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from leadscope.functions.time import BusinessCalendar, business_deadline, business_minutes
from leadscope.operators.following import with_next
from leadscope.plans import chats, chats_sql

from sqlcheck import assert_same


@pytest.mark.parametrize("slice_seconds", [86_400, 7, 10**9])
def test_next_target_equals_brute_force(spark, slice_seconds):
    """Times repeat, some events are copies, and one key has most rows."""
    rng = random.Random(4)
    made = [(rng.choice("aaaab"), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.randrange(300)), f"e{i:03d}", rng.random() < 0.2) for i in range(400)]
    events = spark.createDataFrame(made + made[:50], "key string, at timestamp, id string, reply boolean")
    found = with_next(events, ["key"], "at", "id", F.col("reply"), ["key"], "next", slice_seconds).select("id", "next.tiebreak").collect()
    expected = [(i, min(((t, j) for k, t, j, r in made if r and k == key and t > at), default=(None, None))[1]) for key, at, i, reply in made if not reply]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_slices_of_a_customer_are_separate_groups(spark, small):
    """The window over messages has the slice among its keys, so one customer isn't one task."""
    plan = chats.chat_waits_job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert any("_slice" in line and "_within" in line for line in plan.splitlines() if "Window" in line)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(chats.chat_waits_job, chats_sql.CHAT_WAITS_SQL), (chats.broadcast_followups_job, chats_sql.BROADCAST_FOLLOWUPS_SQL)], ids=["waits", "followups"])
def test_chat_reports_match_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), sql, base)


def test_more_hours_never_count_fewer_replies(spark, small):
    count = lambda hours: {(r.dataset, r.internal_customer_id): r.respuestas_posteriores for r in chats.broadcast_followups_job(spark, small, business_hours=hours).collect()}
    few, many = count(1), count(30)
    assert few.keys() == many.keys() and all(few[k] <= many[k] for k in few) and sum(few.values()) < sum(many.values())


@pytest.mark.parametrize("calendar", [BusinessCalendar(), BusinessCalendar(frozenset({2, 6, 7}), 0, 1440), BusinessCalendar(frozenset({3}), 600, 601)])
def test_deadline_inverts_business_minutes(spark, calendar):
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    pairs = [(a := start + dt.timedelta(seconds=rng.randrange(3_000_000)), a + dt.timedelta(seconds=rng.randrange(rng.choice([9_000, 2_000_000])))) for _ in range(1500)]
    frame = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz").withColumn("used", F.coalesce(business_minutes("a", "b", calendar), F.lit(0)))
    for minutes in (0, 45, 600, 1999):
        assert frame.where((F.col("used") <= minutes) != (F.col("b") < business_deadline("a", minutes, calendar))).count() == 0
