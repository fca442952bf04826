"""Alerts for late replies against SQL, in any order of arrival, and over restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leadscope.plans import chats_sql
from leadscope.sources import tables
from leadscope.streaming.reply_alerts import ReplyAlerts, late_reply_alerts_job, long_waits, start_reply_alerts

from reads import counted
from sqlcheck import assert_same, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(late_reply_alerts_job(spark, base), chats_sql.LATE_REPLY_ALERTS_SQL, base)


def test_batches_in_any_order_and_restarts_equal_one_run(spark, small, scratch):
    """Files arrive one by one, the latest events first; the stream stops after each, and the first file comes twice."""
    source, checkpoint = os.path.join(scratch, "events"), os.path.join(scratch, "checkpoint")
    events, settings = tables.crm_events(spark, small), tables.brand_settings(spark, small)
    alerts = lambda: ReplyAlerts(spark, os.path.join(scratch, "store"), settings)
    for i, month in enumerate([3, 1, 12, 11, 2, 10, 3]):
        events.where(f"month(timestamp) = {month}").coalesce(1).write.parquet(f"{source}/part{i}")
        start_reply_alerts(tables.event_stream(spark, source), alerts(), checkpoint).awaitTermination()
    assert_same(alerts().read(), chats_sql.LATE_REPLY_ALERTS_SQL, small)


def test_alert_comes_while_waiting_and_goes_with_a_late_answer(spark, small, scratch):
    """Messages made up for the test.  The customer has written on a Friday, an hour before closing time."""
    settings = tables.brand_settings(spark, small)
    zone = settings.where("dataset = 'lot_aurora'").first()["broadcast_zone"]
    local = lambda text: spark.sql(f"select to_utc_timestamp('{text}', '{zone}')").first()[0].astimezone(dt.timezone.utc)
    event = lambda i, when, name, who="made-up": (f"e{i}", "lot_aurora", who, when, name, None)
    alerts = ReplyAlerts(spark, scratch, settings)
    columns = "event_id string, dataset string, internal_customer_id string, timestamp timestamp, name string, data string"
    send = lambda *rows: alerts.apply(spark.createDataFrame(rows, columns))
    send(event(1, local("2026-01-09 17:00:30"), "chat_inbound_message_received"))
    assert alerts.read().count() == 0
    send(event(2, local("2026-01-12 10:59:59"), "page_viewed", "another"))
    assert alerts.read().count() == 0
    send(event(3, local("2026-01-12 11:00:00"), "page_viewed", "another"))
    (alert,) = alerts.read().collect()
    assert alert.alerta.astimezone(dt.timezone.utc) == local("2026-01-12 11:00:00") and alert.respondido is None
    send(event(4, local("2026-01-12 10:30:00"), "chat_outbound_message_sent"))
    assert alerts.read().count() == 0


def test_new_events_are_read_twice(spark, small, scratch):
    """Also where customers, names or times are missing and events come twice; nothing to alert about without messages."""
    events, settings = tables.crm_events(spark, small).where("dataset in ('lot_aurora', 'lot_boreal')"), tables.brand_settings(spark, small)
    without = lambda name, n: F.when(F.xxhash64("event_id", F.lit(name)) % n != 0, F.col(name)).alias(name)
    events = events.select("event_id", "dataset", without("internal_customer_id", 9), without("timestamp", 50), without("name", 7), "data")
    new, times_read = counted(events.unionByName(events.where("xxhash64(event_id) % 5 = 0")))
    alerts = ReplyAlerts(spark, scratch, settings)
    alerts.apply(events.where("name = 'page_viewed'").limit(0))
    assert alerts.read().count() == 0
    alerts.apply(new)
    assert times_read() == 2
    latest = events.agg(F.max("timestamp")).first()[0]
    expected = long_waits(events, settings).where(F.col("internal_customer_id").isNotNull() & (F.col("respondido").isNotNull() | (F.col("alerta") <= F.lit(latest))))
    assert rows(alerts.read().toPandas()) == rows(expected.toPandas()) != []
