"""How long customers wait for answers in chats, and how conversations go on after the first answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import json_field
from ..functions.time import BusinessCalendar, business_deadline, business_minutes, wall_clock
from ..operators.following import with_next
from ..sources import tables
from ..sources.brands import brand_specs
from . import broadcast as bc

KEYS = bc.KEYS
MESSAGE_EVENT = "chat_inbound_message_received"


def brand_zones(settings: DataFrame) -> DataFrame:
    """dataset and broadcast_zone of every brand, from the size-checked settings, for broadcast joins."""
    rows = [(s.dataset, s.broadcast_zone) for s in brand_specs(settings)]
    return F.broadcast(settings.sparkSession.createDataFrame(rows, "dataset string, broadcast_zone string"))


def chat_waits(events: DataFrame, settings: DataFrame, calendar: BusinessCalendar | None = None) -> DataFrame:
    """One row for each stretch in which a customer waited for a chat answer.

    A stretch is all messages of a customer with the same next reply: when the
    first came, how many there were, who replied when, and the business minutes
    in between.  Messages without any later reply form one open stretch.
    Events of datasets without brand settings are left out; copies of an event
    count once.
    """
    names = F.col("name").isin(MESSAGE_EVENT, bc.REPLY_EVENT)
    is_reply = F.col("name") == bc.REPLY_EVENT
    chats = events.where(names).join(brand_zones(settings), "dataset").select(
        *KEYS, "broadcast_zone", "timestamp", "event_id", "name", F.when(is_reply, json_field("data", "agent_name")).alias("agent"))
    waits = with_next(chats, KEYS, "timestamp", "event_id", is_reply, ["agent"], "answer").groupBy(*KEYS, F.col("answer.ts").alias("respondido")).agg(
        F.min("timestamp").alias("espera_desde"), F.count(F.lit(1)).alias("mensajes"), F.min("answer.agent").alias("agente"), F.min("broadcast_zone").alias("_zone"))
    local = waits.withColumns({"_from": wall_clock("espera_desde", F.col("_zone")), "_to": wall_clock("respondido", F.col("_zone"))})
    return local.select(*KEYS, "espera_desde", "mensajes", "respondido", "agente", business_minutes("_from", "_to", calendar).alias("minutos_habiles"))


def broadcast_followups(events: DataFrame, settings, since=bc.DEFAULT_SINCE, business_hours: int = 10, calendar: BusinessCalendar | None = None) -> DataFrame:
    """Per broadcast customer: when anybody first replied, and how many replies followed within some business hours.

    The end of those hours is computed once for each customer, so replies are
    only compared with two instants.  A customer without reply has 0.
    """
    cfg = bc.BroadcastConfig(settings)
    first = bc.first_reply_after_broadcast(events, cfg, since, ()).join(cfg.cols("broadcast_zone"), "dataset").select(
        *KEYS, "first_any_utc", "broadcast_zone", wall_clock("first_any_utc", F.col("broadcast_zone")).alias("primera_respuesta"))
    first = first.withColumn("_until", business_deadline("primera_respuesta", 60 * business_hours, calendar))
    replies = events.where((F.col("timestamp") >= bc.since_instant(since)) & (F.col("name") == bc.REPLY_EVENT)).select(*KEYS, "timestamp", "event_id")
    later = replies.join(first.where("first_any_utc is not null"), KEYS).where(
        (F.col("timestamp") > F.col("first_any_utc")) & (wall_clock("timestamp", F.col("broadcast_zone")) < F.col("_until")))
    counts = later.select(*KEYS, "event_id").distinct().groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return first.join(counts, KEYS, "left").select(*KEYS, "primera_respuesta", F.coalesce("_n", F.lit(0)).cast("long").alias("respuestas_posteriores"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def chat_waits_job(spark: SparkSession, base: str, calendar: BusinessCalendar | None = None) -> DataFrame:
    return chat_waits(tables.crm_events(spark, base), tables.brand_settings(spark, base), calendar)


def broadcast_followups_job(spark: SparkSession, base: str, since=bc.DEFAULT_SINCE, business_hours: int = 10) -> DataFrame:
    return broadcast_followups(tables.crm_events(spark, base), tables.brand_settings(spark, base), since, business_hours)
