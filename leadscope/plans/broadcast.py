"""Broadcast response analysis.

For every brand that runs broadcasts (``broadcast_event`` set in the brand
settings): which customers accepted the promo, when each was first reached by
a broadcast, when a commercial agent (and anybody) first replied afterwards,
how many business minutes that took, and the customer's latest attributes.
All brands run in one job; the brand is the ``dataset`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ..functions.json import json_field
from ..functions.rules import response_bucket
from ..functions.text import lower_trim
from ..functions.time import (BusinessCalendar, business_minutes, wall_clock, weekday_name,
                              with_business_minutes)
from ..operators.asof import first_after_anchor
from ..sources import tables
from ..sources.brands import brand_specs, broadcast_brands
from ..sources.schemas import BRAND_SETTINGS

KEYS = ["dataset", "internal_customer_id"]
REPLY_EVENT = "chat_outbound_message_sent"
FAILED_TEMPLATE_EVENT = "chat_outbound_template_failed"
DEFAULT_SINCE = "2026-01-01 00:00:00"
# Agent accounts whose replies do not count as commercial (supervisor accounts).
DEFAULT_EXCLUDED_AGENTS = ("Supervisor 1", "Supervisor 2", "Supervisor 3", "Supervisor 4")

LEAD_COLUMNS = ["dataset", "internal_customer_id", "apellido", "telefono", "agente_asignado",
                "fecha_difusion", "dia_semana_difusion", "fecha_primera_respuesta",
                "agente_respuesta", "respondio_agente", "minutos_habiles_respuesta",
                "minutos_habiles_respuesta_todos", "bucket_respuesta", "objecion_preaprobacion",
                "actitud_preaprobacion", "etapa_funnel"]


_S, _T, _I, _L = StringType(), TimestampNTZType(), IntegerType(), LongType()
LEADS_SCHEMA = StructType([StructField(n, t) for n, t in [
    ("dataset", _S), ("internal_customer_id", _S), ("apellido", _S), ("telefono", _S),
    ("agente_asignado", _S), ("fecha_difusion", _T), ("dia_semana_difusion", _S),
    ("fecha_primera_respuesta", _T), ("agente_respuesta", _S), ("respondio_agente", _I),
    ("minutos_habiles_respuesta", _L), ("minutos_habiles_respuesta_todos", _L), ("bucket_respuesta", _S),
    ("objecion_preaprobacion", _S), ("actitud_preaprobacion", _S), ("etapa_funnel", _S)]])


def since_instant(since: str | datetime) -> Column:
    """UTC instant literal of a start bound."""
    return F.lit(str(since)).cast("timestamp")


class BroadcastConfig:
    """Settings of the broadcasting brands, read once.

    ``frame`` is a small frame built from the collected (size-checked) rows
    and marked for broadcast, so every join with it is a broadcast hash join
    and the settings table is read once per query.
    """

    def __init__(self, settings: DataFrame):
        if isinstance(settings, BroadcastConfig):
            self.specs, self.frame = settings.specs, settings.frame
            return
        self.specs = [s for s in brand_specs(settings) if s.broadcast_event]
        rows = [tuple(getattr(s, f) for f in BRAND_SETTINGS.fieldNames()) for s in self.specs]
        self.frame = F.broadcast(settings.sparkSession.createDataFrame(rows, BRAND_SETTINGS))

    @property
    def event_names(self) -> list[str]:
        return sorted({s.broadcast_event for s in self.specs})

    def cols(self, *names: str) -> DataFrame:
        return self.frame.select("dataset", *names)


def _cfg(settings) -> BroadcastConfig:
    return settings if isinstance(settings, BroadcastConfig) else BroadcastConfig(settings)


def _accepted_flag() -> Column:
    return (lower_trim("promo") == F.col("promo_value")) & (
        ~F.col("requires_accepted_flag") | (lower_trim("promo_aceptada") == F.lit("true")))


def accepted_customers(profiles: DataFrame, settings) -> DataFrame:
    """Distinct (dataset, customer) with an accepted promo in any saved version."""
    cfg = _cfg(settings)
    p = profiles.select(*KEYS, "promo", "promo_aceptada").join(
        cfg.cols("promo_value", "requires_accepted_flag"), "dataset")
    return p.where(_accepted_flag()).select(*KEYS).distinct()


def _broadcast_events(events: DataFrame, cfg: BroadcastConfig, since) -> DataFrame:
    """Events since the start that are a brand's broadcast or a chat reply, with brand settings."""
    names = cfg.event_names + [REPLY_EVENT]
    return (events.where((F.col("timestamp") >= since_instant(since)) & F.col("name").isin(names))
            .join(cfg.cols("broadcast_event", "broadcast_zone"), "dataset"))


def first_broadcast(events: DataFrame, settings, since=DEFAULT_SINCE, zone: str | None = None) -> DataFrame:
    """Earliest broadcast instant per (dataset, customer) since ``since``, UTC and local."""
    cfg = _cfg(settings)
    first = (events.where((F.col("timestamp") >= since_instant(since)) & F.col("name").isin(cfg.event_names))
             .select(*KEYS, "name", "timestamp").join(cfg.cols("broadcast_event"), "dataset")
             .where(F.col("name") == F.col("broadcast_event"))
             .groupBy(*KEYS).agg(F.min("timestamp").alias("ts_difusion_utc")))
    z = F.lit(zone) if zone else F.col("broadcast_zone")
    return (first.join(cfg.cols("broadcast_zone"), "dataset")
            .select(*KEYS, "ts_difusion_utc", wall_clock("ts_difusion_utc", z).alias("ts_difusion_local")))


def _replies(events: DataFrame, cfg: BroadcastConfig, since, excluded_agents: Sequence[str],
             rows_per_task: int | None) -> DataFrame:
    ev = _broadcast_events(events, cfg, since)
    is_reply = F.col("name") == F.lit(REPLY_EVENT)
    ev = ev.withColumn("agent", F.when(is_reply, json_field("data", "agent_name")))
    commercial = F.col("agent").isNotNull() & ~F.col("agent").isin(list(excluded_agents))
    return first_after_anchor(
        ev, KEYS, "timestamp", "event_id",
        is_anchor=F.col("name") == F.col("broadcast_event"),
        is_candidate=is_reply,
        firsts={"commercial": (commercial, ["agent"]), "any": (F.lit(True), [])},
        rows_per_task=rows_per_task)


def first_reply_after_broadcast(events: DataFrame, settings, since=DEFAULT_SINCE,
                                excluded_agents: Sequence[str] = DEFAULT_EXCLUDED_AGENTS,
                                rows_per_task: int | None = 2_000_000) -> DataFrame:
    """First reply strictly after the first broadcast: commercial (with agent) and by anyone."""
    r = _replies(events, _cfg(settings), since, excluded_agents, rows_per_task)
    return r.select(*KEYS, F.col("anchor").alias("anchor_utc"),
                    F.col("commercial.ts").alias("first_commercial_utc"),
                    F.col("commercial.agent").alias("agente"),
                    F.col("any.ts").alias("first_any_utc"))


def business_minutes_to_any_reply(events: DataFrame, settings, since=DEFAULT_SINCE,
                                  calendar: BusinessCalendar | None = None, zone: str | None = None,
                                  rows_per_task: int | None = 2_000_000) -> DataFrame:
    """Business minutes from first broadcast to the first reply by anyone, local wall clocks."""
    cfg = _cfg(settings)
    r = _replies(events, cfg, since, (), rows_per_task)
    z = F.lit(zone) if zone else F.col("broadcast_zone")
    out = r.join(cfg.cols("broadcast_zone"), "dataset").select(
        *KEYS, wall_clock("anchor", z).alias("desde"), wall_clock(F.col("any.ts"), z).alias("hasta"))
    return out.withColumn("minutos", business_minutes("desde", "hasta", calendar))


_ATTRS = ["last_name", "id", "agente_asignado", "etapa_funnel", "actitud_preaprobacion",
          "objecion_preaprobacion"]


def _latest_attributes(profiles: DataFrame, cfg: BroadcastConfig) -> DataFrame:
    """Accepted customers with their latest profile version, in one aggregation."""
    p = (profiles.select(*KEYS, "_created_at", "promo", "promo_aceptada", *_ATTRS)
         .join(cfg.cols("promo_value", "requires_accepted_flag"), "dataset")
         .select(*KEYS, "_created_at", *_ATTRS, F.coalesce(_accepted_flag(), F.lit(False)).alias("_acc")))
    latest = p.groupBy(*KEYS).agg(
        F.max("_acc").alias("_acc"),
        F.max(F.struct("_created_at", *_ATTRS)).alias("_v"))
    return latest.where("_acc").select(*KEYS, *[F.col(f"_v.{a}").alias(a) for a in _ATTRS])


def broadcast_leads(events: DataFrame, profiles: DataFrame, settings,
                    since=DEFAULT_SINCE,
                    excluded_agents: Sequence[str] = DEFAULT_EXCLUDED_AGENTS,
                    calendar: BusinessCalendar | None = None,
                    rows_per_task: int | None = 2_000_000) -> DataFrame:
    """One row per accepted, broadcast-anchored customer of every broadcasting brand.

    Minutes are null when no working day lies between broadcast and reply, so a
    weekend-only reply keeps ``respondio_agente = 1`` with bucket 'Sin respuesta'.
    Plan: one aggregation over profiles (accepted flag and latest version), one
    forward as-of join over events; both come out hash-partitioned by the
    customer key, so joining them adds no shuffle.
    """
    cfg = _cfg(settings)
    replies = _replies(events, cfg, since, excluded_agents, rows_per_task)
    latest = _latest_attributes(profiles, cfg)
    z = F.col("broadcast_zone")
    joined = replies.join(latest, KEYS).join(cfg.cols("broadcast_zone", "has_attitude", "has_objection"),
                                             "dataset")
    out = joined.select(
        *KEYS,
        F.col("last_name").alias("apellido"),
        F.col("id").alias("telefono"),
        "agente_asignado",
        wall_clock("anchor", z).alias("fecha_difusion"),
        wall_clock(F.col("commercial.ts"), z).alias("fecha_primera_respuesta"),
        wall_clock(F.col("any.ts"), z).alias("_any_local"),
        F.col("commercial.agent").alias("agente_respuesta"),
        F.when(F.col("commercial").isNotNull(), 1).otherwise(0).cast("int").alias("respondio_agente"),
        F.when(F.col("has_objection"), F.col("objecion_preaprobacion")).alias("objecion_preaprobacion"),
        F.when(F.col("has_attitude"), F.col("actitud_preaprobacion")).alias("actitud_preaprobacion"),
        "etapa_funnel")
    out = with_business_minutes(out, "fecha_difusion", "fecha_primera_respuesta", "minutos_habiles_respuesta",
                                calendar)
    out = with_business_minutes(out, "fecha_difusion", "_any_local", "_min_any", calendar)
    out = (out.withColumn("dia_semana_difusion", weekday_name("fecha_difusion"))
           .withColumn("minutos_habiles_respuesta_todos", F.coalesce("minutos_habiles_respuesta", "_min_any"))
           .withColumn("bucket_respuesta", response_bucket("minutos_habiles_respuesta")))
    return out.select(*LEAD_COLUMNS)


def targeted_customers(profiles: DataFrame, events: DataFrame, settings,
                       since=DEFAULT_SINCE, distinct: bool = True) -> DataFrame:
    """(dataset, customer) targeted by the promo: tagged in a profile version
    (any date) or with a failed promo template since ``since``.  With
    ``distinct=False`` repeats are kept (for sketches that ignore them)."""
    s = _cfg(settings).cols("promo_value")
    tagged = (profiles.select(*KEYS, "promo").join(s, "dataset")
              .where(lower_trim("promo") == F.col("promo_value")).select(*KEYS))
    failed = (events.where((F.col("name") == F.lit(FAILED_TEMPLATE_EVENT)) &
                           (F.col("timestamp") >= since_instant(since)))
              .select(*KEYS, "data").join(s, "dataset")
              .where(json_field("data", "message_template") == F.col("promo_value"))
              .select(*KEYS))
    both = tagged.unionByName(failed)
    return both.distinct() if distinct else both


def total_sent(profiles: DataFrame, events: DataFrame, settings,
               since=DEFAULT_SINCE) -> DataFrame:
    """Per broadcasting brand: distinct promo-targeted customers (0 when none)."""
    cfg = _cfg(settings)
    counts = targeted_customers(profiles, events, cfg, since).groupBy("dataset") \
        .agg(F.count(F.lit(1)).alias("n"))
    s = cfg.cols()
    return (s.join(counts, "dataset", "left")
            .select("dataset", F.coalesce("n", F.lit(0)).cast("long").alias("total_enviados")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, base: str):
    return (tables.crm_events(spark, base), tables.lead_profiles(spark, base),
            tables.brand_settings(spark, base))


def broadcast_leads_frame(spark: SparkSession, base: str, since=DEFAULT_SINCE,
                          excluded_agents: Sequence[str] = DEFAULT_EXCLUDED_AGENTS) -> DataFrame:
    """Lazy broadcast lead rows of every broadcasting brand in ``base``."""
    events, profiles, settings = _inputs(spark, base)
    return broadcast_leads(events, profiles, settings, since, excluded_agents)


def broadcast_leads_job(spark: SparkSession, base: str, since=DEFAULT_SINCE,
                        excluded_agents: Sequence[str] = DEFAULT_EXCLUDED_AGENTS,
                        out: str | None = None, per_brand_layout: bool = False) -> DataFrame:
    """All brands in one job: brands whose inputs fail to open are left out, the
    rest run; fails only when none loads.  With ``per_brand_layout`` each brand has
    its own folder ``<base>/<dataset>`` of events and profiles.  The result is written partitioned by
    dataset, one status row per brand (loaded, error text) beside it in
    ``<out>_brand_status``, and the written result is returned."""
    from ..session import work_dir
    from ..sources.brands import check_brand_inputs, read_brands, require_some_loaded
    settings = tables.brand_settings(spark, base)
    status = check_brand_inputs(spark, base, brand_specs(settings), per_brand_layout=per_brand_layout).collect()
    loaded = require_some_loaded(status)
    events, profiles = (read_brands(spark, base, table, loaded, per_brand_layout) for table in ("crm_events", "lead_profiles"))
    leads = broadcast_leads(events, profiles, settings.where(F.col("dataset").isin(loaded)), since,
                            excluded_agents)
    out = out or work_dir(spark, "broadcast_leads")
    leads.write.mode("errorifexists").partitionBy("dataset").parquet(out)
    spark.createDataFrame(status, "brand string, dataset string, loaded boolean, error string") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out}_brand_status")
    return spark.read.schema(LEADS_SCHEMA).parquet(out).select(*LEAD_COLUMNS)


def accepted_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return accepted_customers(tables.lead_profiles(spark, base), tables.brand_settings(spark, base))


def first_broadcast_job(spark: SparkSession, base: str, since=DEFAULT_SINCE,
                        zone: str | None = None) -> DataFrame:
    return first_broadcast(tables.crm_events(spark, base), tables.brand_settings(spark, base), since, zone)


def first_reply_after_broadcast_job(spark: SparkSession, base: str, since=DEFAULT_SINCE,
                                    excluded_agents: Sequence[str] = DEFAULT_EXCLUDED_AGENTS) -> DataFrame:
    return first_reply_after_broadcast(tables.crm_events(spark, base), tables.brand_settings(spark, base),
                                       since, excluded_agents)


def business_minutes_to_any_reply_job(spark: SparkSession, base: str, since=DEFAULT_SINCE,
                                      calendar: BusinessCalendar | None = None) -> DataFrame:
    return business_minutes_to_any_reply(tables.crm_events(spark, base),
                                         tables.brand_settings(spark, base), since, calendar)


def total_sent_job(spark: SparkSession, base: str, since=DEFAULT_SINCE) -> DataFrame:
    events, profiles, settings = _inputs(spark, base)
    return total_sent(profiles, events, settings, since)


def anchor_campaigns(events: DataFrame, settings, since=DEFAULT_SINCE) -> DataFrame:
    """Campaign field of each customer's first broadcast (ties on time: smallest event_id)."""
    cfg = _cfg(settings)
    first = (events.where((F.col("timestamp") >= since_instant(since)) & F.col("name").isin(cfg.event_names))
             .select(*KEYS, "name", "timestamp", "event_id", "data").join(cfg.cols("broadcast_event"), "dataset")
             .where(F.col("name") == F.col("broadcast_event"))
             .groupBy(*KEYS).agg(F.min(F.struct("timestamp", "event_id", "data")).alias("_first")))
    return first.select(*KEYS, json_field(F.col("_first.data"), "campaign").alias("campaign"))
