"""Reports over broadcast lead rows (the output of ``broadcast.broadcast_leads``).

Each function takes the lead rows (and, where needed, per-brand totals) and
returns a small aggregate.  Feeding them a persisted or written lead table
computes the expensive part once for all reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import BUCKET_ORDER
from ..operators.relational import filter_in, pct, value_counts, with_shown_total
from ..operators.stats import distinct_count_approx, median_from_counts
from ..session import checkpoint_root, work_dir
from ..sources import sinks, tables
from . import broadcast as bc

TOP_AGENTS = 15

NO_RESPONSE_COLUMNS = ["dataset", "internal_customer_id", "apellido", "telefono", "agente_asignado",
                       "fecha_difusion", "actitud_preaprobacion", "objecion_preaprobacion"]

DETAIL_COLUMNS = ["dataset", "internal_customer_id", "apellido", "telefono", "agente_asignado",
                  "etapa_funnel", "fecha_difusion", "fecha_primera_respuesta", "agente_respuesta",
                  "respondio_agente", "horas_habiles", "bucket_respuesta", "actitud_preaprobacion",
                  "objecion_preaprobacion"]


def _count():
    return F.count(F.lit(1))


def _minutes_histogram(leads: DataFrame, by=()) -> DataFrame:
    """Leads per group and value of minutes to any reply (null included), with replies.

    Every headline number and exact median below derives from this small
    table, so the lead rows are read once.
    """
    m = "minutos_habiles_respuesta_todos"
    return leads.groupBy(*by, m).agg(_count().alias("_c"), F.sum("respondio_agente").cast("long").alias("_r"))


def broadcast_kpis(leads: DataFrame, sent: DataFrame) -> DataFrame:
    """Headline numbers: leads, replies, no reply, mean/median hours, accepted share of sent."""
    m = F.col("minutos_habiles_respuesta_todos")
    c = F.col("_c")
    head = median_from_counts(_minutes_histogram(leads), "minutos_habiles_respuesta_todos", "_c",
                              out="_median_min", extra={
                                  "total": F.coalesce(F.sum(c), F.lit(0)).cast("long"),
                                  "respondio": F.coalesce(F.sum("_r"), F.lit(0)).cast("long"),
                                  "sin_respuesta": F.coalesce(F.sum(F.when(m.isNull(), c)), F.lit(0)).cast("long"),
                                  "_mean": F.sum(m * c) / F.sum(F.when(m.isNotNull(), c)) / 60.0})
    total_sent = sent.agg(F.coalesce(F.sum("total_enviados"), F.lit(0)).cast("long").alias("total_enviados"))
    total = F.col("total")
    return (head.join(total_sent, how="inner")
            .select(total, "respondio",
                    pct(F.col("respondio"), total).alias("pct_respondio"),
                    (total - F.col("respondio")).alias("no_comercial"),
                    pct(total - F.col("respondio"), total).alias("pct_no_comercial"),
                    "sin_respuesta",
                    pct(F.col("sin_respuesta"), total).alias("pct_sin_respuesta"),
                    F.coalesce("_mean", F.lit(0.0)).alias("media_h"),
                    F.coalesce(F.col("_median_min") / 60.0, F.lit(0.0)).alias("mediana_h"),
                    "total_enviados",
                    pct(total, F.col("total_enviados")).alias("pct_aceptados")))


def _responded(leads: DataFrame, excluded_agents: Sequence[str]) -> DataFrame:
    agent = F.col("agente_respuesta")
    return leads.where((F.col("respondio_agente") == 1) &
                       ~F.coalesce(agent.isin(list(excluded_agents)), F.lit(False)))


def brand_response(leads: DataFrame) -> DataFrame:
    """Per brand: leads, with commercial reply, without, reply percentage."""
    g = leads.groupBy("dataset").agg(_count().alias("total"),
                                     F.sum("respondio_agente").cast("long").alias("respondio"))
    return g.select("dataset", "total", "respondio", (F.col("total") - F.col("respondio")).alias("no_respondio"),
                    pct(F.col("respondio"), F.col("total")).alias("pct_resp"))


def brand_response_long(leads: DataFrame) -> DataFrame:
    """Two rows per brand: 'Con respuesta' and 'Sin respuesta' counts."""
    wide = brand_response(leads).select("dataset", F.col("respondio").alias("Con respuesta"),
                                        F.col("no_respondio").alias("Sin respuesta"))
    return wide.unpivot(["dataset"], ["Con respuesta", "Sin respuesta"], "estado", "count") \
        .select("dataset", "estado", F.col("count").cast("long").alias("count"))


def _bucket_counts(leads: DataFrame, by: str) -> DataFrame:
    """Rows per (by, bucket) that occurs, with the group's total, in one aggregation.

    Buckets are a fixed list of labels, so each is a conditional count of one
    ``groupBy(by)``; ``stack`` turns them into rows.  No window, one shuffle.
    """
    b = F.col("bucket_respuesta")
    g = leads.groupBy(by).agg(_count().alias("_n"),
                              *[F.count_if(b == label).alias(f"_b{i}") for i, label in enumerate(BUCKET_ORDER, 1)])
    stack = ", ".join(f"'{label}', {i}, _b{i}" for i, label in enumerate(BUCKET_ORDER, 1))
    return (g.selectExpr(by, "_n", f"stack({len(BUCKET_ORDER)}, {stack}) as (bucket_respuesta, ord, count)")
            .where(F.col("count") > 0))


def brand_buckets(leads: DataFrame) -> DataFrame:
    """Bucket counts per brand with share of the brand's leads and bucket order."""
    return _bucket_counts(leads, "dataset").select(
        "dataset", "bucket_respuesta", F.col("ord").cast("int"), F.col("count").cast("long"),
        pct(F.col("count"), F.col("_n")).alias("pct"))


def agent_top_responses(leads: DataFrame, excluded_agents: Sequence[str] = bc.DEFAULT_EXCLUDED_AGENTS,
                        k: int = TOP_AGENTS) -> DataFrame:
    """Agents with most first commercial replies, top k."""
    return value_counts(_responded(leads, excluded_agents), "agente_respuesta", k)


def agent_response_time(leads: DataFrame, excluded_agents: Sequence[str] = bc.DEFAULT_EXCLUDED_AGENTS,
                        k: int = TOP_AGENTS) -> DataFrame:
    """Mean business minutes/hours to first commercial reply for the k agents with most timed replies."""
    r = _responded(leads, excluded_agents).where(
        F.col("minutos_habiles_respuesta").isNotNull() & F.col("agente_respuesta").isNotNull())
    g = r.groupBy(F.col("agente_respuesta").alias("agente")).agg(
        _count().alias("n"), F.avg("minutos_habiles_respuesta").alias("avg_min"))
    return (g.withColumn("avg_h", F.col("avg_min") / 60.0)
            .orderBy(F.col("n").desc(), F.col("agente").asc()).limit(k))


def agent_summary(leads: DataFrame, excluded_agents: Sequence[str] = bc.DEFAULT_EXCLUDED_AGENTS) -> DataFrame:
    """Every replying agent: reply count and mean business hours (1 decimal, half to even)."""
    r = _responded(leads, excluded_agents).where(F.col("agente_respuesta").isNotNull())
    return r.groupBy(F.col("agente_respuesta").alias("agente")).agg(
        _count().alias("respuestas"),
        F.bround(F.sum("minutos_habiles_respuesta") / (60 * F.count("minutos_habiles_respuesta")), 1).alias("tiempo_prom_h"))


def no_response_kpis(leads: DataFrame) -> DataFrame:
    """Leads without commercial reply, their share, and the brand with most of them."""
    per_brand = leads.groupBy("dataset").agg(_count().alias("_n"),
                                             F.count_if(F.col("respondio_agente") == 0).alias("_s"))
    head = per_brand.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"),
                         F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("sin_respuesta"))
    top = (per_brand.where(F.col("_s") > 0).orderBy(F.col("_s").desc(), F.col("dataset").asc()).limit(1)
           .select(F.col("dataset").alias("marca_top")))
    return head.join(top, how="left").select(
        "sin_respuesta", pct(F.col("sin_respuesta"), F.col("_n")).alias("pct"), "marca_top")


def no_response_by_brand(leads: DataFrame) -> DataFrame:
    """Per brand with at least one lead without commercial reply: count, brand total, share."""
    g = leads.groupBy("dataset").agg(F.count_if(F.col("respondio_agente") == 0).alias("sin_respuesta"),
                                     _count().alias("total"))
    return g.where(F.col("sin_respuesta") > 0).select(
        "dataset", "sin_respuesta", "total", pct(F.col("sin_respuesta"), F.col("total")).alias("pct"))


def no_response_by_agent(leads: DataFrame, k: int = TOP_AGENTS) -> DataFrame:
    """Assigned agents with most leads left without commercial reply, top k."""
    return value_counts(leads.where(F.col("respondio_agente") == 0), "agente_asignado", k)


def no_response_by_attitude(leads: DataFrame) -> DataFrame:
    """Leads without commercial reply per pre-approval attitude."""
    return value_counts(leads.where(F.col("respondio_agente") == 0), "actitud_preaprobacion")


def attitude_distribution(leads: DataFrame) -> DataFrame:
    return value_counts(leads, "actitud_preaprobacion")


def objection_distribution(leads: DataFrame) -> DataFrame:
    return value_counts(leads, "objecion_preaprobacion")


def buckets_by_weekday(leads: DataFrame) -> DataFrame:
    """Bucket counts per broadcast weekday with share of that weekday's leads."""
    return _bucket_counts(leads, "dia_semana_difusion").select(
        "dia_semana_difusion", "bucket_respuesta", F.col("count").cast("long").alias("n"),
        pct(F.col("count"), F.col("_n")).alias("pct"))


def broadcast_daily(leads: DataFrame) -> DataFrame:
    """Per brand and local broadcast date: leads, commercial replies, exact median minutes."""
    day = ["dataset", "fecha"]
    hist = _minutes_histogram(leads.withColumn("fecha", F.to_date("fecha_difusion")), day)
    out = median_from_counts(hist, "minutos_habiles_respuesta_todos", "_c", day, out="mediana_min", extra={
        "leads": F.sum("_c").cast("long"), "respondio": F.sum("_r").cast("long")})
    return out.select(*day, "leads", "respondio", "mediana_min")


def reply_minutes_quantiles_approx(leads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p25/p50/p75/p90 of business minutes to any reply, per brand.

    ``percentile_approx`` returns observed values whose rank error is at most
    n / accuracy.
    """
    q = leads.groupBy("dataset").agg(F.percentile_approx(
        "minutos_habiles_respuesta_todos", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"))
    return q.select("dataset", *[F.col("_q")[i].cast("long").alias(n)
                                 for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def total_sent_approx(targeted: DataFrame, settings: DataFrame) -> DataFrame:
    """Approximate distinct promo-targeted customers per broadcasting brand."""
    est = distinct_count_approx(targeted, ["dataset"], "internal_customer_id", out="total_aprox")
    brands = bc.broadcast_brands(settings).select("dataset")
    return brands.join(est, "dataset", "left").select(
        "dataset", F.coalesce("total_aprox", F.lit(0)).cast("long").alias("total_aprox"))


def total_sent_all_brands(targeted: DataFrame, per_brand: DataFrame) -> DataFrame:
    """Sum of per-brand totals next to distinct customers over all brands."""
    s = per_brand.agg(F.coalesce(F.sum("total_enviados"), F.lit(0)).cast("long").alias("suma_marcas"))
    d = targeted.agg(F.count_distinct("internal_customer_id").alias("distintos"))
    return s.join(d, how="inner").select("suma_marcas", "distintos")


def no_response_list(leads: DataFrame) -> DataFrame:
    return leads.where(F.col("respondio_agente") == 0).select(*NO_RESPONSE_COLUMNS)


def broadcast_detail(leads: DataFrame, buckets: Sequence[str] | None = None,
                     datasets: Sequence[str] | None = None) -> DataFrame:
    """Leads in the chosen buckets and brands (None = all; empty = none), hours, shown/total."""
    kept = filter_in(leads, {"bucket_respuesta": buckets, "dataset": datasets})
    kept = kept.withColumn("horas_habiles", F.bround(F.col("minutos_habiles_respuesta") / 60.0, 2))
    return with_shown_total(kept.select(*DETAIL_COLUMNS), leads)


def campaign_response(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per brand and campaign of the first broadcast: leads, commercial replies,
    reply percentage and exact median business minutes to any reply."""
    by = ["dataset", "campaign"]
    tagged = leads.join(campaigns, ["dataset", "internal_customer_id"], "left")
    out = median_from_counts(_minutes_histogram(tagged, by), "minutos_habiles_respuesta_todos", "_c", by,
                             out="mediana_min", extra={"leads": F.sum("_c").cast("long"),
                                                       "respondio": F.sum("_r").cast("long")})
    return out.select(*by, "leads", "respondio", pct(F.col("respondio"), F.col("leads")).alias("pct_resp"),
                      "mediana_min")


def agent_reply_hours(leads: DataFrame) -> DataFrame:
    """First commercial replies per agent and local hour of day (0..23)."""
    r = leads.where(F.col("agente_respuesta").isNotNull())
    return r.groupBy("agente_respuesta", F.hour("fecha_primera_respuesta").alias("hora")) \
        .agg(_count().alias("n"))


def sales_after_broadcast(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Per brand and reply flag: leads, leads later matched to a sale, share sold.

    A lead is sold when a sale of its brand matches the customer and is dated
    on or after the broadcast date; sales reduce to their latest date per
    customer first, a combinable aggregate.
    """
    last_sale = (sales.where(F.col("cio_matching").isNotNull())
                 .groupBy("dataset", F.col("cio_matching").alias("internal_customer_id"))
                 .agg(F.max("fecha").alias("_last_sale")))
    j = leads.select("dataset", "internal_customer_id", "respondio_agente", "fecha_difusion") \
        .join(last_sale, ["dataset", "internal_customer_id"], "left")
    sold = F.coalesce(F.col("_last_sale") >= F.to_date("fecha_difusion"), F.lit(False))
    g = j.groupBy("dataset", "respondio_agente").agg(_count().alias("leads"), F.count_if(sold).alias("vendidos"))
    return g.select("dataset", "respondio_agente", "leads", "vendidos",
                    pct(F.col("vendidos"), F.col("leads")).alias("pct"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _leads(spark: SparkSession, base: str, **choice) -> DataFrame:
    """Leads to report on; every report job passes its ``since`` and ``excluded_agents`` on to here."""
    return bc.broadcast_leads_frame(spark, base, **choice)


def broadcast_kpis_job(spark, base, **choice):
    return broadcast_kpis(_leads(spark, base, **choice), bc.total_sent_job(spark, base, choice.get("since", bc.DEFAULT_SINCE)))


def brand_response_job(spark, base, **choice):
    return brand_response(_leads(spark, base, **choice))


def brand_response_long_job(spark, base, **choice):
    return brand_response_long(_leads(spark, base, **choice))


def brand_buckets_job(spark, base, **choice):
    return brand_buckets(_leads(spark, base, **choice))


def agent_top_responses_job(spark, base, **choice):
    return agent_top_responses(_leads(spark, base, **choice))


def agent_response_time_job(spark, base, **choice):
    return agent_response_time(_leads(spark, base, **choice))


def agent_summary_job(spark, base, **choice):
    return agent_summary(_leads(spark, base, **choice))


def no_response_kpis_job(spark, base, **choice):
    return no_response_kpis(_leads(spark, base, **choice))


def no_response_by_brand_job(spark, base, **choice):
    return no_response_by_brand(_leads(spark, base, **choice))


def no_response_by_agent_job(spark, base, **choice):
    return no_response_by_agent(_leads(spark, base, **choice))


def no_response_by_attitude_job(spark, base, **choice):
    return no_response_by_attitude(_leads(spark, base, **choice))


def attitude_distribution_job(spark, base, **choice):
    return attitude_distribution(_leads(spark, base, **choice))


def objection_distribution_job(spark, base, **choice):
    return objection_distribution(_leads(spark, base, **choice))


def buckets_by_weekday_job(spark, base, **choice):
    return buckets_by_weekday(_leads(spark, base, **choice))


def broadcast_daily_job(spark, base, **choice):
    return broadcast_daily(_leads(spark, base, **choice))


def reply_minutes_quantiles_approx_job(spark, base, **choice):
    return reply_minutes_quantiles_approx(_leads(spark, base, **choice))


def total_sent_approx_job(spark, base, since=bc.DEFAULT_SINCE):
    settings = tables.brand_settings(spark, base)
    targeted = bc.targeted_customers(tables.lead_profiles(spark, base), tables.crm_events(spark, base),
                                     settings, since, distinct=False)
    return total_sent_approx(targeted, settings)


def total_sent_all_brands_job(spark, base, since=bc.DEFAULT_SINCE):
    settings = tables.brand_settings(spark, base)
    profiles, events = tables.lead_profiles(spark, base), tables.crm_events(spark, base)
    targeted = bc.targeted_customers(profiles, events, settings, since)
    return total_sent_all_brands(targeted, bc.total_sent(profiles, events, settings, since))


def broadcast_campaign_response_job(spark, base, **choice):
    return campaign_response(_leads(spark, base, **choice), bc.anchor_campaigns(
        tables.crm_events(spark, base), tables.brand_settings(spark, base), choice.get("since", bc.DEFAULT_SINCE)))


def agent_reply_hours_job(spark, base, **choice):
    return agent_reply_hours(_leads(spark, base, **choice))


def sales_after_broadcast_job(spark, base, **choice):
    return sales_after_broadcast(_leads(spark, base, **choice), tables.erp_sales(spark, base))


def no_response_list_export_job(spark: SparkSession, base: str, out: str | None = None, **choice) -> DataFrame:
    """Write leads without commercial reply as CSV (header, UTF-8) and read the files back."""
    out = out or work_dir(spark, "no_response_list")
    rows = no_response_list(_leads(spark, base, **choice))
    sinks.write_csv(rows, out)
    return sinks.read_csv(spark, out, rows.schema)


def broadcast_detail_export_job(spark: SparkSession, base: str, buckets: Sequence[str] | None = None,
                                datasets: Sequence[str] | None = None, out: str | None = None, **choice) -> DataFrame:
    """Write the chosen leads (14 columns) as CSV; return them with shown and total counts."""
    out = out or work_dir(spark, "broadcast_detail")
    checkpoint_root(spark)
    leads = _leads(spark, base, **choice).checkpoint()  # read for the file and for the result
    detail = broadcast_detail(leads, buckets, datasets)
    sinks.write_csv(detail.select(*DETAIL_COLUMNS), out)
    return detail

