"""Scheduled refresh: rebuild the broadcast lead table and every report table
for all brands for one as-of date, resuming after a failure.

The lead table is computed once and written (partitioned by dataset); every
report reads the written table, so the expensive part runs once and report
lineage stays short.  Each step writes to a fresh folder and then commits a
record naming it; a rerun skips committed steps and redoes the others, so a
failure in the middle never leaves a half-written report in use.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.rules import recode
from ..functions.time import local_midnight_utc
from ..session import work_dir
from ..sources import tables
from ..sources.brands import brand_specs, check_brand_inputs, require_some_loaded
from . import broadcast as bc
from . import broadcast_reports as br
from . import deliveries as dl
from . import folders as fo
from . import leads as ld
from . import sales as sa
from .periods import as_date

_STEP_SCHEMA = "step string, path string, rows long"


def _done(spark: SparkSession, root: str) -> dict[str, dict]:
    try:
        log = spark.read.schema(_STEP_SCHEMA).option("recursiveFileLookup", True).json(os.path.join(root, "_steps"))
        return {r["step"]: r.asDict() for r in log.collect()}
    except AnalysisException:
        return {}


def _run_step(spark: SparkSession, root: str, done: dict, step: str, build, partition_by=()) -> str:
    if step in done:
        return done[step]["path"]
    path = os.path.join(root, f"{step}-{uuid.uuid4().hex[:12]}")
    df = build()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()
    spark.createDataFrame([(step, path, rows)], _STEP_SCHEMA).coalesce(1).write.json(
        os.path.join(root, "_steps", f"{step}-{uuid.uuid4().hex[:12]}"))
    done[step] = {"step": step, "path": path, "rows": rows}
    return path


def _per_brand(datasets, build) -> DataFrame:
    """One small report per brand, stacked with a dataset column (one job)."""
    frames = [build(d).withColumn("dataset", F.lit(d)) for d in datasets]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _folders_by(versions: DataFrame, day: date) -> DataFrame:
    """Folder versions that were there at the end of a day (UTC); without insertion time, the folder's date counts."""
    return versions.where((F.col("fecha") <= F.lit(day)) & (F.coalesce(F.to_date("fecha_ins"), F.col("fecha")) <= F.lit(day)))


def _with_all(datasets, report: DataFrame) -> DataFrame:
    """A report with one row for each brand, with zeros for brands that have nothing to count."""
    brands = report.sparkSession.createDataFrame([(d,) for d in datasets], "dataset string")
    return F.broadcast(brands).join(report, "dataset", "left").fillna(0, [name for name, kind in report.dtypes if kind == "bigint"])


def _known_by(rows: DataFrame, time: str, day: date, zones: dict[str, str]) -> DataFrame:
    """Rows dated until the end of a day, in the zone of their brand."""
    end = F.lit(day + timedelta(days=1))
    return rows.where((F.col(time) < F.lit(str(day + timedelta(days=3))).cast("timestamp")) &  # reaches the scan, whatever the zone
                      (F.col(time) < local_midnight_utc(end, recode("dataset", zones))))


def daily_report_refresh(spark: SparkSession, base: str, as_of=date(2026, 3, 31),
                         root: str | None = None) -> DataFrame:
    """Run (or resume) the refresh; returns one row per step: name, output folder, rows.

    Reports tell what was known at the end of the as-of date: later events,
    profile versions, folders, deliveries and sales are left out.
    """
    t = as_date(as_of)
    root = root or work_dir(spark, f"refresh-{t}")
    done = _done(spark, root)
    settings, rules = tables.brand_settings(spark, base), tables.model_rules(spark, base)
    specs = brand_specs(settings)
    events = _known_by(tables.crm_events(spark, base), "timestamp", t, {s.dataset: s.broadcast_zone for s in specs})
    profiles = _known_by(tables.lead_profiles(spark, base), "_created_at", t, {s.dataset: s.lead_zone for s in specs})
    sales = tables.erp_sales(spark, base).where(F.col("fecha") <= F.lit(t))
    status = check_brand_inputs(spark, base, specs).collect()
    loaded = require_some_loaded(status)
    settings_ok = settings.where(F.col("dataset").isin(loaded))
    _run_step(spark, root, done, "brand_load_errors",
              lambda: spark.createDataFrame(status, "brand string, dataset string, loaded boolean, error string"))

    leads_path = _run_step(spark, root, done, "broadcast_leads",
                           lambda: bc.broadcast_leads(events, profiles, settings_ok), ["dataset"])
    leads = spark.read.parquet(leads_path)
    sent_path = _run_step(spark, root, done, "broadcast_total_sent",
                          lambda: bc.total_sent(profiles, events, settings_ok))
    sent = spark.read.parquet(sent_path)
    reports = {
        "broadcast_kpis": lambda: br.broadcast_kpis(leads, sent),
        "total_sent_all_brands": lambda: br.total_sent_all_brands(bc.targeted_customers(profiles, events, settings_ok), sent),
        "brand_response": lambda: br.brand_response(leads),
        "brand_response_long": lambda: br.brand_response_long(leads),
        "brand_buckets": lambda: br.brand_buckets(leads),
        "buckets_by_weekday": lambda: br.buckets_by_weekday(leads),
        "broadcast_daily": lambda: br.broadcast_daily(leads),
        "agent_top_responses": lambda: br.agent_top_responses(leads),
        "agent_response_time": lambda: br.agent_response_time(leads),
        "agent_summary": lambda: br.agent_summary(leads),
        "agent_reply_hours": lambda: br.agent_reply_hours(leads),
        "broadcast_campaign_response": lambda: br.campaign_response(leads, bc.anchor_campaigns(events, settings_ok)),
        "broadcast_detail": lambda: br.broadcast_detail(leads),
        "no_response_list": lambda: br.no_response_list(leads),
        "no_response_kpis": lambda: br.no_response_kpis(leads),
        "no_response_by_brand": lambda: br.no_response_by_brand(leads),
        "no_response_by_agent": lambda: br.no_response_by_agent(leads),
        "no_response_by_attitude": lambda: br.no_response_by_attitude(leads),
        "attitude_distribution": lambda: br.attitude_distribution(leads),
        "objection_distribution": lambda: br.objection_distribution(leads),
        "sales_after_broadcast": lambda: br.sales_after_broadcast(leads, sa.clean_sales(sales)),
        "lead_classes_all_brands": lambda: ld.lead_classes_all_brands(profiles, settings, t.replace(day=1), t),
    }
    for step, build in reports.items():
        _run_step(spark, root, done, step, build)

    datasets = [s.dataset for s in specs]
    folders = spark.read.parquet(_run_step(
        spark, root, done, "folders", lambda: fo.current_folders(_folders_by(tables.crm_folders(spark, base), t)), ["dataset"]))
    as_of_instant = f"{t + timedelta(days=1)} 00:00:00"
    deliveries = tables.mail_deliveries(spark, base).where(F.col("created_at") < F.lit(as_of_instant).cast("timestamp"))
    sources = [
        (fo.folders_recent(folders, None, t, k=None), {
            "folder_kpis": fo.folder_kpis, "folders_by_state": fo.folders_by_state, "folders_by_phase": fo.folders_by_phase,
            "folders_top_models": fo.folders_top_models, "folders_top_sellers": fo.folders_top_sellers}),
        (dl.deliveries_recent(deliveries, None, as_of_instant, k=None), {
            "delivery_kpis": dl.delivery_kpis, "deliveries_by_metric": dl.deliveries_by_metric,
            "deliveries_by_day": dl.deliveries_by_day, "top_campaigns": dl.top_campaigns}),
        (sa.sales_recent(sales, None, t), {
            "sales_kpis": sa.sales_kpis, "sales_top_models": sa.sales_top_models, "sales_top_sellers": sa.sales_top_sellers,
            "sales_by_origin": sa.sales_by_origin, "sales_by_branch": sa.sales_by_branch, "sales_days_histogram": sa.days_histogram}),
    ]
    for rows, brand_reports in sources:
        for step, report in brand_reports.items():
            found = lambda: report(rows, by=["dataset"])
            _run_step(spark, root, done, step, (lambda: _with_all(datasets, found())) if step.endswith("_kpis") else found)
    panorama = spark.read.parquet(_run_step(
        spark, root, done, "lead_panorama",
        lambda: _per_brand(datasets, lambda d: ld.lead_panorama(profiles, settings, rules, d, t.replace(day=1), t)), ["dataset"]))
    for step, report in {"lead_kpis": ld.lead_kpis, "lead_waterfall": ld.lead_waterfall}.items():
        _run_step(spark, root, done, step, lambda: _per_brand(datasets, lambda d: report(panorama.where(F.col("dataset") == d))))
    return spark.createDataFrame([(v["step"], v["path"], v["rows"]) for v in done.values()], _STEP_SCHEMA)


def brand_load_errors(spark: SparkSession, base: str, per_brand_layout: bool = False) -> DataFrame:
    """Per brand: whether its inputs open with the needed columns, and the error text if not."""
    return check_brand_inputs(spark, base, brand_specs(tables.brand_settings(spark, base)),
                              per_brand_layout=per_brand_layout)


def daily_report_refresh_job(spark: SparkSession, base: str, as_of=date(2026, 3, 31), root: str | None = None) -> DataFrame:
    """Refresh all reports as of a date; with the ``root`` of a stopped run, only the missing ones."""
    return daily_report_refresh(spark, base, as_of, root)


def brand_load_errors_job(spark: SparkSession, base: str, per_brand_layout: bool = False) -> DataFrame:
    return brand_load_errors(spark, base, per_brand_layout)
