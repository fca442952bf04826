"""Lead panorama: classified lead list of a brand and local period, and its reports.

A lead row is a saved profile version with a chat user, created inside the
period ``[start 00:00, end + 1 day 00:00)`` of the brand's lead zone.  Rows
get a canonical model (brand rule list), a lead class, a display name and a
seller.  Versions of one customer are not merged.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import (LEAD_CLASS_ORDER, display_name, lead_class, model_from_rules,
                               raw_model_label)
from ..functions.text import upper_trim
from ..functions.time import local_midnight_utc, wall_clock
from ..operators.relational import drill, exclusive_running_sum, pct
from ..sources import tables
from ..sources.brands import brand_specs, load_rules
from .periods import PRESETS, as_date, check_period, period_bounds

PANORAMA_COLUMNS = ["internal_customer_id", "_created_at", "modelo", "clasificacion", "cliente",
                    "vendedor", "telefono", "origen_lead"]
WARM_CLASSES = ("Frio", "Tibio", "Caliente")
DEFAULT_DATASET = "lot_aurora"
DEFAULT_START = "2026-01-01"
DEFAULT_END = "2026-03-31"
DEFAULT_AS_OF = "2026-03-31"
DEFAULT_CLASS = "Caliente"


def _spec_for(settings: DataFrame, dataset: str):
    for spec in brand_specs(settings):
        if spec.dataset == dataset:
            return spec
    raise ValueError(f"dataset {dataset!r} is not in brand_settings")


def _utc_bounds(start: date, end: date, zone: str):
    lo = local_midnight_utc(F.lit(start), zone)
    hi = local_midnight_utc(F.lit(end + timedelta(days=1)), zone)
    return lo, hi


def classify(rows: DataFrame, rules_by_brand, brand_col: str = "_brand") -> DataFrame:
    """Add modelo, clasificacion, cliente, vendedor, telefono to profile rows."""
    keyed = rows.withColumn("_k", upper_trim("model_requested"))
    return keyed.select(
        "internal_customer_id", "_created_at",
        model_from_rules("model_requested", brand_col, rules_by_brand, F.col("_k")).alias("modelo"),
        lead_class("etapa_funnel", "clasificacion_de_lead").alias("clasificacion"),
        display_name("nombre", "apellido", "first_name_wpp").alias("cliente"),
        F.coalesce(F.col("agente_asignado"), F.lit("Sin asignar")).alias("vendedor"),
        F.col("id").alias("telefono"),
        "origen_lead")


def lead_panorama(profiles: DataFrame, settings: DataFrame, rules: DataFrame,
                  dataset: str = DEFAULT_DATASET, start=DEFAULT_START, end=DEFAULT_END,
                  rule_set: str = "current") -> DataFrame:
    """Classified lead rows of one brand and local period (bounds from its lead zone)."""
    start, end = as_date(start), as_date(end)
    check_period(start, end)
    spec = _spec_for(settings, dataset)
    rule_lists = load_rules(rules, rule_set, spec.brand)
    lo, hi = _utc_bounds(start, end, spec.lead_zone)
    rows = (profiles.where((F.col("dataset") == dataset) & (F.col("_created_at") >= lo) &
                           (F.col("_created_at") < hi) & F.col("gochat_users_ns").isNotNull())
            .withColumn("_brand", F.lit(spec.brand)))
    if spec.brand not in rule_lists:
        rows = rows.where(F.lit(False))
    return classify(rows, rule_lists)


def class_counts(panorama: DataFrame) -> DataFrame:
    """Seven rows (clasificacion, ord, n, total, total_sin_call_center) in report order,
    zeros included, from one aggregate."""
    counts = panorama.agg(*[F.count_if(F.col("clasificacion") == c).alias(f"c{i}")
                            for i, c in enumerate(LEAD_CLASS_ORDER, start=1)])
    total = " + ".join(f"c{i}" for i in range(1, len(LEAD_CLASS_ORDER) + 1))
    call_centre = LEAD_CLASS_ORDER.index("Call center") + 1
    stack = ", ".join(f"'{c}', {i}, c{i}" for i, c in enumerate(LEAD_CLASS_ORDER, start=1))
    return counts.selectExpr(f"stack({len(LEAD_CLASS_ORDER)}, {stack}) as (clasificacion, ord, n)",
                             f"{total} as total", f"{total} - c{call_centre} as total_sin_call_center") \
        .select("clasificacion", F.col("ord").cast("int"), F.col("n").cast("long"),
                F.col("total").cast("long"), F.col("total_sin_call_center").cast("long"))


def lead_kpis(panorama: DataFrame) -> DataFrame:
    """Per class: n, pct of total, total and total without call centre."""
    c = class_counts(panorama)
    return c.select("clasificacion", "ord", "n", pct(F.col("n"), F.col("total")).alias("pct"), "total",
                    "total_sin_call_center")


def lead_waterfall(panorama: DataFrame) -> DataFrame:
    """Waterfall bars: class values on a running base, then a Total bar (one scan)."""
    c = class_counts(panorama)
    rows = c.select(F.col("clasificacion").alias("label"), "ord", F.col("n").alias("value"), "total")
    total_row = F.struct(F.lit("Total").alias("label"), F.lit(len(LEAD_CLASS_ORDER) + 1).alias("ord"),
                         F.col("total").alias("value"), F.col("total").alias("total"))
    with_total = rows.select(F.explode(F.array(
        F.struct("label", "ord", "value", "total"),
        F.when(F.col("ord") == 1, total_row))).alias("r")).where(F.col("r").isNotNull()).select("r.*")
    bars = exclusive_running_sum(with_total, "value", "ord")
    return bars.select("label", F.col("ord").cast("int"), "value",
                       F.when(F.col("label") == "Total", F.lit(0).cast("long")).otherwise(F.col("base")).alias("base"),
                       F.when(F.col("label") == "Total", F.col("value"))
                       .otherwise(F.col("base") + F.col("value")).alias("top"))


def _drilled(panorama: DataFrame, cls: str, model: str | None, seller: str | None) -> DataFrame:
    seller = seller if cls in WARM_CLASSES else None
    return drill(panorama, {"clasificacion": cls, "modelo": model, "vendedor": seller})


def lead_drill_models(panorama: DataFrame, cls: str = DEFAULT_CLASS, seller: str | None = None) -> DataFrame:
    """Rows per model inside a class (seller applies only to Frio/Tibio/Caliente)."""
    return _drilled(panorama, cls, None, seller).groupBy("modelo").agg(F.count(F.lit(1)).alias("n"))


def lead_drill_sellers(panorama: DataFrame, cls: str = DEFAULT_CLASS, model: str | None = None) -> DataFrame:
    """Rows per seller inside a class, optionally one model."""
    return drill(panorama, {"clasificacion": cls, "modelo": model}).groupBy("vendedor") \
        .agg(F.count(F.lit(1)).alias("n"))


def lead_drill_clients(panorama: DataFrame, cls: str = DEFAULT_CLASS, model: str | None = None,
                       seller: str | None = None) -> DataFrame:
    """Client rows of a class, optionally one model and seller."""
    return _drilled(panorama, cls, model, seller).select("cliente", "modelo", "vendedor", "telefono",
                                                         "origen_lead")


def model_text_mapping(profiles: DataFrame, rules: DataFrame, rule_set: str = "current") -> DataFrame:
    """Every distinct raw model text per brand with its canonical model and row count.

    Counting happens first, so the rule CASE runs once per distinct text.
    """
    counts = profiles.groupBy("brand", "model_requested").agg(F.count(F.lit(1)).alias("n"))
    rule_lists = load_rules(rules, rule_set)
    return counts.select("brand", "model_requested",
                         model_from_rules("model_requested", "brand", rule_lists).alias("modelo"), "n")


def raw_model_fallback(profiles: DataFrame) -> DataFrame:
    """Rows per brand and trimmed raw model text ('Sin modelo' when blank)."""
    return profiles.groupBy("brand", raw_model_label("model_requested").alias("modelo")) \
        .agg(F.count(F.lit(1)).alias("n"))


def lead_classes_all_brands(profiles: DataFrame, settings: DataFrame, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    """Class counts and shares for every brand over one local period (each brand's own zone)."""
    start, end = as_date(start), as_date(end)
    check_period(start, end)
    brand_specs(settings)  # bounded read: settings must be configuration-sized
    s = F.broadcast(settings.select("dataset", "brand", "lead_zone"))
    # Coarse UTC window covering every zone offset; pushed into the scan.
    coarse = ((F.col("_created_at") >= F.lit(str(start - timedelta(days=1))).cast("timestamp")) &
              (F.col("_created_at") < F.lit(str(end + timedelta(days=2))).cast("timestamp")))
    rows = (profiles.where(coarse & F.col("gochat_users_ns").isNotNull())
            .select("dataset", "_created_at", "etapa_funnel", "clasificacion_de_lead").join(s, "dataset"))
    lo = local_midnight_utc(F.lit(start), F.col("lead_zone"))
    hi = local_midnight_utc(F.lit(end + timedelta(days=1)), F.col("lead_zone"))
    counts = (rows.where((F.col("_created_at") >= lo) & (F.col("_created_at") < hi))
              .groupBy("brand", lead_class("etapa_funnel", "clasificacion_de_lead").alias("clasificacion"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = settings.select("brand", F.explode(F.array(*[F.lit(c) for c in LEAD_CLASS_ORDER]))
                           .alias("clasificacion"))
    full = grid.join(counts, ["brand", "clasificacion"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    totals = full.groupBy("brand").agg(F.sum("n").alias("_t"))
    return full.join(totals, "brand").select("brand", "clasificacion", "n",
                                             pct(F.col("n"), F.col("_t")).alias("share"))


def lead_classes_by_preset(profiles: DataFrame, settings: DataFrame, dataset: str = DEFAULT_DATASET,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Class counts of one brand for each named period relative to ``as_of``, zeros included.

    Rows are first counted per class and local day (presets are whole local
    days, so day membership equals the instant bounds); only those counts are
    spread over the presets containing their day.
    """
    t = as_date(as_of)
    spec = _spec_for(settings, dataset)
    bounds = {p: period_bounds(p, t) for p in PRESETS}
    lo, hi = _utc_bounds(min(a for a, _ in bounds.values()), max(b for _, b in bounds.values()), spec.lead_zone)
    rows = profiles.where((F.col("dataset") == dataset) & (F.col("_created_at") >= lo) &
                          (F.col("_created_at") < hi) & F.col("gochat_users_ns").isNotNull())
    per_day = rows.groupBy(lead_class("etapa_funnel", "clasificacion_de_lead").alias("clasificacion"),
                           F.to_date(wall_clock("_created_at", spec.lead_zone)).alias("_day")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    periods = F.array(*[F.struct(F.lit(p).alias("preset"), F.lit(a).alias("desde"), F.lit(b).alias("hasta"))
                        for p, (a, b) in bounds.items()])
    day = F.col("_day")
    hits = per_day.select("clasificacion", "_n", F.explode(
        F.filter(periods, lambda p: (day >= p["desde"]) & (day <= p["hasta"]))).alias("p"))
    counts = hits.groupBy(F.col("p.preset").alias("preset"), "clasificacion").agg(F.sum("_n").alias("n"))
    spark = profiles.sparkSession
    grid = spark.createDataFrame(
        [(p, a, b, c) for p, (a, b) in bounds.items() for c in LEAD_CLASS_ORDER],
        "preset string, desde date, hasta date, clasificacion string")
    return grid.join(counts, ["preset", "clasificacion"], "left").select(
        "preset", "desde", "hasta", "clasificacion", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _panorama(spark: SparkSession, base: str, rule_set: str = "current", **kw) -> DataFrame:
    return lead_panorama(tables.lead_profiles(spark, base), tables.brand_settings(spark, base),
                         tables.model_rules(spark, base), rule_set=rule_set, **kw)


def lead_panorama_job(spark, base, **kw):
    return _panorama(spark, base, **kw)


def lead_panorama_legacy_job(spark, base, **kw):
    return _panorama(spark, base, rule_set="legacy", **kw)


def lead_kpis_job(spark, base, **kw):
    return lead_kpis(_panorama(spark, base, **kw))


def lead_waterfall_job(spark, base, **kw):
    return lead_waterfall(_panorama(spark, base, **kw))


def lead_drill_models_job(spark, base, cls=DEFAULT_CLASS, seller=None):
    return lead_drill_models(_panorama(spark, base), cls, seller)


def lead_drill_sellers_job(spark, base, cls=DEFAULT_CLASS, model=None):
    return lead_drill_sellers(_panorama(spark, base), cls, model)


def lead_drill_clients_job(spark, base, cls=DEFAULT_CLASS, model=None, seller=None):
    return lead_drill_clients(_panorama(spark, base), cls, model, seller)


def model_text_mapping_job(spark, base):
    return model_text_mapping(tables.lead_profiles(spark, base), tables.model_rules(spark, base))


def raw_model_fallback_job(spark, base):
    return raw_model_fallback(tables.lead_profiles(spark, base))


def lead_classes_all_brands_job(spark, base, start=DEFAULT_START, end=DEFAULT_END):
    return lead_classes_all_brands(tables.lead_profiles(spark, base), tables.brand_settings(spark, base),
                                   start, end)


def lead_classes_by_preset_job(spark, base, dataset=DEFAULT_DATASET, as_of=DEFAULT_AS_OF):
    return lead_classes_by_preset(tables.lead_profiles(spark, base), tables.brand_settings(spark, base),
                                  dataset, as_of)
