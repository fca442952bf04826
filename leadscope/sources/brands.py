"""Brand settings, model rule lists and the multi-brand load.

``brand_settings`` and ``model_rules`` are configuration tables (one row per
brand, a few rows per rule list).  They are read to the driver only after a
size check, because they shape expressions (rule CASEs, zones), not data.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.rules import ModelRule
from .schemas import BRAND_SETTINGS, CRM_EVENTS, LEAD_PROFILES
from .tables import read_table, table_path

# Bound on configuration rows read to the driver.
MAX_CONFIG_ROWS = 100_000


@dataclass(frozen=True)
class BrandSpec:
    brand: str
    dataset: str
    broadcast_event: str | None
    promo_value: str | None
    requires_accepted_flag: bool
    has_objection: bool
    has_attitude: bool
    large_table: bool
    lead_zone: str
    broadcast_zone: str


def _bounded_collect(df: DataFrame, what: str):
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} holds more than {MAX_CONFIG_ROWS} rows; it is not configuration")
    return rows


def brand_specs(settings: DataFrame) -> list[BrandSpec]:
    """All brands of a settings table, sorted by brand."""
    rows = _bounded_collect(settings.select(*BRAND_SETTINGS.fieldNames()), "brand_settings")
    return sorted((BrandSpec(**r.asDict()) for r in rows), key=lambda b: b.brand)


def brand_columns(settings: DataFrame, *names: str) -> DataFrame:
    """dataset and some settings of every brand, from the size-checked table, marked for broadcast joins."""
    names = ("dataset", *names)
    rows = [tuple(getattr(s, name) for name in names) for s in brand_specs(settings)]
    schema = StructType([BRAND_SETTINGS[name] for name in names])
    return F.broadcast(settings.sparkSession.createDataFrame(rows, schema))


def broadcast_brands(settings: DataFrame) -> DataFrame:
    """Settings rows of brands that run broadcasts (broadcast_event not null)."""
    return settings.where(F.col("broadcast_event").isNotNull())


def load_rules(rules: DataFrame, rule_set: str = "current",
               brand: str | None = None) -> dict[str, list[ModelRule]]:
    """Rule lists of one rule set, by brand, ordered by position."""
    sel = rules.where(F.col("rule_set") == rule_set)
    if brand is not None:
        sel = sel.where(F.col("brand") == brand)
    out: dict[str, list[ModelRule]] = defaultdict(list)
    seen = set()
    for r in _bounded_collect(sel.select("brand", "position", "kind", "patterns", "output"), "model_rules"):
        key = (r.brand, r.position)
        if key in seen:  # exact copies of a rule row
            continue
        seen.add(key)
        out[r.brand].append(ModelRule(r.position, r.kind, tuple(r.patterns or ()), r.output))
    return {b: sorted(v, key=lambda x: x.position) for b, v in out.items()}


# ---------------------------------------------------------------------------
# Tolerant multi-brand load
# ---------------------------------------------------------------------------

_REQUIRED = {
    "crm_events": [f.name for f in CRM_EVENTS.fields],
    "lead_profiles": [f.name for f in LEAD_PROFILES.fields
                      if f.name not in ("actitud_preaprobacion", "objecion_preaprobacion")],
}


def brand_source_path(base: str, table: str, dataset: str | None = None,
                      per_brand_layout: bool = False) -> str:
    """Path of a table: shared ``<base>/<table>.parquet`` or ``<base>/<dataset>/<table>.parquet``."""
    if per_brand_layout and dataset:
        return table_path(f"{base}/{dataset}", table)
    return table_path(base, table)


def check_brand_inputs(spark: SparkSession, base: str, specs: list[BrandSpec],
                       tables=("crm_events", "lead_profiles"),
                       per_brand_layout: bool = False) -> DataFrame:
    """One row per brand: whether its inputs open with the needed columns.

    Spark reads lazily, so only failures that show when a source is opened
    (missing path, unreadable footer, missing columns) can be isolated per
    brand; a data error inside a file surfaces when the job runs.
    """
    rows, opened = [], {}

    def open_error(table: str, path: str) -> str | None:
        if path not in opened:
            try:
                cols = set(spark.read.parquet(path).columns)
                missing = [c for c in _REQUIRED[table] if c not in cols and not (per_brand_layout and c == "dataset")]
                opened[path] = f"{table}: missing columns {', '.join(missing)}" if missing else None
            except Exception as exc:  # the error text is the result
                opened[path] = f"{table}: {type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
        return opened[path]

    for spec in specs:
        error = None
        for table in tables:
            error = open_error(table, brand_source_path(base, table, spec.dataset, per_brand_layout))
            if error:
                break
        rows.append((spec.brand, spec.dataset, error is None, error))
    return spark.createDataFrame(rows, "brand string, dataset string, loaded boolean, error string")


def require_some_loaded(status_rows: list) -> list[str]:
    """Datasets that loaded; raises when none did."""
    ok = [r["dataset"] for r in status_rows if r["loaded"]]
    if not ok:
        raise RuntimeError("no brand input could be loaded: " +
                           "; ".join(f"{r['brand']}: {r['error']}" for r in status_rows))
    return ok


def with_optional(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each missing column as a typed null (a brand may lack optional attributes)."""
    for name, kind in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df


def union_brands(frames: dict[str, DataFrame], tag: str = "dataset") -> DataFrame:
    """Stack per-brand frames into one, tagging rows with their brand; missing columns become null."""
    if not frames:
        raise ValueError("no brand frames to stack")
    tagged = [df.withColumn(tag, F.lit(name)) if tag not in df.columns else df for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_brands(spark: SparkSession, base: str, table: str, datasets: list[str],
                per_brand_layout: bool = False) -> DataFrame:
    """The rows of some brands, from the shared table or from each brand's own folder."""
    if per_brand_layout:
        return union_brands({d: read_table(spark, f"{base}/{d}", table).withColumn("dataset", F.lit(d)) for d in datasets})
    return read_table(spark, base, table).where(F.col("dataset").isin(datasets))


def load_brand_tables(spark: SparkSession, base: str, specs: list[BrandSpec], table: str,
                      per_brand_layout: bool = False, optional: dict[str, str] | None = None):
    """Read one table for every brand whose inputs open; returns (stacked rows, status rows).

    In the shared layout the table is read once and filtered per brand by its
    ``dataset`` column; in the per-brand layout each brand's folder is read and
    tagged.  Fails only when no brand loads.
    """
    status = check_brand_inputs(spark, base, specs, (table,), per_brand_layout).collect()
    ok = require_some_loaded(status)
    if per_brand_layout:
        frames = {d: spark.read.parquet(brand_source_path(base, table, d, True)) for d in ok}
        rows = union_brands(frames)
    else:
        rows = spark.read.parquet(table_path(base, table)).where(F.col("dataset").isin(ok))
    return with_optional(rows, optional or {}), spark.createDataFrame(
        status, "brand string, dataset string, loaded boolean, error string")
