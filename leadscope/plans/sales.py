"""ERP vehicle sales of one brand over trailing days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import drill, value_counts, with_shown_total
from ..session import work_dir
from ..sources import ingest, tables
from .periods import as_date

DEFAULT_DATASET = "lot_aurora"
DEFAULT_AS_OF = "2026-03-31"
DEFAULT_DAYS = 60
TOP = 15
MAX_BINS = 30


def clean_sales(raw: DataFrame) -> DataFrame:
    """One row per documento (repeated documents are exact copies)."""
    return raw.dropDuplicates(["documento"])


def sales_recent(sales: DataFrame, dataset: str | None = DEFAULT_DATASET, as_of=DEFAULT_AS_OF,
                 days: int = DEFAULT_DAYS, deduplicate: bool = True) -> DataFrame:
    """Sales of one brand (None: of all) with fecha >= as_of - days (no upper bound), newest first.

    Rows repeating a documento are exact copies, so filters run first (pushed
    into the scan) and only kept rows are deduplicated.
    """
    since = as_date(as_of) - timedelta(days=days)
    rows = sales.where((F.lit(True) if dataset is None else F.col("dataset") == dataset) & (F.col("fecha") >= F.lit(since)))
    if deduplicate:
        rows = clean_sales(rows)
    return rows.orderBy(F.col("fecha").desc(), F.col("documento").asc())


def sales_kpis(recent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return recent.groupBy(*by).agg(F.count(F.lit(1)).alias("ventas"), F.count_distinct("modelo").alias("modelos"),
                      F.count_distinct("sucursal").alias("sucursales"),
                      F.avg("dias_hasta_venta").alias("dias_prom"))


def sales_top_models(recent: DataFrame, k: int = TOP, by: Sequence[str] = ()) -> DataFrame:
    return value_counts(recent, "modelo", k, by=by)


def sales_top_sellers(recent: DataFrame, k: int = TOP, by: Sequence[str] = ()) -> DataFrame:
    return value_counts(recent, "vendedor", k, by=by)


def sales_by_origin(recent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return value_counts(recent, "origen_lead", by=by)


def sales_by_branch(recent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return value_counts(recent, "sucursal", by=by)


def nice_step(lo, hi, max_bins: int = MAX_BINS):
    """Smallest step of the form {1,2,5} x 10^j (j >= 0) with (hi - lo) / step <= max_bins."""
    span = hi - lo
    expr = None
    for j in range(17):
        for m in (1, 2, 5):
            step = m * 10 ** j
            cond = span <= F.lit(step * max_bins)
            expr = F.when(cond, F.lit(step)) if expr is None else expr.when(cond, F.lit(step))
    return expr.cast("long")


def days_histogram(recent: DataFrame, col: str = "dias_hasta_venta", max_bins: int = MAX_BINS, by: Sequence[str] = ()) -> DataFrame:
    """Counts per equal-width bin [b, b + step) with b = step x floor(x / step); empty bins absent.

    The step comes from a min/max aggregate injected as a scalar subquery.  With
    ``by`` (columns of few values, such as the brand) each group has its own step.
    """
    values = recent.where(F.col(col).isNotNull())
    steps = values.groupBy(*by).agg(nice_step(F.min(col), F.max(col), max_bins).alias("_width"))
    if by:
        values, step = values.join(steps, list(by)), F.col("_width")
    else:
        step = steps.scalar()
    start = (F.floor(F.col(col) / step) * step).cast("long")
    return values.groupBy(*by, start.alias("bin_start"), step.alias("_step")).agg(F.count(F.lit(1)).alias("n")) \
        .select(*by, "bin_start", (F.col("bin_start") + F.col("_step")).cast("long").alias("bin_end"), "n")


def sales_drill(recent: DataFrame, model: str | None = None, seller: str | None = None) -> DataFrame:
    return with_shown_total(drill(recent, {"modelo": model, "vendedor": seller}), recent)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def sales_ingest_job(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    return ingest.ingest_sales(spark, tables.table_path(base, "erp_sales"), table or work_dir(spark, "sales"))


def _recent(spark, base, **kw):
    """Sales to report on; every report job passes its brand and period on to here."""
    return sales_recent(tables.erp_sales(spark, base), **kw)


def sales_recent_job(spark, base, **kw):
    return _recent(spark, base, **kw)


def sales_kpis_job(spark, base, **choice):
    return sales_kpis(_recent(spark, base, **choice))


def sales_top_models_job(spark, base, **choice):
    return sales_top_models(_recent(spark, base, **choice))


def sales_top_sellers_job(spark, base, **choice):
    return sales_top_sellers(_recent(spark, base, **choice))


def sales_by_origin_job(spark, base, **choice):
    return sales_by_origin(_recent(spark, base, **choice))


def sales_by_branch_job(spark, base, **choice):
    return sales_by_branch(_recent(spark, base, **choice))


def sales_days_histogram_job(spark, base, **choice):
    return days_histogram(_recent(spark, base, **choice))


def sales_drill_job(spark, base, model=None, seller=None, **choice):
    return sales_drill(_recent(spark, base, **choice), model, seller)
