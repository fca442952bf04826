"""Mail / push / SMS delivery metrics of one brand over trailing days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import first_k, value_counts
from ..operators.stats import distinct_count_approx
from ..session import work_dir
from ..sources import ingest, tables
from ..sources.schemas import MAIL_DELIVERIES

DEFAULT_DATASET = "lot_aurora"
DEFAULT_AS_OF = "2026-04-01 00:00:00"
DEFAULT_DAYS = 30
DEFAULT_CUT = 10_000
TOP_CAMPAIGNS = 20


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery_id (repeated ids are exact copies)."""
    return raw.dropDuplicates(["delivery_id"])


def deliveries_recent(deliveries: DataFrame, dataset: str | None = DEFAULT_DATASET, as_of=DEFAULT_AS_OF,
                      days: int = DEFAULT_DAYS, k: int | None = DEFAULT_CUT,
                      deduplicate: bool = True) -> DataFrame:
    """Newest events of one brand (None: of all) with created_at >= as_of - days x 24 h, cut to k, with UTC date.

    Rows repeating a delivery_id are exact copies, so the brand and time
    filters run first (pushed into the scan) and only the kept rows are
    deduplicated; pass ``deduplicate=False`` for an already loaded table.
    """
    since = datetime.fromisoformat(str(as_of)) - timedelta(days=days)
    rows = deliveries.where((F.lit(True) if dataset is None else F.col("dataset") == dataset) &
                            (F.col("created_at") >= F.lit(str(since)).cast("timestamp")))
    if deduplicate:
        rows = clean_deliveries(rows)
    ordered = rows.orderBy(F.col("created_at").desc(), F.col("delivery_id").asc())
    cut = ordered.limit(k) if k is not None else ordered
    cols = MAIL_DELIVERIES.fieldNames()
    return cut.select(*cols[:3], F.to_date("created_at").alias("date"), *cols[3:])


def delivery_kpis(recent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    m = F.col("metric")
    return recent.groupBy(*by).agg(
        F.count(F.lit(1)).alias("eventos"), F.count_distinct("campaign_name").alias("campanas"),
        F.count_distinct("recipient").alias("recipients"),
        F.count_if(m == "delivered").alias("delivered"), F.count_if(m == "opened").alias("opened"),
        F.count_if(m == "clicked").alias("clicked")
    ).withColumn("open_rate", F.when(F.col("delivered") > 0, F.col("opened") * 100.0 / F.col("delivered")))


def deliveries_by_metric(recent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return value_counts(recent, "metric", by=by)


def deliveries_by_day(recent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return value_counts(recent, "date", by=by)


def top_campaigns(recent: DataFrame, k: int = TOP_CAMPAIGNS, by: Sequence[str] = ()) -> DataFrame:
    m = F.col("metric")
    g = recent.where(F.col("campaign_name").isNotNull()).groupBy(*by, "campaign_name").agg(
        F.count("metric").alias("eventos"), F.count_if(m == "delivered").alias("delivered"),
        F.count_if(m == "opened").alias("opened"), F.count_if(m == "clicked").alias("clicked"))
    return first_k(g, [F.col("eventos").desc(), F.col("campaign_name").asc()], k, by)


def campaign_recipients_approx(deliveries: DataFrame) -> DataFrame:
    """Approximate distinct recipients per (dataset, campaign); exact for small campaigns."""
    rows = deliveries.where(F.col("campaign_name").isNotNull())
    return distinct_count_approx(rows, ["dataset", "campaign_name"], "recipient", out="recipients_aprox")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def deliveries_ingest_job(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    return ingest.ingest_deliveries(spark, tables.table_path(base, "mail_deliveries"),
                                    table or work_dir(spark, "deliveries"))


def _recent(spark, base, **kw):
    """Deliveries to report on; every report job passes its brand and period on to here."""
    return deliveries_recent(tables.mail_deliveries(spark, base), **kw)


def deliveries_recent_job(spark, base, **kw):
    return _recent(spark, base, **kw)


def delivery_kpis_job(spark, base, **choice):
    return delivery_kpis(_recent(spark, base, **choice))


def deliveries_by_metric_job(spark, base, **choice):
    return deliveries_by_metric(_recent(spark, base, **choice))


def deliveries_by_day_job(spark, base, **choice):
    return deliveries_by_day(_recent(spark, base, **choice))


def top_campaigns_job(spark, base, **choice):
    return top_campaigns(_recent(spark, base, **choice))


def campaign_recipients_approx_job(spark, base):
    return campaign_recipients_approx(tables.mail_deliveries(spark, base))  # copies don't change distinct counts
