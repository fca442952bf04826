"""Daily lead stock, contacts before sales and the effect of broadcasts, against SQL and their own laws."""

import os

import pytest
from pyspark.sql import functions as F

from leadscope.plans import attribution, attribution_sql, lead_stock, lead_stock_sql
from leadscope.sources import tables

from sqlcheck import assert_same

REPORTS = {
    "lead_stock": (lead_stock.lead_stock_daily_job, lead_stock_sql.LEAD_STOCK_DAILY_SQL),
    "sale_attribution": (attribution.sale_attribution_job, attribution_sql.SALE_ATTRIBUTION_SQL),
    "broadcast_uplift": (attribution.broadcast_uplift_job, attribution_sql.BROADCAST_UPLIFT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    job, sql = REPORTS[name]
    assert_same(job(spark, base), sql, base)


def test_a_later_start_keeps_the_stock(spark, small):
    """What happened before the first day counts as its opening stock."""
    stock = lambda **period: {(r.dataset, r.fecha, r.clasificacion): tuple(r[3:]) for r in lead_stock.lead_stock_daily_job(spark, small, **period).collect()}
    whole, part = stock(), stock(start="2025-12-15", end="2026-01-10")
    assert len(part) == 27 * 7 * tables.brand_settings(spark, small).count()
    assert all(whole[key] == value for key, value in part.items())


def test_every_sale_is_worth_one_credit(spark, small):
    result = attribution.sale_attribution_job(spark, small, days=20).groupBy("dataset").agg(F.sum("ultimas"), F.sum("credito")).collect()
    sales = dict(map(tuple, tables.erp_sales(spark, small).groupBy("dataset").agg(F.count_distinct("documento")).collect()))
    assert {r[0]: r[1] for r in result} == sales
    assert all(abs(r[2] - sales[r[0]]) < 1e-6 for r in result)
