"""Purchase scores: held-out log loss, and no look at what comes later."""

import math
import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from leadscope.plans import purchase_score as ps
from leadscope.sources import tables

AT, DAYS = date(2026, 1, 31), timedelta(days=60)


def keyed(frame):
    return {(r.dataset, r.internal_customer_id): r for r in frame.collect()}


def test_scores_predict_purchases(spark, data_dir):
    """Log loss on the purchases after the date, next to the share of buyers learned from."""
    base = os.path.join(data_dir, "sf0.1")
    profiles, events, sales = (f(spark, base) for f in (tables.lead_profiles, tables.crm_events, tables.erp_sales))
    scores = keyed(ps.lead_purchase_score_job(spark, base))
    earlier = keyed(ps.leads_at(profiles, events, sales, AT - DAYS))
    bought = keyed(ps.buyers(sales, AT - DAYS, AT)).keys() & earlier.keys()
    later = keyed(ps.buyers(sales, AT, AT + DAYS)).keys()
    assert len(bought) >= 100 and len(later & scores.keys()) >= 100

    def loss(score):
        clipped = [(min(max(score(k), 1e-6), 1 - 1e-6), k in later) for k in scores]
        return -sum(math.log(p if y else 1 - p) for p, y in clipped) / len(clipped)

    constant = loss(lambda k: len(bought) / len(earlier))
    assert loss(lambda k: scores[k].score) <= 1.02 * constant
    known = profiles.where(F.col("_created_at") < "2026-01-31").select(*ps.KEYS).distinct()
    assert scores.keys() == keyed(known.join(ps.buyers(sales, None, AT), ps.KEYS, "left_anti")).keys()


def test_later_rows_change_no_score(spark, small):
    profiles, events, sales = (f(spark, small) for f in (tables.lead_profiles, tables.crm_events, tables.erp_sales))
    every = ps.purchase_scores(profiles, events, sales)
    before = ps.purchase_scores(profiles.where(F.col("_created_at") < "2026-01-31"), events.where(F.col("timestamp") < "2026-01-31"), sales.where(F.col("fecha") < "2026-01-31"))
    found = keyed(every)
    assert found == keyed(before) and len({r.score for r in found.values()}) > 1


def test_scores_without_any_buyer(spark, small):
    profiles, events, sales = (f(spark, small) for f in (tables.lead_profiles, tables.crm_events, tables.erp_sales))
    scores = [r.score for r in ps.purchase_scores(profiles, events, sales.limit(0)).collect()]
    assert all(0 <= s <= 1 for s in scores) and len(set(scores)) > 1
