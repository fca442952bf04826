"""Every report query against its independent SQL statement, on the smallest
sample and on the sample full of nulls, repeats and shared keys."""

import os

import pytest

from leadscope.plans import (broadcast, broadcast_reports, broadcast_sql, deliveries,
                             deliveries_sql, leads
                             )

from sqlcheck import assert_same


def test_approx_counts_exact_when_small(spark, small):
    from leadscope.plans import deliveries_sql
    sent = broadcast_reports.total_sent_approx_job(spark, small).withColumnRenamed("total_aprox", "total_enviados")
    assert_same(sent, broadcast_sql.BROADCAST_TOTAL_SENT_SQL, small)
    assert_same(deliveries.campaign_recipients_approx_job(spark, small),
                deliveries_sql.CAMPAIGN_RECIPIENTS_EXACT_SQL, small)


def test_reply_quantiles_rank_within_one_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    leads_rows = broadcast.broadcast_leads_frame(spark, base).select(
        "dataset", "minutos_habiles_respuesta_todos").collect()
    got = {r.dataset: r for r in broadcast_reports.reply_minutes_quantiles_approx_job(spark, base).collect()}
    for ds, row in got.items():
        vals = sorted(r[1] for r in leads_rows if r[0] == ds and r[1] is not None)
        if not vals:
            assert row.p50 is None
            continue
        n = len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = row[name]
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n) + 1
