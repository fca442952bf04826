"""Physical plan properties the queries rely on at scale, read from explain()."""

import re

from leadscope.plans import broadcast, leads


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_broadcast_leads_pushes_filters_and_runs_no_python(spark, small, capsys):
    plan = _plan(broadcast.broadcast_leads_frame(spark, small), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThanOrEqual(timestamp," in plan
    assert re.search(r"In\(name, \[chat_outbound_message_sent", plan)
    # columns the query does not use are never read: the anchor scan skips the
    # JSON payload and the profile scan skips names and model text
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert any("timestamp:" in s and "data:" not in s for s in schemas)
    assert all("nombre:" not in s and "model_requested:" not in s for s in schemas)
    # three shuffles: profile aggregate, anchor aggregate, candidate events (no salting on small data)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 3


def test_lead_panorama_filters_reach_the_scan(spark, small, capsys):
    plan = _plan(leads.lead_panorama_job(spark, small), capsys)
    assert "EqualTo(dataset,lot_aurora)" in plan
    assert re.search(r"GreaterThanOrEqual\(_created_at,2026-01-01 03:00:00", plan)
    assert re.search(r"LessThan\(_created_at,2026-04-01 03:00:00", plan)


def test_lead_kpis_single_aggregation(spark, small, capsys):
    plan = _plan(leads.lead_kpis_job(spark, small), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
