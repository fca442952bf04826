"""Leaderboards, customer journeys and model texts against SQL or a plain version."""

import os

import pytest

from leadscope.plans import journey, journey_sql, leaderboards, leaderboards_sql, model_texts
from leadscope.sources import tables
from leadscope.sources.brands import load_rules

from sqlcheck import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(leaderboards.brand_leaderboards_job, leaderboards_sql.BRAND_LEADERBOARDS_SQL), (journey.customer_journey_job, journey_sql.CUSTOMER_JOURNEY_SQL)], ids=["leaderboards", "journey"])
def test_reports_match_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), sql, base)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_equal_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lists = load_rules(tables.model_rules(spark, base), "current")
    texts = {}
    for r in tables.lead_profiles(spark, base).select("brand", "model_requested").collect():
        text = None if r.model_requested is None else r.model_requested.strip().upper()
        matches = {"empty": lambda p: text is None or text in p, "equals": lambda p: text in p, "contains": lambda p: text is not None and any(x in text for x in p), "default": lambda p: True}
        first = next((rule for rule in lists.get(r.brand, []) if matches[rule.kind](rule.patterns)), None)
        if first and first.kind == "default":
            texts[r.brand, text] = texts.get((r.brand, text), 0) + 1
    expected = []
    for (brand, text), n in texts.items():
        near = min(((distance(text, p), p, rule.position, rule.output) for rule in lists[brand] if rule.kind in ("equals", "contains") for p in rule.patterns if text is not None), default=(None, None, None, None))
        expected.append((brand, text, n, near[1], near[0], near[3]))
    found = [tuple(r) for r in model_texts.model_text_suggestions_job(spark, base).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found
