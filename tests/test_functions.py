"""Column functions against hand-computed cases and a day-by-day brute force."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadscope.functions.json import json_field, json_valid
from leadscope.functions.rules import (ModelRule, display_name, lead_class, model_from_rules,
                                       raw_model_label, response_bucket)
from leadscope.functions.text import digits_only, lower_trim, trim_ws
from leadscope.functions.time import BusinessCalendar, business_minutes, wall_clock, weekday_name
from leadscope.plans.periods import PRESETS, period_bounds
from leadscope.session import pin_settings


def test_trim_ws_strips_all_unicode_white_space(spark):
    df = spark.createDataFrame([(" \t a b　\n",), (" x",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(trim_ws("s")).collect()]
    assert got == ["a b", "x", None, ""]


def test_lower_trim_and_digits(spark):
    df = spark.createDataFrame([(" TRUE\t", "+0 12-34"), ("True", None)], "f string, p string")
    got = df.select(lower_trim("f"), digits_only("p")).collect()
    assert [tuple(r) for r in got] == [("true", "01234"), ("true", None)]


def test_json_field_scalars_only(spark):
    # Made-up payloads covering every JSON value kind, plus broken text.
    rows = [('{"a":"x y"}', "x y"), ('{"a":12}', "12"), ('{"a":true}', "true"), ('{"a":null}', None),
            ('{}', None), ('{"a":{"b":1}}', None), ('{"a":[1]}', None), ('{"a":"{x"}', "{x"),
            ('{"a":"ok","t":"trunc', None), (None, None), ('{"a":"\\u00e9"}', "é"),
            ('{"b":"1, \\"a\\":2","a": 12.50}', "12.50"), ('{"b":{"a":1},"a":7.0}', "7.0"), ('{"a":-1e2}', "-1e2"),
            ('{"a":1,"a":"last"}', "last"), ('{"a":1} x', None)]
    pin_settings(spark)
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    got = [r[0] for r in df.select(json_field("d", "a")).collect()]
    assert got == [r[1] for r in rows]
    valid = [r[0] for r in df.select(json_valid("d")).collect()]
    assert valid == [True] * 8 + [False, False] + [True] * 5 + [False]


def _brute_minutes(a: datetime, b: datetime, cal: BusinessCalendar):
    if a is None or b is None or b.date() < a.date():
        return None
    total, found, d = 0, False, a.date()
    while d <= b.date():
        if d.isoweekday() in cal.weekdays:
            found = True
            day0 = datetime(d.year, d.month, d.day)
            lo = max(a, day0 + timedelta(minutes=cal.open_minute))
            hi = min(b, day0 + timedelta(minutes=cal.close_minute))
            lo_m = lo.replace(second=0, microsecond=0)
            hi_m = hi.replace(second=0, microsecond=0)
            total += max(0, int((hi_m - lo_m).total_seconds() // 60))
        d += timedelta(days=1)
    return total if found else None


def test_business_minutes_hand_cases(spark):
    cal = BusinessCalendar()
    cases = [
        ("2026-01-05 08:00:59", "2026-01-05 08:01:00", 1),      # boundary crossed
        ("2026-01-05 07:00:00", "2026-01-05 07:30:00", 0),      # before opening, weekday
        ("2026-01-03 10:00:00", "2026-01-04 12:00:00", None),   # Saturday to Sunday
        ("2026-01-02 17:00:00", "2026-01-05 09:00:00", 120),    # Friday to Monday
        ("2026-01-05 10:00:00", None, None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b string") \
        .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(business_minutes("a", "b", cal)).collect()]
    assert got == [c[2] for c in cases]


instants = st.datetimes(min_value=datetime(2025, 1, 1), max_value=datetime(2026, 12, 31))


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(instants, st.integers(0, 60 * 24 * 40)), min_size=1, max_size=30),
       weekdays=st.frozensets(st.integers(1, 7), min_size=1),
       hours=st.tuples(st.integers(0, 1440), st.integers(0, 1440)))
def test_business_minutes_matches_day_by_day(spark, pairs, weekdays, hours):
    cal = BusinessCalendar(weekdays, min(hours), max(hours))
    data = [(a, a + timedelta(minutes=m, seconds=(m * 7) % 60)) for a, m in pairs]
    df = spark.createDataFrame(data, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(business_minutes("a", "b", cal)).collect()]
    assert got == [_brute_minutes(a, b, cal) for a, b in data]


def test_business_minutes_monotone_in_end(spark):
    a = datetime(2026, 2, 3, 9, 30)
    ends = [a + timedelta(minutes=37 * i) for i in range(300)]
    df = spark.createDataFrame([(a, b, i) for i, b in enumerate(ends)], "a timestamp_ntz, b timestamp_ntz, i int")
    got = [r[0] for r in df.orderBy("i").select(business_minutes("a", "b")).collect()]
    vals = [g for g in got if g is not None]
    assert vals == sorted(vals)


def test_wall_clock_zone_change(spark):
    df = spark.createDataFrame([("2024-07-01 12:00:00",), ("2025-07-01 12:00:00",)], "t string") \
        .select(F.col("t").cast("timestamp").alias("t"))
    got = [r[0] for r in df.select(wall_clock("t", "America/Asuncion")).collect()]
    assert got == [datetime(2024, 7, 1, 8), datetime(2025, 7, 1, 9)]
    assert df.select(weekday_name(wall_clock("t", "UTC"))).first()[0] == "Monday"


def test_lead_class_first_match(spark):
    rows = [("Descartado", "hot", "Descartado"), ("EXTERNO COMERCIAL", None, "Call center"),
            ("descartado ", "warm", "Tibio"), (None, "frio", "Frio"), (None, "HOT", "Caliente"),
            (None, "Sin respuesta", "Sin Respuesta"), (None, " caliente", "Sin clasificar"),
            (None, None, "Sin clasificar")]
    df = spark.createDataFrame([r[:2] for r in rows], "s string, t string")
    assert [r[0] for r in df.select(lead_class("s", "t")).collect()] == [r[2] for r in rows]


def test_response_bucket_bounds(spark):
    mins = [None, 0, 29, 30, 59, 60, 119, 120, 239, 240, 5000]
    df = spark.createDataFrame([(m,) for m in mins], "m long")
    got = [r[0] for r in df.select(response_bucket("m")).collect()]
    assert got == ["Sin respuesta", "< 30 min", "< 30 min", "30-60 min", "30-60 min", "1-2 horas",
                   "1-2 horas", "2-4 horas", "2-4 horas", "> 4 horas", "> 4 horas"]


def test_display_name(spark):
    rows = [("Ana", " Paz ", "w", "Ana  Paz"), (None, None, "", ""), ("  ", None, None, "Sin nombre"),
            (None, "Ruiz", None, "Ruiz")]
    df = spark.createDataFrame([r[:3] for r in rows], "a string, b string, c string")
    assert [r[0] for r in df.select(display_name("a", "b", "c")).collect()] == [r[3] for r in rows]


def test_model_rules_first_match_and_contains(spark):
    rules = {"x": [ModelRule(1, "empty", ("", "NULL"), "Sin modelo"),
                   ModelRule(2, "contains", ("GS ADV",), "GS ADV"),
                   ModelRule(3, "contains", ("GS",), "GS"),
                   ModelRule(4, "equals", ("A-1", "A1"), "A-1"),
                   ModelRule(5, "default", (), "Otros")]}
    rows = [(None, "Sin modelo"), (" null ", "Sin modelo"), ("r gs adv 2", "GS ADV"), ("gs", "GS"),
            ("a1", "A-1"), ("a 1", "Otros"), ("", "Sin modelo")]
    df = spark.createDataFrame([(r[0], "x") for r in rows], "m string, b string")
    got = [r[0] for r in df.select(model_from_rules("m", "b", rules)).collect()]
    assert got == [r[1] for r in rows]
    assert df.select(raw_model_label("m")).collect()[2][0] == "r gs adv 2"


def test_period_presets_example():
    t = date(2026, 5, 17)
    assert period_bounds("esta_semana", t) == (date(2026, 5, 11), t)
    assert period_bounds("trimestre_pasado", t) == (date(2026, 1, 1), date(2026, 3, 31))
    assert period_bounds("semana_pasada", t) == (date(2026, 5, 4), date(2026, 5, 10))
    assert period_bounds("mes_pasado", date(2026, 1, 15)) == (date(2025, 12, 1), date(2025, 12, 31))
    assert len(PRESETS) == 14


def test_recode_unmapped_is_null(spark):
    from leadscope.functions.rules import recode
    df = spark.createDataFrame([("respondio",), ("no_respondio",), ("x",)], "k string")
    got = [r[0] for r in df.select(recode("k", {"respondio": "Con respuesta", "no_respondio": "Sin respuesta"}))
           .collect()]
    assert got == ["Con respuesta", "Sin respuesta", None]
