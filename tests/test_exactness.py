"""Values that come through loading, merging and exporting unchanged.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from leadscope.functions.json import json_valid
from leadscope.plans.broadcast_reports import agent_summary
from leadscope.plans.profiles import latest_profiles_upsert_job
from leadscope.sources.ingest import ingest_profiles, profile_versions
from leadscope.sources.schemas import LEAD_PROFILES
from leadscope.sources.sinks import read_csv, write_csv


def versions(spark, *made):
    rows = [{f.name: None for f in LEAD_PROFILES} | {"internal_customer_id": i, "dataset": "lot_a", "brand": "a", "_created_at": at} for i, at in made]
    return spark.createDataFrame([tuple(r[f.name] for f in LEAD_PROFILES) for r in rows], LEAD_PROFILES)


def test_a_source_that_has_grown_is_merged_again(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    source = f"{scratch}/tables/lead_profiles.parquet"
    versions(spark, ("c1", at)).write.parquet(source)
    assert latest_profiles_upsert_job(spark, f"{scratch}/tables", f"{scratch}/store").count() == 1
    versions(spark, ("c2", at), ("c1", at + dt.timedelta(days=1))).write.mode("append").parquet(source)
    found = latest_profiles_upsert_job(spark, f"{scratch}/tables", f"{scratch}/store")
    assert {r.internal_customer_id: r._created_at.day for r in found.collect()} == {"c1": 2, "c2": 1}


def test_versions_within_a_millisecond_are_kept(spark, scratch):
    at = dt.datetime(2026, 1, 1, 12, 0, 0, 100)
    versions(spark, ("c1", at), ("c1", at + dt.timedelta(microseconds=800)), ("c1", at)).write.parquet(f"{scratch}/in")
    assert profile_versions(ingest_profiles(spark, f"{scratch}/in", f"{scratch}/out")).first().n_versions == 2


def test_exported_texts_come_back_unchanged(spark, scratch):
    made = [(1, " Paz "), (2, ""), (3, None), (4, 'a "quoted", name'), (5, "two\nlines"), (6, "back\\slash\\"), (7, "\ttab"), (8, '"')]
    rows = spark.createDataFrame(made, "id int, name string")
    write_csv(rows, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", rows.schema).collect())) == made


def test_text_after_a_json_value_is_not_valid(spark):
    made = {'{"a":1}': True, '{"a":1} x': False, '{"a":"ok"}}': False, "1,2": False, "": False, "null": True, " [1] ": True, '"x"': True, '{"a":': False}
    frame = spark.createDataFrame([(x,) for x in made], "data string")
    assert {r.data: r.ok for r in frame.select("data", json_valid("data").alias("ok")).collect()} == made


def test_mean_hours_round_half_to_even(spark):
    leads = spark.createDataFrame([("x", 137), ("x", 49)], "agente_respuesta string, minutos_habiles_respuesta int").withColumn("respondio_agente", F.lit(1))
    assert agent_summary(leads).first().tiempo_prom_h == 1.6
