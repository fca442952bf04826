"""The stored stage history: batches in any order give what one run gives, and known versions write nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leadscope.plans import profiles_sql, stage_history
from leadscope.sources import tables

from sqlcheck import assert_same, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql_in_any_order(spark, data_dir, scratch, folder):
    base = os.path.join(data_dir, folder)
    profiles = tables.lead_profiles(spark, base)
    table = stage_history.stage_table(spark, scratch)
    part = F.pmod(F.xxhash64(*profiles.columns), F.lit(3))
    for i in (2, 0, 1):
        found = stage_history.merge_stages(table, profiles.where(part == i))
    assert_same(found, profiles_sql.LEAD_STAGE_HISTORY_SQL, base)
    files = spark.read.parquet(scratch).inputFiles()
    stage_history.merge_stages(table, profiles)
    assert sorted(spark.read.parquet(scratch).inputFiles()) == sorted(files)


def test_late_versions_split_and_join_runs(spark, scratch):
    table = stage_history.stage_table(spark, scratch)
    day = lambda d: dt.datetime(2026, 1, d, 12)

    def merge(*versions):
        made = spark.createDataFrame([("lot", "c", day(d), stage) for d, stage in versions] + [("lot", "other", day(1), None)], "dataset string, internal_customer_id string, _created_at timestamp, etapa_funnel string")
        found = stage_history.merge_stages(table, made).where("internal_customer_id = 'c'").orderBy("desde").collect()
        assert [r.hasta for r in found] == [r.desde for r in found[1:]] + [None]
        return [(r.desde.day, r.etapa, r.versiones) for r in found]

    assert merge((1, "Nuevo"), (9, " nuevo\t")) == [(1, "nuevo", 2)]
    assert merge((5, "Contactado"), (5, "Agendado")) == [(1, "nuevo", 1), (5, "contactado", 1), (9, "nuevo", 1)]
    assert merge((5, "nuevo"), (3, "")) == [(1, "nuevo", 1), (3, None, 1), (5, "nuevo", 2)]


def test_small_batches_write_few_rows(spark, small, scratch):
    profiles = tables.lead_profiles(spark, small)
    table = stage_history.stage_table(spark, scratch)
    stage_history.merge_stages(table, profiles)
    one = profiles.limit(1).withColumn("_created_at", F.lit("2026-05-01").cast("timestamp"))
    stage_history.merge_stages(table, one)
    assert spark.read.parquet(scratch).where("batch = 2").select("internal_customer_id").distinct().count() == 1
