"""Periods answered from merged days, next to exact numbers over the same period."""

import os

from pyspark.sql import functions as F

from leadscope.functions.time import wall_clock
from leadscope.plans import broadcast as bc
from leadscope.plans import period_metrics as pm
from leadscope.sources import tables


def test_merged_days_equal_the_period(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.1")
    events, profiles, settings = tables.crm_events(spark, base), tables.lead_profiles(spark, base), tables.brand_settings(spark, base)
    found = pm.period_metrics_job(spark, base, path=scratch).collect()
    zones = settings.select("dataset", F.col("broadcast_zone").alias("zone"))
    day = lambda rows, time: rows.join(zones, "dataset").withColumn("day", F.to_date(wall_clock(time, F.col("zone"))))
    minutes = [tuple(r) for r in bc.business_minutes_to_any_reply(events, settings).where("minutos is not null").select("dataset", F.to_date("desde"), "minutos").collect()]
    brands = settings.where("broadcast_event is not null").count()
    assert len(found) == 14 * brands and sum(r.mediana_min_aprox is not None for r in found) > brands
    for preset in ("ultimos_7", "este_trimestre", "anio_pasado"):
        rows = {r.dataset: r for r in found if r.preset == preset}
        a, b = next(iter(rows.values()))[2:4]
        inside = F.col("day").between(F.lit(a), F.lit(b))
        exact = {r.dataset: r.total_enviados for r in bc.total_sent(day(profiles, "_created_at").where(inside), day(events, "timestamp").where(inside), settings).collect()}
        for dataset, r in rows.items():
            n = exact[dataset]
            assert r.enviados_aprox == n if n < 1000 else abs(r.enviados_aprox - n) <= 0.05 * n
            values = sorted(m for d, when, m in minutes if d == dataset and a <= when <= b)
            if not values:
                assert r.mediana_min_aprox is None
                continue
            ranks = [i + 1 for i, x in enumerate(values) if x == r.mediana_min_aprox]
            assert min(abs(rank - (len(values) + 1) / 2) for rank in ranks) <= max(1, 0.02 * len(values))


def test_unchanged_days_are_not_written_again(spark, small, scratch):
    first = pm.period_metrics_job(spark, small, path=scratch).collect()
    written = spark.read.parquet(scratch).count()
    assert sorted(map(repr, pm.period_metrics_job(spark, small, path=scratch).collect())) == sorted(map(repr, first))
    assert spark.read.parquet(scratch).count() == written
