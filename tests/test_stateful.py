"""Stored tables, loaders and streams: batch by batch equals all at once,
reruns change nothing, and a restarted stream ends where a single run would."""

import os

from pyspark.sql import functions as F

from leadscope.plans import broadcast, leads, profiles, refresh
from leadscope.plans.broadcast_store import BroadcastLeadStore
from leadscope.sources import ingest, tables
from leadscope.streaming import broadcast_stream, deliveries_stream

from reads import counted
from sqlcheck import rows


def _same(a, b):
    assert rows(a.toPandas()) == rows(b.toPandas())


def _split(df, n, salt="s"):
    """Deterministic split of a table into n batches by a hash of the whole row."""
    h = F.pmod(F.xxhash64(F.lit(salt), *df.columns), F.lit(n))
    return [df.where(h == i) for i in range(n)]


def _rows_written(spark, path, batch=None):
    stored = spark.read.parquet(path)
    return (stored if batch is None else stored.where(F.col("batch") == batch)).count()


def test_current_profile_merges_keep_newest(spark, small, scratch):
    raw = tables.lead_profiles(spark, small)
    table = profiles.current_profile_table(spark, scratch)
    for batch in _split(raw, 3, "p"):
        got = profiles.upsert_current_profiles(table, batch)
    latest = raw.groupBy("dataset", "internal_customer_id").agg(F.max("_created_at").alias("_created_at"))
    _same(got.select("dataset", "internal_customer_id", "_created_at"), latest)
    written = _rows_written(spark, scratch)
    _same(profiles.upsert_current_profiles(table, raw), got)
    assert _rows_written(spark, scratch) == written


def test_broadcast_lead_merges_equal_one_run(spark, small, scratch):
    events, prof = tables.crm_events(spark, small), tables.lead_profiles(spark, small)
    settings = tables.brand_settings(spark, small)
    expected = broadcast.broadcast_leads(events, prof, settings)
    store = BroadcastLeadStore(spark, os.path.join(scratch, "leads"), settings)
    ev_batches, pr_batches = _split(events, 3, "e"), _split(prof, 2, "q")
    store.apply(events=ev_batches[2], profiles=pr_batches[1])
    store.apply(events=ev_batches[0])
    store.apply(events=ev_batches[1].unionByName(ev_batches[0]), profiles=pr_batches[0])
    _same(store.read(), expected)
    written = _rows_written(spark, store.leads.path)
    store.apply(events=ev_batches[0])  # repeated rows: nothing to write
    _same(store.read(), expected)
    assert _rows_written(spark, store.leads.path) == written


def test_merge_reads_new_rows_twice(spark, small, scratch):
    """Once to find their customers, once to store them; also where keys and texts are missing and rows come twice."""
    customer = lambda name: F.when(F.xxhash64(name) % 9 != 0, F.col("internal_customer_id")).alias("internal_customer_id")
    events = tables.crm_events(spark, small).where("dataset in ('lot_aurora', 'lot_boreal')")
    events = events.unionByName(events.limit(50)).withColumns({"internal_customer_id": customer("event_id"), "data": F.expr("if(xxhash64(event_id) % 7 = 0, null, data)")})
    prof = tables.lead_profiles(spark, small)
    prof = prof.unionByName(prof.limit(50)).withColumn("internal_customer_id", customer("internal_customer_id"))
    settings = tables.brand_settings(spark, small)
    (new_events, events_read), (new_profiles, profiles_read) = counted(events), counted(prof)
    got = BroadcastLeadStore(spark, scratch, settings).apply(new_events, new_profiles)
    assert (events_read(), profiles_read()) == (2, 2)
    _same(got, broadcast.broadcast_leads(events, prof, settings))
    assert got.count() > 0


def test_merge_reads_stored_events_once(spark, small, scratch, monkeypatch):
    """The events that leads are computed from are kept during the merge, and only then."""
    compute, given = broadcast.broadcast_leads, []
    monkeypatch.setattr(broadcast, "broadcast_leads", lambda events, *rest: given.append((events, events.storageLevel)) or compute(events, *rest))
    store = BroadcastLeadStore(spark, scratch, tables.brand_settings(spark, small), static_profiles=tables.lead_profiles(spark, small))
    store.merge(events=tables.crm_events(spark, small).where("dataset = 'lot_aurora'"))
    ((events, during),) = given
    assert during.useDisk and not during.useMemory and not events.storageLevel.useDisk
    assert store.read().count() > 0


def test_loaders_are_idempotent(spark, small, scratch):
    src = tables.table_path(small, "mail_deliveries")
    table = os.path.join(scratch, "deliveries")
    first = ingest.ingest_deliveries(spark, src, table).toPandas()
    second = ingest.ingest_deliveries(spark, src, table).toPandas()
    assert rows(first) == rows(second)
    assert len(first) == tables.mail_deliveries(spark, small).select("delivery_id").distinct().count()
    ev_src = tables.table_path(small, "crm_events")
    clean, quarantine = ingest.ingest_events(spark, ev_src, os.path.join(scratch, "ev"), os.path.join(scratch, "q"))
    n_clean, n_q = clean.count(), quarantine.count()
    clean2, quarantine2 = ingest.ingest_events(spark, ev_src, os.path.join(scratch, "ev"), os.path.join(scratch, "q"))
    assert (clean2.count(), quarantine2.count()) == (n_clean, n_q)
    assert clean.select("event_id").distinct().count() == n_clean


def _write_arrivals(df, folder, parts, start):
    """Write the rows of ``parts`` (lists of batch frames) as one parquet file each."""
    for i, part in enumerate(parts, start=start):
        part.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:03d}"))


def test_broadcast_stream_restart_ends_like_one_run(spark, small, scratch):
    events, prof = tables.crm_events(spark, small), tables.lead_profiles(spark, small)
    settings = tables.brand_settings(spark, small)
    expected = broadcast.broadcast_leads(events, prof, settings)
    src = os.path.join(scratch, "incoming")
    parts = _split(events, 4, "a")
    store_root, ckpt = broadcast_stream.stream_paths(os.path.join(scratch, "stream"))
    _write_arrivals(events, src, parts[:2], 0)
    store = BroadcastLeadStore(spark, store_root, settings, static_profiles=prof)
    broadcast_stream.run_to_end(spark, src, store, ckpt, max_files_per_trigger=1)
    # stop, more (and repeated) files arrive, restart from the checkpoint
    _write_arrivals(events, src, parts[2:] + [parts[0]], 2)
    store = BroadcastLeadStore(spark, store_root, settings, static_profiles=prof)
    got = broadcast_stream.run_to_end(spark, src, store, ckpt, max_files_per_trigger=1)
    _same(got, expected)


def test_delivery_stream_restart_counts_once(spark, small, scratch):
    raw = tables.mail_deliveries(spark, small)
    src, root, ckpt = (os.path.join(scratch, x) for x in ("in", "store", "ckpt"))
    parts = _split(raw, 3, "d")
    _write_arrivals(raw, src, parts[:1], 0)
    deliveries_stream.run_to_end(spark, src, root, ckpt)
    _write_arrivals(raw, src, parts[1:] + [parts[0]], 1)
    got = deliveries_stream.run_to_end(spark, src, root, ckpt)
    expected = (raw.dropDuplicates(["delivery_id"]).groupBy("dataset", F.to_date("created_at").alias("date"), "metric")
                .agg(F.count(F.lit(1)).alias("n")))
    _same(got, expected)


def test_refresh_for_an_earlier_date(spark, small, scratch):
    """The same numbers as from tables that end with that date."""
    ends = {"crm_events": "timestamp", "lead_profiles": "_created_at", "mail_deliveries": "created_at", "erp_sales": "fecha", "crm_folders": "greatest(fecha, to_date(fecha_ins))"}
    zones = tables.brand_settings(spark, small).first()
    for table in ("brand_settings", "model_rules", *ends):
        rows = tables.read_table(spark, small, table)
        if table in ("crm_events", "lead_profiles"):
            rows = rows.where(F.col(ends[table]) < F.to_utc_timestamp(F.lit("2026-02-11"), zones.lead_zone if table == "lead_profiles" else zones.broadcast_zone))
        elif table in ends:
            rows = rows.where(F.expr(ends[table]) < "2026-02-11")
        rows.write.parquet(tables.table_path(f"{scratch}/cut", table))
    early = {r.step: r for r in refresh.daily_report_refresh(spark, small, "2026-02-10", f"{scratch}/early").collect()}
    expected = {r.step: r for r in refresh.daily_report_refresh(spark, f"{scratch}/cut", "2026-02-10", f"{scratch}/expected").collect()}
    read = lambda step: sorted(map(repr, spark.read.parquet(step.path).collect()))
    assert early.keys() == expected.keys()
    for step in early:
        assert read(early[step]) == read(expected[step]), step
    assert 0 < early["broadcast_leads"].rows < broadcast.broadcast_leads_frame(spark, small).count()


def test_brand_load_errors_isolates_missing_inputs(spark, small, scratch):
    ok = refresh.brand_load_errors(spark, small).collect()
    assert all(r.loaded for r in ok) and len(ok) == 10
    # per-brand layout where only one brand has its files
    one = os.path.join(scratch, "lot_aurora")
    for t in ("crm_events", "lead_profiles"):
        tables.read_table(spark, small, t).where("dataset = 'lot_aurora'").write.parquet(
            tables.table_path(one, t))
    tables.brand_settings(spark, small).write.parquet(tables.table_path(scratch, "brand_settings"))
    status = {r.dataset: r for r in refresh.brand_load_errors(spark, scratch, per_brand_layout=True).collect()}
    assert status["lot_aurora"].loaded and status["lot_aurora"].error is None
    assert not status["lot_boreal"].loaded and "crm_events" in status["lot_boreal"].error
    out = os.path.join(scratch, "leads")
    found = broadcast.broadcast_leads_job(spark, scratch, out=out, per_brand_layout=True)
    expected = broadcast.broadcast_leads_frame(spark, small).where("dataset = 'lot_aurora'")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())) != []
    assert spark.read.parquet(f"{out}_brand_status").where("not loaded").count() == 9


def test_union_brands_and_optional_columns(spark, small, scratch):
    from leadscope.sources.brands import brand_specs, load_brand_tables, union_brands, with_optional
    a = spark.createDataFrame([("x", "pos")], "internal_customer_id string, actitud_preaprobacion string")
    b = spark.createDataFrame([("y",)], "internal_customer_id string")
    out = with_optional(union_brands({"lot_a": a, "lot_b": b}), {"objecion_preaprobacion": "string"})
    got = sorted(tuple(r) for r in out.select("dataset", "internal_customer_id", "actitud_preaprobacion",
                                              "objecion_preaprobacion").collect())
    assert got == [("lot_a", "x", "pos", None), ("lot_b", "y", None, None)]
    specs = brand_specs(tables.brand_settings(spark, small))
    rows, status = load_brand_tables(spark, small, specs, "crm_events")
    assert rows.count() == tables.crm_events(spark, small).count()
    assert status.where("loaded").count() == len(specs)


def test_partly_written_batch_is_made_good(spark, scratch):
    """Of the second batch only one of two keys was written; running it again completes it."""
    from leadscope.sources.changes import ChangeTable
    frame = lambda *made: spark.createDataFrame(made, "key string, value int")
    table = ChangeTable(spark, scratch, frame(("x", 1)).schema, ["key"])
    table.append(frame(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    frame(("a", 3)).write.parquet(f"{scratch}/batch=2")
    table.append(frame(("a", 3), ("b", 3)))
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 3), ("c", 1)]


def test_small_batches_read_few_stored_partitions(spark, small, scratch):
    from leadscope.plans.broadcast_store import customer_bucket
    from leadscope.sources.store import in_range_of, partition_filter
    table = os.path.join(scratch, "deliveries")
    ingest.ingest_deliveries(spark, tables.table_path(small, "mail_deliveries"), table)
    stored = spark.read.parquet(table)
    day = stored.where("dataset = 'lot_aurora' and date = date'2026-02-03'")
    files = lambda df: df.select(F.input_file_name()).distinct().count()
    pruned = in_range_of(stored, day, ["dataset", "date"])
    assert pruned.select("dataset", "date").distinct().count() == 1 and files(pruned) < files(stored)
    assert "PartitionFilters: [isnotnull(dataset" in pruned._jdf.queryExecution().toString()
    one = tables.lead_profiles(spark, small).select("dataset", "internal_customer_id").limit(1)
    kept = customer_bucket(tables.lead_profiles(spark, small)).where(partition_filter(customer_bucket(one)))
    assert kept.select("dataset", "bucket").distinct().count() == 1
