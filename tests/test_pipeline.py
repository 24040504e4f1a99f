"""The nightly job end to end: counts, reruns, failures, restarts, merges, watermarks and streams."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import extracts, staging
from ledgerline.params import RunParams
from ledgerline.plans import history, nightly
from ledgerline.sources.staging_store import StagingStore
from ledgerline.sources.warehouse import Tables
from ledgerline.streaming import crm_ingest, items_stream

PARAMS = RunParams(dt.date(2026, 12, 14), 4, "20261214093000", dt.datetime(2026, 12, 14, 9, 30), "EXT9__")


def _root():
    return tempfile.mkdtemp(prefix="ledgerline-pipeline-")


def _snapshot(spark, root, inputs):
    tables = {i.table_name: sorted(map(tuple, nightly.published_table(spark, root, i, PARAMS).collect()), key=repr)
              for i in inputs}
    rejects = sorted(map(tuple, nightly.published_rejects(spark, root, inputs, PARAMS).collect()), key=repr)
    return tables, rejects


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    t = Tables(spark, sf001)
    root = _root()
    counts = nightly.nightly_refresh(spark, t, root, PARAMS)
    return t, root, counts


def test_counts_match_load_counts_and_rejects(spark, refreshed):
    t, root, counts = refreshed
    inputs = staging.staging_inputs(t, PARAMS)
    want = {(r["source"], r["table_name"]): (r["rows_queried"], r["rows_inserted"])
            for r in staging.load_counts(inputs).collect()}
    got = {(r["source"], r["table_name"]): (r["rows_queried"], r["rows_inserted"], r["rows_rejected"]) for r in counts.collect()}
    assert len(got) == 9
    for key, (q, i, rj) in got.items():
        assert want[key] == (q, i) and i + rj == q
    rejected = staging.staging_rejects(inputs).count()
    assert rejected == sum(v[2] for v in got.values())
    items = next(i for i in inputs if i.extract == "commission_items")
    staged = nightly.published_table(spark, root, items, PARAMS)
    assert staged.count() == got[("redshift", "commission_items")][1]
    assert staged.select("etl_batch_id", "extracted_at").distinct().collect() == [
        ("20261214093000", dt.datetime(2026, 12, 14, 9, 30))]


def test_rerun_gives_same_tables_and_one_metrics_batch(spark, sf001):
    t = Tables(spark, sf001)
    root = _root()
    inputs = staging.staging_inputs(t, PARAMS)
    nightly.nightly_refresh(spark, t, root, PARAMS)
    first = _snapshot(spark, root, inputs)
    nightly.nightly_refresh(spark, t, root, PARAMS)
    assert _snapshot(spark, root, inputs) == first
    hist = nightly.metrics_history(spark, t, root)
    assert hist.where(F.col("batch_id") == PARAMS.batch_id).count() == 9
    base = t["etl_metrics"].where(F.col("batch_id") != PARAMS.batch_id)
    assert hist.where(F.col("batch_id") != PARAMS.batch_id).exceptAll(base).count() == 0


def test_failed_extract_leaves_published_tables(spark, sf001):
    t = Tables(spark, sf001)
    root = _root()
    inputs = staging.staging_inputs(t, PARAMS)
    nightly.nightly_refresh(spark, t, root, PARAMS)
    before = _snapshot(spark, root, inputs)
    broken = t["wh_referral_payment"].withColumn("referral_payment_amount", F.raise_error(F.lit("source lost")))
    later = RunParams(PARAMS.as_of, 4, "20261215093000", dt.datetime(2026, 12, 15, 9, 30), "EXT9__")
    with pytest.raises(Exception):
        nightly.nightly_refresh(spark, t.with_table("wh_referral_payment", broken), root, later)
    assert _snapshot(spark, root, inputs) == before
    assert StagingStore(spark, root).metrics().where(F.col("batch_id") == later.batch_id).count() == 0
    assert nightly.main(["/nonexistent-source-folder", root]) == 1


def test_restart_equals_single_run(spark, sf001):
    t = Tables(spark, sf001)
    inputs = staging.staging_inputs(t, PARAMS)
    clean_root = _root()
    nightly.nightly_refresh(spark, t, clean_root, PARAMS)
    root = _root()
    store = StagingStore(spark, root)
    nightly.stage_tables(store, inputs[:5], PARAMS, store.new_attempt(PARAMS.batch_id))
    nightly.nightly_refresh(spark, t, root, PARAMS)
    assert _snapshot(spark, root, inputs) == _snapshot(spark, clean_root, inputs)
    assert StagingStore(spark, root).metrics().count() == 9


def test_sql_extracts_equal_dataframe_extracts(spark, sf001):
    t = Tables(spark, sf001)
    from ledgerline.plans.extract_queries import EXTRACT_QUERIES
    named = extracts.named_extracts(spark, dict(EXTRACT_QUERIES, skipped=None), t, extracts.query_args(t, PARAMS))
    assert set(named) == set(EXTRACT_QUERIES)
    for name, df in extracts.warehouse_extracts(t, PARAMS).items():
        assert df.columns == named[name].columns
        assert df.exceptAll(named[name]).count() == 0 and named[name].exceptAll(df).count() == 0
    with pytest.raises(Exception):
        extracts.named_extracts(spark, {"bad": "SELECT no_such_column FROM wh_run"}, t)


def test_history_merge_replaces_ids_and_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    nov = RunParams(dt.date(2026, 11, 14), 4, "20261114093000", dt.datetime(2026, 11, 14, 9, 30), "EXT9__")
    first = staging.accepted_rows(next(i for i in staging.warehouse_inputs(t, nov) if i.extract == "commission_items"), nov)
    second = staging.accepted_rows(next(i for i in staging.warehouse_inputs(t, PARAMS) if i.extract == "commission_items"), PARAMS)
    table = history.VersionedTable(spark, _root(), first.schema)
    history.merge_night(table, first)
    merged = history.merge_night(table, second)
    again = history.merge_night(table, second)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    second_ids = {r[0] for r in second.select("commission_item_id").distinct().collect()}
    rows = merged.collect()
    assert all(r["etl_batch_id"] == "20261214093000" for r in rows if r["commission_item_id"] in second_ids)
    assert merged.count() == second.count() + first.where(~F.col("commission_item_id").isin(list(second_ids))).count()


def test_watermark_advances_and_rerun_is_empty(spark, sf001):
    t = Tables(spark, sf001)
    root = _root()
    store = history.WatermarkStore(spark, f"{root}/marks")
    store.set("adjustment_items", dt.datetime(2026, 12, 1))
    extract = extracts.adjustment_items_extract(t, PARAMS)
    got = history.incremental_extract(spark, extract, "commission_adjustment_last_modified", store, "adjustment_items", f"{root}/a")
    want = extract.where(F.col("commission_adjustment_last_modified") > F.lit("2026-12-01 00:00:00").cast("timestamp_ntz"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    if got.count():
        assert store.get("adjustment_items") == got.agg(F.max("commission_adjustment_last_modified")).first()[0]
    again = history.incremental_extract(spark, extract, "commission_adjustment_last_modified", store, "adjustment_items", f"{root}/b")
    assert again.count() == 0


def _split(spark, source, folder, parts, key):
    """Write a table as several flat Parquet files, newest part first, for a file stream to read."""
    import pyarrow.parquet as pq

    df = spark.read.parquet(source)
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    keys = [r[0] for r in df.select(F.pmod(F.xxhash64(key), F.lit(parts))).collect()]
    for k in reversed(range(parts)):
        idx = [i for i, v in enumerate(keys) if v == k]
        pq.write_table(table.take(idx), f"{folder}/part{k}.parquet")
    return folder


def test_crm_stream_in_several_batches_equals_batch_state(spark, sf001):
    root = _root()
    pages_dir = _split(spark, f"{sf001}/crm_pages.parquet", f"{root}/pages", 4, "page_id")
    state = crm_ingest.ingest_pages(spark, pages_dir, f"{root}/state", files_per_batch=1)
    again = crm_ingest.ingest_pages(spark, pages_dir, f"{root}/state", files_per_batch=1)
    batch = jobs.crm_pages_stream_ingest(spark, sf001)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_items_stream_equals_extract(spark, sf001):
    root = _root()
    items_dir = _split(spark, f"{sf001}/wh_commission_item.parquet", f"{root}/items", 3, "commission_item_id")
    t = Tables(spark, sf001)
    out = items_stream.stream_items(spark, t, items_dir, f"{root}/out", PARAMS, files_per_batch=1)
    again = items_stream.stream_items(spark, t, items_dir, f"{root}/out", PARAMS, files_per_batch=1)
    want = extracts.commission_items_extract(t, PARAMS)
    assert out.count() == again.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_history_merge_rewrites_only_touched_months(spark):
    # Made-up item rows: id, month, value.
    schema = "commission_item_id string, run_ym string, val int"
    root = _root()
    first = spark.createDataFrame([("i1", "2026-10", 1), ("i2", "2026-10", 2), ("i3", "2026-11", 3), ("i4", "2026-09", 4),
                                   (None, None, 5)], schema)
    table = history.VersionedTable(spark, root, first.schema)
    history.merge_night(table, first)
    # i1 moves from 2026-10 to 2026-12, i3 changes within 2026-11; 2026-09 and the NULL month are not touched.
    second = spark.createDataFrame([("i1", "2026-12", 10), ("i3", "2026-11", 30), ("i3", "2026-11", 31)], schema)
    merged = history.merge_night(table, second)
    got = sorted((tuple(r) for r in merged.collect()), key=repr)
    assert got == sorted([("i2", "2026-10", 2), ("i4", "2026-09", 4), (None, None, 5), ("i1", "2026-12", 10),
                          ("i3", "2026-11", 30), ("i3", "2026-11", 31)], key=repr)
    entries = spark.read.parquet(f"{root}/_versions").groupBy("_part").agg(F.max("v").alias("v"))
    latest = {r["_part"]: r["v"] for r in entries.collect()}
    assert latest == {"p2026-09": 0, "p": 0, "p2026-10": 1, "p2026-11": 1, "p2026-12": 1}
    again = history.merge_night(table, second)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == got
