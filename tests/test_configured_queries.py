"""Queries added by configuration, and what the plans of the extracts read. All records are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import extracts, reports, staging
from ledgerline.params import params_from_conf
from ledgerline.plans import nightly
from ledgerline.plans.extract_queries import EXTRACT_QUERIES, READY_QUERIES
from ledgerline.sources.staging_store import StagingStore
from ledgerline.sources.warehouse import Tables

PAGE_DDL = "page_id bigint, object_name string, page_number int, fetched_at timestamp_ntz, body string"


@pytest.fixture
def settings(spark):
    done = []

    def change(values):
        done.extend(values)
        for name, value in values.items():
            spark.conf.set(name, value)
    yield change
    for name in done:
        spark.conf.unset(name)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _record(key, modified="2026-01-01T00:00:00Z", **members):
    return {"attributes": {"type": "Contact"}, "Id": key, "IsDeleted": False, "LastModifiedDate": modified, **members}


def test_a_crm_object_is_added_by_settings_alone(spark, sf001, settings, tmp_path):
    records = [
        _record("c1", Name="Old"), _record("c1", "2026-02-01T08:09:10.000Z", Name="{not an object}", Rank=1.5, Boss={
            "attributes": {}, "z": "é", "a": [1, {"x": None}]}, Teams={"totalSize": 1, "records": [{"Id": "t"}]}),
        _record("c2", Name="N" * 999, Boss=None), {**_record("c3"), "IsDeleted": True}, _record(None, Name="nobody")]
    page = (1, "contact", 1, dt.datetime(2026, 3, 1), json.dumps({"done": True, "records": records}, ensure_ascii=False))
    tables = Tables(spark, sf001)
    tables = tables.with_table("crm_pages", tables["crm_pages"].unionByName(spark.createDataFrame([page], PAGE_DDL)))
    params, root = params_from_conf(spark), str(tmp_path)
    settings({"spark.ledgerline.crm_queries": "people, lost", "spark.ledgerline.crm_query.people": "contact: Name, Rank, Boss, Teams, LastModifiedDate"})
    counts = {row.table_name: tuple(row)[2:] for row in nightly.nightly_refresh(spark, tables, root, params).collect()}
    assert len(counts) == 11 and counts["people"] == (4, 2, 2) and counts["lost"] == (None, None, None)

    queries = nightly.added_crm_queries(spark)
    added, = nightly.added_crm_inputs(tables, queries)
    staged = nightly.published_table(spark, root, added, params)
    assert staged.columns == ["Id", "Name", "Rank", "Boss", "Teams", "LastModifiedDate", "etl_batch_id", "extracted_at"]
    assert sorted(tuple(row)[:6] for row in staged.collect()) == [
        ("c1", "{not an object}", "1.5", '{"z":"é","a":[1,{"x":null}]}', "1 records", dt.datetime(2026, 2, 1, 8, 9, 10)),
        ("c2", "N" * 999, None, None, None, dt.datetime(2026, 1, 1))]
    rejected = nightly.published_rejects(spark, root, [added], params).collect()
    assert sorted(map(tuple, rejected), key=str) == [
        ("stg_sf_people", "c1", "duplicate_key", None), ("stg_sf_people", None, "missing_key", "Id")]
    metrics = {row.table_name: row.rows_inserted for row in StagingStore(spark, root).metrics().collect()}
    assert metrics["people"] == 2 and "lost" not in metrics and len(metrics) == 10
    with pytest.raises(ValueError, match="names in use"):
        nightly.added_crm_inputs(tables, {"agency": ("contact", ["Id"])})


def test_added_crm_object_leaves_the_other_tables_alone(spark, odd):
    staged = jobs.configured_object_refresh(spark, odd)
    assert staged.columns[:5] == ["Id", "Account_ID__c", "Contacts__r", "CreatedDate", "LastModifiedDate"]
    accounts = jobs.crm_commission_account(spark, odd).select("Id", "Account_ID__c").distinct()
    assert staged.count() == staged.select("Id").distinct().count() == accounts.where("Id is not null").select("Id").distinct().count()
    assert staged.select("Id", "Account_ID__c").exceptAll(accounts).count() == 0
    assert staged.where("Contacts__r is not null and not Contacts__r rlike '^[0-9]+ records$'").count() == 0


def test_configured_extracts_read_only_active_runs(spark, sf001, tmp_path):
    params, tables = params_from_conf(spark), Tables(spark, sf001)
    for name in ("wh_commission_item", "wh_referral_payment", "wh_commission_adjustment"):
        tables[name].write.partitionBy("run_key").parquet(f"{tmp_path}/{name}")
        tables = tables.with_table(name, spark.read.schema(tables[name].schema).parquet(f"{tmp_path}/{name}"))
    keys = extracts.run_keys(extracts.active_runs(tables["wh_run"], params))
    found = extracts.named_extracts(spark, EXTRACT_QUERIES | READY_QUERIES, tables, extracts.query_args(tables, params))
    for name, extract in found.items():
        scans = [line for line in _plan(extract).splitlines() if "FileScan" in line and "PartitionFilters: []" not in line]
        assert len(scans) == 1, name  # the facts are read once, and of the active runs only
        assert all(str(key) in scans[0].split("PartitionFilters: ")[1].split("PushedFilters")[0] for key in keys), name


def test_notes_of_items_without_payments_stay_in_the_scan(spark, sf001, settings, monkeypatch):
    tables, params = Tables(spark, sf001), params_from_conf(spark)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = _plan(extracts.referral_payments_extract(tables, params)).splitlines()
    scan = next(at for at, line in enumerate(plan) if "FileScan" in line and "commission_item_note_for_staff" in line)
    above = [line for line in plan[:scan] if "Exchange" in line or "LeftSemi" in line]
    assert "BroadcastHashJoin" in above[-1] and "LeftSemi" in above[-1]
    few = sorted(map(tuple, extracts.referral_payments_extract(tables, params).collect()), key=str)
    monkeypatch.setattr(extracts, "BROADCAST_IDS", 3)
    assert sorted(map(tuple, extracts.referral_payments_extract(tables, params).collect()), key=str) == few


def test_pages_are_parsed_once_for_all_objects(spark, sf001):
    tables = Tables(spark, sf001)
    inputs = staging.crm_inputs(tables["crm_pages"])
    assert len(inputs) == 6
    assert not [path for inp in inputs for path in inp.validated.inputFiles() if "crm_pages" in path]


def test_a_dominant_key_is_joined_by_several_tasks(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"})
    rows = spark.range(2000).select("id", F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("supplier"))
    side = spark.createDataFrame([("hot", 1), ("20", 2), ("x", 3)], "key string, found int")
    joined = reports.spread_join(rows, side, F.col("supplier") == F.col("key"))
    assert joined.columns == ["id", "supplier", "key", "found"] and joined.count() == 2000
    assert {tuple(row) for row in joined.groupBy("found").count().collect()} == {(1, 1800), (2, 1), (None, 199)}
    assert joined.where("found = 1").select(F.spark_partition_id()).distinct().count() > 3


def test_failed_attempts_are_listed_for_the_clean_up(spark, tmp_path):
    store, rows = StagingStore(spark, str(tmp_path)), spark.range(3).withColumn("reject_reason", F.lit(None).cast("string"))
    failed = store.new_attempt("b1")
    store.stage(rows, "b1", failed, "t")
    assert store.superseded() == []
    running = store.new_attempt("b2")
    store.stage(rows, "b2", running, "t")
    assert store.superseded() == []  # either may still go on
    store.publish("b2", running, ["t"])
    assert store.superseded() == [f"{tmp_path}/batches/b1/{failed}"]
    begun = store.new_attempt("b3")
    store.stage(rows, "b3", begun, "t")
    assert store.superseded() == [f"{tmp_path}/batches/b1/{failed}"]


def test_halves_of_the_nightly_job(spark, odd):
    whole = sorted(map(tuple, jobs.nightly_refresh(spark, odd).collect()))
    halves = [*jobs.warehouse_refresh(spark, odd).collect(), *jobs.crm_refresh(spark, odd).collect()]
    assert sorted(map(tuple, halves)) == whole and len(whole) == 9
    batch = params_from_conf(spark).batch_id
    history = jobs.metrics_history_append(spark, odd)
    assert sorted(tuple(row) for row in history.where(F.col("batch_id") == batch).select(
        "source", "table_name", "rows_queried", "rows_inserted").collect()) == [row[:4] for row in whole]
    landed = Tables(spark, odd)["etl_metrics"].where(F.col("batch_id") != batch)
    assert history.where(F.col("batch_id") != batch).count() == landed.count()
