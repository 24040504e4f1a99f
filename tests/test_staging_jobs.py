"""Staging jobs and reports over small landed tables, all made up for these tests, with expected rows by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import jobs
from ledgerline.operators import reports, staging
from ledgerline.params import params_from_conf
from ledgerline.plans import backfill, history, nightly
from ledgerline.schemas import WAREHOUSE_DDL
from ledgerline.sources.staging_store import StagingStore
from ledgerline.sources.warehouse import Tables

OPENED, ADDED = dt.datetime(2026, 12, 1, 8), dt.datetime(2026, 12, 3, 10, 20, 30)
RECORDS = [  # Id, company id, last change; the Id c1 occurs three times
    ("c1", "EXT9__cu1", "2026-12-01T00:00:00.000+0000"), ("c1", "EXT9__cu2", "2026-12-05T00:00:00.000+0000"),
    ("c2", "EXT9__cu3", None), ("c1", "EXT9__cu4", None)]
LANDED = {
    "wh_run": [(1, "r1", "2026-12", "December", 2026, False, dt.date(2026, 12, 1), dt.date(2026, 12, 31), OPENED, None)],
    "wh_rep": [(2, "rep1", "Rep", "ag1", "Rep agency", "Rep group")],
    "wh_agency": [(3, "ag1", "Agency", "Group")],
    "wh_account": [(4, "ac1", "No. 4", "cu1", "su1", "Supplier", "Customer"), (5, "ac2", None, None, None, None, None)],
    "wh_product": [(6, "pr1", "Product", "Product supplier", "su2")],
    "wh_supplier": [(7, "su1", "Supplier")],
    "wh_adjustment_type": [(8, "Bonus")],
    "wh_commission_item": [
        (2, 4, 1, 9, 6, "i1", "Item name", 100.456, 20.0, 10.0, 1.0, 2.0, 7.0, True, 0.5, 0.12345, Decimal("10.006"), ADDED,
         "For agents", "For staff", "2026-11", "Master"),
        (2, 5, 1, 9, 6, "i2", "x" * 300, *[None] * 10, None, None, None, None, None)],  # its name is too long
    "wh_referral_payment": [],
    "wh_commission_adjustment": [
        ("a1", 1, 7, 3, 8, "12.5", "3", None, None, "note", ADDED), ("a2", 1, 7, 3, 8, "12.5", "three", None, None, None, ADDED)],
    "crm_pages": [(1, "company", 1, OPENED, json.dumps({"totalSize": 4, "done": True, "records": [
        {"Id": key, "IsDeleted": False, "Company_ID__c": company, "LastModifiedDate": changed}
        for key, company, changed in RECORDS]}))],
    "etl_metrics": [],
}
FORMATTED = {
    "run_ym": "2026-12", "run_is_closed": False, "run_date_opened": OPENED, "run_date_closed": None,
    "Primary_Rep_Name": "Rep", "Primary_Rep_Agency_Name": "Rep agency", "Primary_Rep_Agency_Group": "Rep group",
    "Referral_Agency_Name": None, "Referral_Agency_Group": None, "RPM_Account_ID": "ac1", "RPM_Account_Number": "No. 4",
    "RPM_Supplier_Name": "Supplier", "RPM_Customer_Name": "Customer", "RPM_Product_Name": "Product", "Item_ID": "i1",
    "Original_Item_Name": "Item name", "Net_Billed": Decimal("100.46"), "Gross_Commission": Decimal("20.00"),
    "Sales_Commission": Decimal("10.00"), "Referral_Override": Decimal("1.00"), "Referral_Deduction": Decimal("2.00"),
    "Gross_Profit": Decimal("7.00"), "Is_Adjusted_Rate": True, "Split_Rate": Decimal("0.5000"),
    "Sales_Commission_Rate": Decimal("0.1234"), "Raw_Sales_Commission": Decimal("10.01"), "Item_Date_Added": ADDED,
    "Note_for_Agents": "For agents", "Note_for_Staff": "For staff", "Bill_Month": "2026-11", "Master_Supplier": "Master",
    "ETL_Batch_ID": "20261214093000", "Extracted_At": dt.datetime(2026, 12, 14, 9, 30), "RPM_Customer_ID": "EXT9__cu1",
    "RPM_Supplier_ID": "EXT9__su1", "RPM_Primary_Rep_ID": "EXT9__rep1", "RPM_Primary_Agency_ID": "EXT9__ag1",
    "RPM_Product_ID": "EXT9__pr1", "Item_Type": "Item",
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    for name, rows in LANDED.items():
        spark.createDataFrame(rows, WAREHOUSE_DDL[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def settings(spark):
    """Sets settings of the library for one test."""
    done = []

    def change(**values):
        for name, value in values.items():
            done.append(f"spark.ledgerline.{name.replace('__', '.')}")
            spark.conf.set(done[-1], value)
    yield change
    for name in done:
        spark.conf.unset(name)


def test_formatted_items(spark, landed):
    rows = jobs.formatted_items(spark, landed).collect()
    assert [list(row.asDict().items()) for row in rows] == [list(FORMATTED.items())]


def test_staged_adjustments_and_rejects(spark, landed):
    staged = jobs.staged_adjustment_items(spark, landed).collect()
    assert [(row.commission_adjustment_id, row.commission_adjustment_net_billed, row.commission_adjustment_gross_commission,
             row.commission_adjustment_type_name, row.agency_name, row.etl_batch_id) for row in staged] == [
        ("a1", Decimal("12.50"), Decimal("3.00"), "Bonus", "Agency", "20261214093000")]
    rejects = {(row.table_name, row.record_id, row.reason, row.column_name): 0 for row in jobs.staging_rejects(spark, landed).collect()}
    assert set(rejects) == {
        ("stg_commission_items", "i2", "too_long", "commission_item_created_from_item_name"),
        ("stg_adjustment_items", "a2", "bad_number", "commission_adjustment_gross_commission"),
        ("stg_sf_company", "c1", "duplicate_key", None)}


def test_latest_version_of_a_frequent_id_stays(spark):
    # Nearly all rows share one Id, and one row of it occurs twice.
    rows = spark.range(3000).select(
        F.when(F.col("id") < 5, F.col("id").cast("string")).otherwise("hot").alias("Id"),
        F.when(F.col("id") % 7 > 0, F.lit(dt.datetime(2026, 1, 1)) + F.make_dt_interval(F.col("id") % 100)).alias("modified"),
        F.lit(OPENED).alias("fetched_at"), F.col("id").alias("page_id"), F.lit(0).alias("record_index"),
        F.when(F.col("id") % 100 == 99, "too_long").alias("reject_reason"), F.lit(None).cast("string").alias("reject_column"))
    rows = rows.unionByName(rows.where("page_id = 2998"))
    found = staging.keep_latest_per_id(rows)
    assert found.count() == 3001
    kept = sorted((row.Id, row.page_id) for row in found.where("reject_reason is null").collect())
    assert kept == [*((str(k), k) for k in range(5)), ("hot", 2998)]


def test_full_refresh_replaces_tables_also_with_nothing(spark, landed, settings, tmp_path):
    settings(state_root=str(tmp_path))
    first = {row.table_name: (row.row_count, row.batch_count) for row in jobs.staging_full_refresh(spark, landed).collect()}
    assert first == dict.fromkeys(first, (0, 0)) | {
        "stg_commission_items": (1, 1), "stg_adjustment_items": (1, 1), "stg_sf_company": (2, 1)} and len(first) == 9
    settings(as_of="2027-03-01", load_time="2027-03-01 09:30:00")
    tables = Tables(spark, landed).with_table("wh_commission_item", Tables(spark, landed)["wh_commission_item"].limit(0))
    params = params_from_conf(spark)
    inputs = staging.warehouse_inputs(tables, params)
    nightly.run_refresh(spark, tables, f"{tmp_path}/staging", params, inputs, record_metrics=False)
    items = nightly.published_table(spark, f"{tmp_path}/staging", inputs[0], params)
    assert items.count() == 0 and "etl_batch_id" in items.columns


def test_a_failed_table_reports_none_and_the_others_load(spark, landed, tmp_path):
    params, tables = params_from_conf(spark), Tables(spark, landed)
    broken = tables["wh_commission_adjustment"].withColumn("commission_adjustment_note", F.raise_error(F.lit("source lost")))
    inputs = staging.warehouse_inputs(tables.with_table("wh_commission_adjustment", broken), params)
    store = StagingStore(spark, str(tmp_path))
    assert nightly.load_each(store, inputs, params) == [
        ("redshift", "commission_items", "stg_commission_items", 1),
        ("redshift", "referral_payments", "stg_referral_payments", 0),
        ("redshift", "adjustment_items", "stg_adjustment_items", 0)]
    assert set(store.current()) == {"stg_commission_items", "stg_referral_payments"}


def test_nightly_job_stages_added_extracts(spark, landed, settings, tmp_path):
    query = tmp_path / "open_runs.sql"
    query.write_text("SELECT run_id, run_ym FROM wh_run\nWHERE run_is_closed = false")
    settings(state_root=f"{tmp_path}/state", extracts="open_runs, lost", extract__open_runs=str(query),
             extract__lost=f"{tmp_path}/lost.sql")
    counts = {row.table_name: tuple(row)[2:] for row in jobs.nightly_refresh(spark, landed).collect()}
    assert len(counts) == 11 and counts["open_runs"] == (1, 1, 0) and counts["lost"] == (None, None, None)
    store = StagingStore(spark, f"{tmp_path}/state/nightly")
    schema = StructType.fromDDL("run_id string, run_ym string, etl_batch_id string")
    assert [tuple(row) for row in store.read("stg_open_runs", schema).collect()] == [("r1", "2026-12", "20261214093000")]
    assert {row.table_name for row in jobs.load_success_rate(spark, landed).collect()} == counts.keys() - {"lost"}
    assert {row.extract_name for row in jobs.named_extracts(spark, landed).collect()} == {
        "commission_items", "referral_payments", "adjustment_items", "open_runs"}

    # Now its query is lost too: the table stays as it was. Reports read what was published.
    settings(extract__open_runs=f"{tmp_path}/lost.sql")
    jobs.nightly_refresh(spark, landed)
    assert store.read("stg_open_runs", schema).count() == 1
    assert store.superseded() == []  # the table still needs the first attempt
    settings(extracts="")
    report = jobs.formatted_items(spark, landed)
    assert [row.asDict() for row in report.collect()] == [FORMATTED]
    assert all("/state/nightly/batches/" in path for path in report.inputFiles())

    settings(extracts="commission_items", extract__commission_items=str(query))
    with pytest.raises(ValueError, match="names in use"):
        jobs.nightly_refresh(spark, landed)


def test_history_opens_only_current_versions(spark, tmp_path):
    schema = "commission_item_id string, run_ym string, val int"
    first = spark.createDataFrame([("i1", "2026-10", 1), ("i2", "2026/11", 2)], schema)
    table = history.VersionedTable(spark, str(tmp_path), first.schema)
    for value in (2, 3, 4):
        history.merge_night(table, first if value == 2 else spark.createDataFrame([("i1", "2026-10", value)], schema))
    plan = table.read()._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [concat_ws(" in plan.toString()
    assert sorted(map(tuple, table.read().collect())) == [("i1", "2026-10", 4), ("i2", "2026/11", 2)]
    assert not any("/v=1/" in path for path in table.read().inputFiles())
    assert table.superseded() == [f"{tmp_path}/v=1"]


def test_tasks_write_few_months_each(spark, tmp_path):
    rows = spark.range(4000, numPartitions=4).selectExpr("id", "if(id % 10 = 0, '2026-10', '2026-11') run_ym")
    table = history.VersionedTable(spark, str(tmp_path), rows.schema)
    table.write_partitions(rows.withColumn(history.PART, table.part()), ["p2026-10", "p2026-11"])
    assert len(table.read().inputFiles()) == 2  # not one for each task and month
    assert table.read().exceptAll(rows).count() == 0 and table.read().count() == 4000


def test_unified_preview(spark, landed):
    payment = spark.createDataFrame([(1, 4, 6, 2, 3, "p1", "i1", 7.25)], WAREHOUSE_DDL["wh_referral_payment"])
    params, tables = params_from_conf(spark), Tables(spark, landed).with_table("wh_referral_payment", payment)
    staged = {i.extract: staging.accepted_rows(i, params) for i in staging.warehouse_inputs(tables, params)}
    account = ("su1", "Supplier", "ac1", "cu1", "pr1")
    lineage = ("20261214093000", dt.datetime(2026, 12, 14, 9, 30))
    assert sorted(map(tuple, reports.unified_preview(staged).collect())) == [
        ("Adjustment", "2026-12", "a1", "ag1", "Agency", "su1", "Supplier", None, None, None,
         Decimal("12.50"), Decimal("3.00"), None, None, *lineage),
        ("Item", "2026-12", "i1", "ag1", "Rep agency", *account, Decimal("100.46"), Decimal("20.00"), Decimal("10.00"), None, *lineage),
        ("Referral", "2026-12", "p1", "ag1", "Agency", *account, None, None, None, Decimal("7.25"), *lineage)]


def test_nights_in_a_row_share_one_store(spark, landed, settings, tmp_path):
    settings(state_root=str(tmp_path))
    for _ in range(2):  # the second time replaces the same three batches
        report = jobs.nightly_series_report(spark, landed).orderBy("batch_id").collect()
        assert [(row.batch_id, row.recorded_at.day, row.total_queried, row.total_inserted, row.current_volume, row.quality_score,
                 row.adjustment_ratio, row.volume_trend, row.health_status) for row in report] == [
            (f"202612{day}093000", day, 8, 4, 2, 50.0, 100.0, trend, "Needs Attention")
            for day, trend in ((14, None), (15, "decreasing"), (16, "decreasing"))]
    staged = jobs.unified_preview(spark, landed).select("etl_batch_id").distinct().collect()
    assert [row.etl_batch_id for row in staged] == ["20261216093000"]


def test_lost_items_are_what_the_item_extract_drops(spark, landed, odd):
    # Made-up items: each lacks the named reference, and one occurs twice.
    item = LANDED["wh_commission_item"][0]
    keys = {"kept": (2, 4, 6), "no account": (2, 40, 6), "no product": (2, 4, 60), "no rep": (20, 4, 6), "nothing": (20, 40, 60),
            "no agency": (21, 4, 6), "null agency": (22, 4, 6)}
    rows = [(rep, account, 1, 9, product, name, *item[6:]) for name, (rep, account, product) in keys.items()]
    reps = [*LANDED["wh_rep"], (21, "rep2", "Rep", "ag9", None, None), (22, "rep3", "Rep", None, None, None)]
    tables = Tables(spark, landed)
    for name, data in {"wh_commission_item": [*rows, rows[1]], "wh_rep": reps}.items():
        tables = tables.with_table(name, spark.createDataFrame(data, WAREHOUSE_DDL[name]))
    params = params_from_conf(spark)
    added, = nightly.added_inputs(spark, tables, params, {"lost_items": nightly.added_queries(spark, ("lost_items",))["lost_items"]})
    found = staging.accepted_rows(added, params).collect()
    assert sorted(row.commission_item_id for row in found) == sorted([*(keys.keys() - {"kept"}), "no account"])
    assert {tuple(row)[5:9] for row in found} == {(Decimal("100.46"), Decimal("10.00"), Decimal("0.5000"), ADDED)}

    lost = jobs.orphan_fact_report(spark, odd).where("fact_table = 'commission_item' and reason <> 'run'").agg(F.sum("lost_rows"))
    assert jobs.configured_extract_refresh(spark, odd).count() == lost.first()[0]


def test_stopped_backfill_goes_on(spark, sf001, tmp_path, monkeypatch):
    params, tables, root = params_from_conf(spark), Tables(spark, sf001), str(tmp_path)
    load, steps = backfill.load_runs, []

    def stops_once(*args):
        steps.append(args[-1])
        if len(steps) == 2:  # one table is written, then the job stops
            inp = staging.inputs_of_runs(tables, tables["wh_run"].where(F.col("run_key").isin(args[-1])))[0]
            table = backfill.run_table(spark, root, inp, params)
            rows = backfill.stage_frame(inp, params).withColumn(history.PART, table.part())
            table.write_partitions(rows, [f"p{key}" for key in args[-1]])
            raise RuntimeError("stopped")
        load(*args)
    monkeypatch.setattr(backfill, "load_runs", stops_once)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.backfill(spark, tables, root, params, runs_at_once=18)
    report = sorted(map(tuple, backfill.backfill(spark, tables, root, params, runs_at_once=18).collect()), key=str)
    assert steps[1] == steps[2] and len(steps) == 3 and len(report) == 36 * 3
    load(spark, tables, root, params, steps[0][:1])  # loading a run again changes nothing
    assert sorted(map(tuple, backfill.backfill_report(spark, tables, root, params).collect()), key=str) == report

    active = {row.run_key for row in jobs.active_runs(spark, sf001).collect()}
    for inp in staging.warehouse_inputs(tables, params):
        rows = backfill.run_table(spark, root, inp, params).read().where(F.col("run_key").isin([str(key) for key in active]))
        accepted = rows.where("reject_reason is null").drop("reject_reason", "reject_column")
        staged = staging.accepted_rows(inp, params)
        assert accepted.exceptAll(staged).count() == staged.exceptAll(accepted).count() == 0
        assert sum(row[4] for row in report if row[0] in active and row[2] == inp.extract) == staged.count()
