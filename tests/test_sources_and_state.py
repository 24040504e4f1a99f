import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions import cleaning
from ledgerline.operators import extracts, reports
from ledgerline.params import params_from_conf
from ledgerline.plans.extract_queries import EXTRACT_QUERIES
from ledgerline.session import path_exists
from ledgerline.sources.warehouse import Tables

DIMENSIONS = ["wh_run", "wh_account", "wh_rep", "wh_agency", "wh_product"]


@pytest.fixture(params=["file", "folder", "partitioned"])
def landed(request, spark, sf001, tmp_path):
    """The landed tables with pages and items as one file, a folder of files, or partitioned folders."""
    source = Tables(spark, sf001)
    for name in [*DIMENSIONS, "crm_pages", "wh_commission_item"]:
        path = tmp_path / f"{name}.parquet"
        if name in DIMENSIONS or request.param == "file":
            path.symlink_to(f"{sf001}/{name}.parquet")
        elif request.param == "partitioned" and name == "wh_commission_item":
            source[name].write.partitionBy("run_key").parquet(str(path))
        else:
            source[name].repartition(3).write.parquet(str(path))
    return str(tmp_path)


def test_streams_read_every_table_layout(spark, sf001, landed):
    pages, items = jobs.crm_pages_stream_ingest(spark, landed), jobs.commission_items_stream(spark, landed)
    assert pages.count() == jobs.crm_pages_stream_ingest(spark, sf001).count() > 0
    expected = extracts.commission_items_extract(Tables(spark, sf001), params_from_conf(spark))
    assert items.count() == expected.count() > 0
    assert items.exceptAll(expected).count() == 0


def test_only_folders_of_active_runs_are_read(spark, sf001, tmp_path):
    for name in DIMENSIONS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    Tables(spark, sf001)["wh_commission_item"].write.partitionBy("run_key").parquet(f"{tmp_path}/wh_commission_item.parquet")
    plan = jobs.commission_items_extract(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*run_key#\d+L? IN \(", plan)


def test_path_exists_raises_faults(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, f"{tmp_path}/none")
    with pytest.raises(Exception):
        path_exists(spark, "nosuchstore://bucket/table")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_named_extracts_keep_the_cutoff_in_every_zone(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        params, tables = params_from_conf(spark), Tables(spark, sf001)
        counts = {row.extract_name: row.rows for row in jobs.named_extracts(spark, sf001).collect()}
        assert set(counts) == set(EXTRACT_QUERIES)
        assert counts == {name: df.count() for name, df in extracts.warehouse_extracts(tables, params).items()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_that_ends_in_a_line_break_is_refused(spark):
    # Made-up texts with a line break at their end.
    df = spark.createDataFrame([("12\n", "2026-01-02 03:04:05\n"), ("12", "2026-01-02T03:04:05Z")], "n string, t string")
    rows = df.select(cleaning.numeric_text_ok(F.col("n")).alias("ok"), cleaning.parse_iso_text(F.col("t")).alias("at")).collect()
    assert [tuple(row) for row in rows] == [(False, None), (True, dt.datetime(2026, 1, 2, 3, 4, 5))]


def test_null_ids_match_no_record(spark):
    keys = dict.fromkeys(reports.RESOLVED_KEYS)
    staged = spark.createDataFrame([tuple(keys.values())], ", ".join(f"{name} string" for name in keys))
    records = {  # made-up CRM records whose ids are the bare prefix
        "commission_account": "Account_ID__c string", "agency_company_identifier": "Company_ID__c string, Agency_ID__c string",
        "agency": "Agency_ID__c string", "supplier": "Supplier_ID__c string", "strategist": "Sales_Rep_ID__c string"}
    crm = {name: spark.createDataFrame([("x", *["P_"] * (1 + ddl.count(",")))], f"Id string, {ddl}") for name, ddl in records.items()}
    assert {row.matched for row in reports.crm_match_rates(staged, crm, "P_").collect()} == {0}


def test_state_root_lets_the_next_call_go_on(spark, sf001, tmp_path):
    spark.conf.set("ledgerline.state_root", str(tmp_path))
    try:
        first = jobs.crm_pages_stream_ingest(spark, sf001).count()
        changes = sorted(path.name for path in (tmp_path / "crm_stream/changes").glob("epoch=*"))
        assert jobs.crm_pages_stream_ingest(spark, sf001).count() == first > 0
        assert sorted(path.name for path in (tmp_path / "crm_stream/changes").glob("epoch=*")) == changes
    finally:
        spark.conf.unset("ledgerline.state_root")
