"""CRM page parsing on small made-up pages (invented records, not real CRM data)."""

import datetime as dt
import json

from ledgerline.operators import crm as crm_reports
from ledgerline.operators import staging
from ledgerline.sources import crm

PAGE_DDL = "page_id bigint, object_name string, page_number int, fetched_at timestamp_ntz, body string"


def _rec(i, deleted=False, modified="2024-01-01T00:00:00Z", **fields):
    return {"attributes": {"type": "X", "url": f"/x/{i}"}, "Id": i, "IsDeleted": deleted, "LastModifiedDate": modified,
            **fields}


def _page(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)


def test_flatten_relations(spark):
    recs = [
        _rec("a1", Contacts__r={"totalSize": 2, "done": True, "records": [{"Id": "c1"}, {"Id": "c2"}]}),
        _rec("a2", Contacts__r={"totalSize": 0, "done": True, "records": []}),
        _rec("a3", Owner={"attributes": {"type": "User"}}),
        _rec("a4", Owner={"attributes": {"type": "User"}, "Name": "Zoë Ångström", "Alias": "zo"}),
        _rec("a5", Owner=None),
    ]
    body = json.dumps({"totalSize": 5, "done": True, "records": recs}, ensure_ascii=False)
    pages = _page(spark, [(1, "strategist", 1, dt.datetime(2026, 1, 1), body)])
    got = {(r["record_id"], r["member"]): r["value_text"] for r in crm.flatten_relations(pages).collect()}
    assert got == {("a1", "Contacts__r"): "2 records", ("a2", "Contacts__r"): "0 records", ("a3", "Owner"): None,
                   ("a4", "Owner"): '{"Name":"Zoë Ångström","Alias":"zo"}'}


def test_field_coverage_separates_absent_and_null(spark):
    recs = [_rec("s1", Supplier_ID__c="EXT9__1"), _rec("s2", Supplier_ID__c=None), _rec("s3"), _rec("s4", deleted=True)]
    body = json.dumps({"totalSize": 4, "done": True, "records": recs})
    pages = _page(spark, [(1, "supplier", 1, dt.datetime(2026, 1, 1), body)])
    got = {r["field"]: (r["records"], r["absent"], r["null_value"]) for r in crm.field_coverage(pages).collect()}
    assert got == {"Id": (3, 0, 0), "Supplier_ID__c": (3, 1, 1)}


def test_duplicate_ids_keep_latest_version(spark):
    old = [_rec("s1", modified="2024-01-01T00:00:00Z", Supplier_ID__c="A"), _rec("s2", modified=None, Supplier_ID__c="B")]
    new = [_rec("s1", modified="2024-06-01T00:00:00.000+0000", Supplier_ID__c="A2"), _rec("s2", modified="TBD", Supplier_ID__c="B2")]
    pages = _page(spark, [
        (1, "supplier", 1, dt.datetime(2026, 1, 1), json.dumps({"totalSize": 4, "done": False, "records": old})),
        (2, "supplier", 2, dt.datetime(2026, 1, 2), json.dumps({"totalSize": 4, "done": True, "records": new})),
        (3, "supplier", 2, dt.datetime(2026, 1, 3), json.dumps({"totalSize": 4, "done": True, "records": new})),
    ])
    inp = next(i for i in staging.crm_inputs(pages) if i.extract == "supplier")
    kept = sorted((r["Id"], r["Supplier_ID__c"]) for r in staging.accepted_rows(inp, _params()).collect())
    # s2's versions have no parseable date: the later fetch of the page landed twice wins.
    assert kept == [("s1", "A2"), ("s2", "B2")]
    rejected = [r["reason"] for r in staging.rejected_rows(inp).collect()]
    assert sorted(rejected) == ["duplicate_key"] * 4
    integrity = crm_reports.crm_page_integrity(pages).collect()[0]
    assert (integrity["pages"], integrity["repeated_pages"], integrity["records"], integrity["complete"]) == (2, 1, 4, True)


def test_too_long_and_duplicates_split_exactly(spark):
    recs = [_rec(f"a{i:02d}", Name="n", Agency_ID__c=f"EXT9__{i}", RPM_Agency_Name__c="r") for i in range(98)]
    recs.append(_rec("a99", Name="x" * 256, Agency_ID__c="EXT9__99"))
    recs.append(_rec("a00", modified="2023-01-01T00:00:00Z", Name="older copy"))
    pages = _page(spark, [(1, "agency", 1, dt.datetime(2026, 1, 1), json.dumps({"totalSize": 100, "done": True, "records": recs}))])
    inp = next(i for i in staging.crm_inputs(pages) if i.extract == "agency")
    accepted = staging.accepted_rows(inp, _params()).count()
    rejected = {(r["record_id"], r["reason"], r["column_name"]) for r in staging.rejected_rows(inp).collect()}
    assert accepted == 98
    assert rejected == {("a99", "too_long", "Name"), ("a00", "duplicate_key", None)}


def test_record_counts_use_latest_state(spark):
    recs1 = [_rec("c1", deleted=False, modified="2024-01-01T00:00:00Z"), _rec("c2", deleted=False)]
    recs2 = [_rec("c1", deleted=True, modified="2024-02-01T00:00:00Z")]
    pages = _page(spark, [
        (1, "company", 1, dt.datetime(2026, 1, 1), json.dumps({"totalSize": 3, "done": False, "records": recs1})),
        (2, "company", 2, dt.datetime(2026, 1, 1), json.dumps({"totalSize": 3, "done": True, "records": recs2})),
    ])
    row = crm_reports.crm_record_counts(pages).collect()[0]
    assert (row["occurrences"], row["distinct_ids"], row["live_ids"], row["deleted_ids"]) == (3, 2, 1, 1)


def _params():
    from ledgerline.params import RunParams
    return RunParams(dt.date(2026, 12, 14), 4, "20261214093000", dt.datetime(2026, 12, 14, 9, 30), "EXT9__")


def test_flattened_members_keep_their_order_at_every_depth(spark):
    # A made-up page with one record.
    body = '{"records":[{"Id":"x","P":{"attributes":{"type":"a{}"},"z":"é\\"q","o":{"b":1,"a":2},"n":null,"arr":[{"y":1,"x":2}]}}]}'
    page = spark.createDataFrame([(1, "o", 1, None, body)], "page_id long, object_name string, page_number int, "
                                 "fetched_at timestamp_ntz, body string")
    assert crm.flatten_relations(page).first().value_text == '{"z":"é\\"q","o":{"b":1,"a":2},"n":null,"arr":[{"y":1,"x":2}]}'


def test_dangling_references(spark):
    staged = {
        "agency": spark.createDataFrame([("g1",), ("g2",)], "Id string"),
        "company": spark.createDataFrame([("c1",)], "Id string"),
        "supplier": spark.createDataFrame([], "Id string"),
        "agency_company_identifier": spark.createDataFrame(
            [("l1", "c1", "g1"), ("l2", "C1", "g1 "), ("l3", "g2", None)], "Id string, Company__c string, Agency__c string"),
        "commission_account": spark.createDataFrame(
            [("a1", "s1", "g2", None)], "Id string, Supplier__c string, Primary_Agency__c string, Primary_Company__c string"),
        "strategist": spark.createDataFrame([("t1", "g3"), ("t2", "g3")], "Id string, Agency_Id__c string"),
    }
    fetched = dt.datetime(2024, 1, 1)
    pages = _page(spark, [(n, obj, 1, fetched, json.dumps({"records": recs})) for n, (obj, recs) in enumerate([
        ("agency", [_rec("g3", deleted=True), _rec("g3", deleted=True), _rec("g1")]), ("company", [_rec("s1", deleted=True)])])])
    assert sorted(map(tuple, crm_reports.crm_dangling_references(staged, pages).collect())) == [
        ("agency_company_identifier", "l2", "Agency__c", "agency", "g1 ", False),
        ("agency_company_identifier", "l2", "Company__c", "company", "C1", False),
        ("agency_company_identifier", "l3", "Company__c", "company", "g2", False),
        ("commission_account", "a1", "Supplier__c", "supplier", "s1", False),
        ("strategist", "t1", "Agency_Id__c", "agency", "g3", True),
        ("strategist", "t2", "Agency_Id__c", "agency", "g3", True)]
