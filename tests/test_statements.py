"""Statements, credited agencies and overnight changes against plain Python over the same staged rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.operators import staging, statements
from ledgerline.params import params_from_conf
from ledgerline.sources.warehouse import Tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def _least_first(*values):
    """A key that sorts None before everything else."""
    return tuple((value is not None, value) if value is not None else (False,) for value in values)


def test_agency_commission_statement(spark, source_dir):
    t, p = Tables(spark, source_dir), params_from_conf(spark)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    plans = [
        ("commission_items", "commission_item_id", "commission_item_date_added", "commission_item_sales_commission", "primary_rep_agency_id"),
        ("referral_payments", "referral_payment_referral_id", None, "referral_payment_amount", "referral_agency_id"),
        ("adjustment_items", "commission_adjustment_id", "commission_adjustment_last_modified", "commission_adjustment_sales_commission",
         "agency_id"),
    ]
    for at, (extract, record_id, date, amount, agency) in enumerate(plans):
        latest = {}
        for row in staging.accepted_rows(jobs._staged_input(t, p, extract), p).collect():
            version = _least_first(row[date] if date else None, row[amount], row["run_ym"], row[agency])
            if row[record_id] not in latest or version > latest[row[record_id]][0]:
                latest[row[record_id]] = version, row
        for _, row in latest.values():
            entry = want[row["run_ym"], row[agency]]
            entry[at] += 1
            entry[at + 3] += row[amount] or 0
    names = defaultdict(set)
    for row in t["wh_agency"].collect():
        names[row["agency_id"]].add(row["agency_name"])
    rows = jobs.agency_commission_statement(spark, source_dir).collect()
    assert len(rows) == len(want) > 0
    for row in rows:
        assert list(row[3:9]) == want[row["run_ym"], row["agency_id"]] and row["total"] == sum(row[6:9])
        assert row["agency_name"] in names[row["agency_id"]]


def test_account_agency_mismatch(spark, source_dir):
    t, p = Tables(spark, source_dir), params_from_conf(spark)
    crm = jobs._accepted_crm(t, p)
    ids = {row["Id"]: row["Agency_ID__c"] for row in crm["agency"].collect()}
    named = defaultdict(set)
    for row in crm["commission_account"].collect():
        agency = ids.get(row["Primary_Agency__c"])
        if agency is not None:
            named[row["Account_ID__c"]].add(agency[6:] if agency.upper().startswith("EXT9__") else agency)
    want = defaultdict(list)
    for row in jobs._staged_items(t, p).collect():
        agencies = named.get(row["account_id"], set())
        if agencies and row["primary_rep_agency_id"] not in agencies:
            want[row["run_ym"], row["account_id"], row["primary_rep_agency_id"]].append(row["commission_item_sales_commission"])
    got = {tuple(row[:3]): tuple(row[3:]) for row in jobs.account_agency_mismatch(spark, source_dir).collect()}
    assert got == {key: (sorted(named[key[1]]), len(amounts), sum(a for a in amounts if a is not None)
                         if any(a is not None for a in amounts) else None) for key, amounts in want.items()}


def test_preview_changes(spark, source_dir):
    t, p = Tables(spark, source_dir), params_from_conf(spark)
    nights = []
    for day in (13, 14):
        night = type(p)(dt.date(2026, 12, day), 4, "b", dt.datetime(2026, 12, day, 9, 30), p.prefix)
        rows = defaultdict(Counter)
        for row in jobs.items_as_staged(t, night).drop("etl_batch_id", "extracted_at").collect():
            rows[row["run_ym"], row["commission_item_id"]][row] += 1
        nights.append(rows)
    before, after = nights

    def amount(rows):
        amounts = [row["commission_item_sales_commission"] for row in rows.elements() if row["commission_item_sales_commission"] is not None]
        return sum(amounts) if amounts else None
    want = {key: ("changed" if before[key] and after[key] else "added" if after[key] else "removed", before[key].total(), after[key].total(),
                  amount(before[key]), amount(after[key])) for key in {*before, *after} if before[key] != after[key]}
    assert {tuple(row[:2]): tuple(row[2:]) for row in jobs.preview_changes(spark, source_dir).collect()} == want


def test_changes_of_single_values(spark):
    """Made-up nights: a value that moves to another column, a repeated row and a row that only its lineage tells apart."""
    schema = "run_ym string, commission_item_id string, a string, b string, commission_item_sales_commission decimal(18,2), etl_batch_id string"
    before = [("r", "moved", "x", None, 1, "1"), ("r", "repeated", "x", "y", 2, "1"), ("r", "same", None, None, None, "1"), ("r", "gone", "", "", 3, "1")]
    after = [("r", "moved", None, "x", 1, "2"), ("r", "repeated", "x", "y", 2, "2"), ("r", "repeated", "x", "y", 2, "2"),
             ("r", "same", None, None, None, "2"), ("q", "gone", "", "", None, "2")]
    nights = [spark.createDataFrame([(*row[:4], row[4] if row[4] is None else Decimal(row[4]), row[5]) for row in rows], schema)
              for rows in (before, after)]
    found = {tuple(row[:2]): tuple(row[2:]) for row in statements.preview_changes(*nights).collect()}
    assert found == {("r", "moved"): ("changed", 1, 1, 1, 1), ("r", "repeated"): ("changed", 1, 2, 2, 4),
                     ("r", "gone"): ("removed", 1, 0, 3, None), ("q", "gone"): ("added", 0, 1, None, None)}
