"""Grouped commission reports against brute-force Python over the same staged rows."""

from collections import defaultdict

import pytest

from ledgerline import jobs
from ledgerline.operators import reports, staging
from ledgerline.params import params_from_conf
from ledgerline.sources.warehouse import Tables


def _ctx(spark, source_dir):
    return Tables(spark, source_dir), params_from_conf(spark)


def _sum(values):
    """Exact sum of the non-NULL values; NULL when there are none."""
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def _groups(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def staged(spark, request):
    t, p = _ctx(spark, request.getfixturevalue(request.param))
    items = jobs._staged_items(t, p)
    payments = staging.accepted_rows(jobs._staged_input(t, p, "referral_payments"), p)
    adjustments = staging.accepted_rows(jobs._staged_input(t, p, "adjustment_items"), p)
    crm = jobs._accepted_crm(t, p)
    return {"items": items, "payments": payments, "adjustments": adjustments, "crm": crm,
            "item_rows": items.collect()}


def test_rep_commission_preview(staged):
    got = {(r["run_ym"], r["primary_rep_id"]): tuple(r)[2:] for r in reports.rep_commission_preview(staged["items"]).collect()}
    want = {}
    for key, rows in _groups(staged["item_rows"], "run_ym", "primary_rep_id").items():
        names = [r["primary_rep_name"] for r in rows if r["primary_rep_name"] is not None]
        want[key] = (max(names) if names else None, len(rows),
                     *[_sum(r[c] for r in rows) for c in ["commission_item_net_billed", "commission_item_gross_commission",
                                                          "commission_item_sales_commission",
                                                          "commission_item_referral_deduction"]])
    assert got == want


def test_supplier_commission_totals(staged):
    got = {(r["run_ym"], r["account_supplier_id"]): tuple(r)[2:]
           for r in reports.supplier_commission_totals(staged["items"]).collect()}
    want = {key: (len(rows), len({r["account_id"] for r in rows if r["account_id"] is not None}),
                  _sum(r["commission_item_net_billed"] for r in rows), _sum(r["commission_item_sales_commission"] for r in rows))
            for key, rows in _groups(staged["item_rows"], "run_ym", "account_supplier_id").items()}
    assert got == want


def test_agency_referral_payouts(staged):
    rows = staged["payments"].collect()
    got = {(r["run_ym"], r["referral_agency_id"]): tuple(r)[2:]
           for r in reports.agency_referral_payouts(staged["payments"]).collect()}
    want = {key: (len(g), len({r["referral_payment_commission_item_id"] for r in g
                               if r["referral_payment_commission_item_id"] is not None}),
                  _sum(r["referral_payment_amount"] for r in g))
            for key, g in _groups(rows, "run_ym", "referral_agency_id").items()}
    assert got == want


def test_adjustment_totals_by_type(staged):
    rows = staged["adjustments"].collect()
    got = {(r["run_ym"], r["commission_adjustment_type_name"]): tuple(r)[2:]
           for r in reports.adjustment_totals_by_type(staged["adjustments"]).collect()}
    want = {key: (len(g), *[_sum(r[c] for r in g) for c in ["commission_adjustment_net_billed",
                                                           "commission_adjustment_gross_commission",
                                                           "commission_adjustment_sales_commission"]])
            for key, g in _groups(rows, "run_ym", "commission_adjustment_type_name").items()}
    assert got == want


def test_top_agencies_by_commission(staged):
    got = [(r["run_ym"], r["rank"], r["primary_rep_agency_id"], r["sales_commission"])
           for r in reports.top_agencies_by_commission(staged["items"]).collect()]
    per_run = defaultdict(list)
    for (run, agency), g in _groups(staged["item_rows"], "run_ym", "primary_rep_agency_id").items():
        per_run[run].append((agency, sum(r["commission_item_sales_commission"] or 0 for r in g)))
    want = []
    for run, agencies in per_run.items():
        # NULL agency ids sort first in ascending order, as in the report's window.
        agencies.sort(key=lambda a: (-a[1], a[0] is not None, a[0] or ""))
        want += [(run, i + 1, a, total) for i, (a, total) in enumerate(agencies[:10])]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_unmatched_accounts_crm(staged):
    crm_ids = [r[0] for r in staged["crm"]["commission_account"].select("Account_ID__c").collect() if r[0] is not None]
    exact, near = set(crm_ids), {c.strip(" ").lower() for c in crm_ids}
    want = {}
    for (acc,), rows in _groups(staged["item_rows"], "account_id").items():
        if acc is not None and acc not in exact:
            want[acc] = (len(rows), acc.strip(" ").lower() in near)
    got = {r["account_id"]: (r["item_rows"], r["near_match"])
           for r in reports.unmatched_accounts_crm(staged["items"], staged["crm"]["commission_account"]).collect()}
    assert got == want


def test_crm_link_fanout(staged):
    links = staged["crm"]["agency_company_identifier"].select("Company_ID__c", "Agency_ID__c").collect()
    per_company = defaultdict(list)
    for company, agency in links:
        if company is not None:
            per_company[company].append(agency)
    items = defaultdict(int)
    for r in staged["item_rows"]:
        items[r["account_customer_id"]] += 1
    want = {}
    for company, agencies in per_company.items():
        if len(agencies) >= 2:
            n = items.get(company, 0)
            want[company] = (len(agencies), len({a for a in agencies if a is not None}), n, n * (len(agencies) - 1))
    got = {r["company_id"]: tuple(r)[1:]
           for r in reports.crm_link_fanout(staged["items"], staged["crm"]["agency_company_identifier"]).collect()}
    assert got == want
