"""CRM match reports against brute-force Python over the same staged rows."""

from collections import Counter

import pytest

from ledgerline import jobs
from ledgerline.operators import reports
from ledgerline.params import params_from_conf
from ledgerline.sources.warehouse import Tables

ITEM_DDL = ("account_id string, account_customer_id string, primary_rep_agency_id string, "
            "account_supplier_id string, primary_rep_id string, product_id string")


def _inputs(spark, source_dir):
    t, p = Tables(spark, source_dir), params_from_conf(spark)
    return jobs._staged_items(t, p), jobs._accepted_crm(t, p), p.prefix


def _brute_rates(items, crm, prefix):
    def keys(name, *cols):
        return {tuple(r[c] for c in cols) for r in crm[name] if all(r[c] is not None for c in cols)}

    acc = keys("commission_account", "Account_ID__c")
    link1 = keys("agency_company_identifier", "Company_ID__c")
    link2 = keys("agency_company_identifier", "Company_ID__c", "Agency_ID__c")
    ag, sup, strat = keys("agency", "Agency_ID__c"), keys("supplier", "Supplier_ID__c"), keys("strategist", "Sales_Rep_ID__c")

    def p(v):
        return None if v is None else prefix + v

    rules = {
        ("as_written", "account"): lambda r: (r["account_id"],) in acc,
        ("as_written", "company"): lambda r: (r["account_customer_id"],) in link1,
        ("as_written", "agency"): lambda r: (r["primary_rep_agency_id"],) in ag,
        ("as_written", "supplier"): lambda r: (r["account_supplier_id"],) in sup,
        ("as_written", "rep"): lambda r: (r["primary_rep_agency_id"],) in strat,
        ("resolved", "account"): lambda r: (r["account_id"],) in acc,
        ("resolved", "company"): lambda r: (r["account_customer_id"], r["primary_rep_agency_id"]) in link2,
        ("resolved", "agency"): lambda r: (p(r["primary_rep_agency_id"]),) in ag,
        ("resolved", "supplier"): lambda r: (p(r["account_supplier_id"]),) in sup,
        ("resolved", "rep"): lambda r: (p(r["primary_rep_id"]),) in strat,
    }
    return {k: (len(items), sum(1 for r in items if f(r))) for k, f in rules.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_match_rates_equal_brute_force(spark, request, which):
    staged, crm, prefix = _inputs(spark, request.getfixturevalue(which))
    got = {(r["mode"], r["target"]): (r["items"], r["matched"])
           for r in reports.crm_match_rates(staged, crm, prefix).collect()}
    items = staged.select(*reports.ITEM_MATCH_KEYS).collect()
    rows = {k: v.collect() for k, v in crm.items()}
    assert got == _brute_rates(items, rows, prefix)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preview_row_counts(spark, request, which):
    staged, crm, prefix = _inputs(spark, request.getfixturevalue(which))
    items = staged.select("account_id", "account_customer_id", "primary_rep_agency_id", "account_supplier_id").collect()
    count = {name: Counter(r[0] for r in df.select(col).collect() if r[0] is not None) for name, df, col in [
        ("acc", crm["commission_account"], "Account_ID__c"), ("link", crm["agency_company_identifier"], "Company_ID__c"),
        ("ag", crm["agency"], "Agency_ID__c"), ("sup", crm["supplier"], "Supplier_ID__c"),
        ("strat", crm["strategist"], "Sales_Rep_ID__c"), ("comp", crm["company"], "Company_ID__c")]}

    def fan(r):
        n = 1
        for name, value in [("acc", r[0]), ("link", r[1]), ("ag", r[2]), ("sup", r[3]), ("strat", r[2]), ("comp", r[1])]:
            n *= max(1, count[name].get(value, 0))
        return n

    assert reports.preview_items_as_written(staged, crm, prefix).count() == sum(fan(r) for r in items)
    assert reports.preview_items_resolved(staged, crm, prefix).count() == len(items)


def test_key_collation_ignores_case_and_trailing_spaces(spark):
    # Made-up ids for the test.
    items = spark.createDataFrame([("ACC1 ", "C1", "AG1", "S1", "R1", "PR1"), ("acc2", None, None, None, None, None)], ITEM_DDL)
    crm = {
        "commission_account": spark.createDataFrame([("a", "acc1"), ("b", "ACC2  ")], "Id string, Account_ID__c string"),
        "agency_company_identifier": spark.createDataFrame([("l", "c1", "ag1")],
                                                           "Id string, Company_ID__c string, Agency_ID__c string"),
        "agency": spark.createDataFrame([("g", "P_ag1")], "Id string, Agency_ID__c string"),
        "supplier": spark.createDataFrame([], "Id string, Supplier_ID__c string"),
        "strategist": spark.createDataFrame([], "Id string, Sales_Rep_ID__c string"),
        "company": spark.createDataFrame([], "Id string, Company_ID__c string"),
    }
    exact = {(r["mode"], r["target"]): r["matched"] for r in reports.crm_match_rates(items, crm, "P_").collect()}
    loose = {(r["mode"], r["target"]): r["matched"]
             for r in reports.crm_match_rates(items, crm, "P_", key_collation="UTF8_LCASE_RTRIM").collect()}
    assert exact[("resolved", "account")] == 0 and loose[("resolved", "account")] == 2
    assert exact[("resolved", "company")] == 0 and loose[("resolved", "company")] == 1
    assert exact[("resolved", "agency")] == 0 and loose[("resolved", "agency")] == 1
    resolved = reports.preview_items_resolved(items, crm, "P_", key_collation="UTF8_LCASE_RTRIM")
    got = {r["RPM_Account_ID"]: (r["SF_Account_ID"], r["SF_Company_ID"]) for r in resolved.collect()}
    assert got == {"ACC1 ": ("a", "l"), "acc2": ("b", None)}
    written = reports.preview_items_as_written(items, crm, "P_", key_collation="UTF8_LCASE_RTRIM")
    assert {r["RPM_Account_ID"]: r["SF_Account_ID"] for r in written.collect()} == {"ACC1 ": "acc1", "acc2": "ACC2  "}


def _direct_preview(staged, crm, prefix, resolved):
    """The preview as six left joins of the item rows, one per CRM table (the plain statement)."""
    from pyspark.sql import functions as F

    base = staged.withColumnRenamed("account_id", "RPM_Account_ID").select(
        "*", *[F.concat_ws("", F.lit(prefix), F.col(src).cast("string")).alias(name) for name, src in reports.EXTERNAL_IDS],
        F.lit("Item").alias("Item_Type"))
    if not resolved:
        out = (base.join(crm["commission_account"].select(F.col("Account_ID__c").alias("SF_Account_ID")),
                         F.col("RPM_Account_ID") == F.col("SF_Account_ID"), "left")
               .join(crm["agency_company_identifier"].select(F.col("Company_ID__c").alias("SF_Company_ID")),
                     F.col("account_customer_id") == F.col("SF_Company_ID"), "left")
               .join(crm["agency"].select(F.col("Agency_ID__c").alias("SF_Agency_ID")),
                     F.col("primary_rep_agency_id") == F.col("SF_Agency_ID"), "left")
               .join(crm["supplier"].select(F.col("Supplier_ID__c").alias("SF_Supplier_ID")),
                     F.col("account_supplier_id") == F.col("SF_Supplier_ID"), "left")
               .join(crm["strategist"].select(F.col("Sales_Rep_ID__c").alias("SF_Rep_ID")),
                     F.col("primary_rep_agency_id") == F.col("SF_Rep_ID"), "left")
               .join(crm["company"].select(F.col("Company_ID__c").alias("_c")), F.col("account_customer_id") == F.col("_c"),
                     "left"))
    else:
        def first(name, *keys):
            return crm[name].where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.min("Id").alias("Id"))

        out = (base.join(first("commission_account", "Account_ID__c").select(F.col("Account_ID__c").alias("_a"),
                                                                             F.col("Id").alias("SF_Account_ID")),
                         F.col("RPM_Account_ID") == F.col("_a"), "left")
               .join(first("agency_company_identifier", "Company_ID__c", "Agency_ID__c").select(
                   F.col("Company_ID__c").alias("_lc"), F.col("Agency_ID__c").alias("_la"), F.col("Id").alias("SF_Company_ID")),
                   (F.col("account_customer_id") == F.col("_lc")) & (F.col("primary_rep_agency_id") == F.col("_la")), "left")
               .join(first("agency", "Agency_ID__c").select(F.col("Agency_ID__c").alias("_g"), F.col("Id").alias("SF_Agency_ID")),
                     F.col("RPM_Primary_Agency_ID") == F.col("_g"), "left")
               .join(first("supplier", "Supplier_ID__c").select(F.col("Supplier_ID__c").alias("_s"),
                                                                F.col("Id").alias("SF_Supplier_ID")),
                     F.col("RPM_Supplier_ID") == F.col("_s"), "left")
               .join(first("strategist", "Sales_Rep_ID__c").select(F.col("Sales_Rep_ID__c").alias("_r"),
                                                                   F.col("Id").alias("SF_Rep_ID")),
                     F.col("RPM_Primary_Rep_ID") == F.col("_r"), "left"))
    return out.select(*base.columns, "SF_Company_ID", "SF_Agency_ID", "SF_Supplier_ID", "SF_Rep_ID", "SF_Account_ID")


@pytest.mark.parametrize("resolved", [False, True])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preview_equals_direct_joins(spark, request, which, resolved):
    staged, crm, prefix = _inputs(spark, request.getfixturevalue(which))
    fn = reports.preview_items_resolved if resolved else reports.preview_items_as_written
    got = fn(staged, crm, prefix)
    want = _direct_preview(staged, crm, prefix, resolved)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
