"""Reports over the staged tables and over the item history.

Grouped totals use map-side partial aggregation, so a hot run, rep or supplier adds rows to a
task's hash map rather than to one reducer's input. Money sums add decimals exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import duck as _duck
from ledgerline.functions.cleaning import clean_money_col, match_id, prefixed
from ledgerline.schemas import LINEAGE_COLUMNS, MONEY, TOTAL

FORMATTED_RENAMES = [
    ("run_ym", "run_ym"), ("run_is_closed", "run_is_closed"), ("run_date_opened", "run_date_opened"),
    ("run_date_closed", "run_date_closed"), ("primary_rep_name", "Primary_Rep_Name"),
    ("primary_rep_agency_name", "Primary_Rep_Agency_Name"), ("primary_rep_agency_group", "Primary_Rep_Agency_Group"),
    ("referral_agency_name", "Referral_Agency_Name"), ("referral_agency_group", "Referral_Agency_Group"),
    ("account_id", "RPM_Account_ID"), ("account_number", "RPM_Account_Number"),
    ("account_supplier_name", "RPM_Supplier_Name"), ("account_customer_name", "RPM_Customer_Name"),
    ("product_name", "RPM_Product_Name"), ("commission_item_id", "Item_ID"),
    ("commission_item_created_from_item_name", "Original_Item_Name"),
    ("commission_item_net_billed", "Net_Billed"), ("commission_item_gross_commission", "Gross_Commission"),
    ("commission_item_sales_commission", "Sales_Commission"), ("commission_item_referral_override", "Referral_Override"),
    ("commission_item_referral_deduction", "Referral_Deduction"), ("commission_item_gross_profit", "Gross_Profit"),
    ("commission_item_is_adjusted_rate", "Is_Adjusted_Rate"), ("commission_item_split_rate", "Split_Rate"),
    ("commission_item_sales_commission_rate", "Sales_Commission_Rate"),
    ("commission_item_raw_sales_commission", "Raw_Sales_Commission"), ("commission_item_date_added", "Item_Date_Added"),
    ("commission_item_note_for_agents", "Note_for_Agents"), ("commission_item_note_for_staff", "Note_for_Staff"),
    ("commission_item_variable_2471_bill_month", "Bill_Month"),
    ("commission_item_variable_4641_master_supplier", "Master_Supplier"),
    ("etl_batch_id", "ETL_Batch_ID"), ("extracted_at", "Extracted_At"),
]
EXTERNAL_IDS = [
    ("RPM_Customer_ID", "account_customer_id"), ("RPM_Supplier_ID", "account_supplier_id"),
    ("RPM_Primary_Rep_ID", "primary_rep_id"), ("RPM_Primary_Agency_ID", "primary_rep_agency_id"),
    ("RPM_Product_ID", "product_id"),
]


def _external_ids(prefix: str) -> list:
    return [prefixed(prefix, F.col(src)).alias(name) for name, src in EXTERNAL_IDS]


def formatted_items(staged: DataFrame, prefix: str) -> DataFrame:
    """The 39-column item report: 33 staged columns renamed, five prefixed ids and the item type."""
    return staged.select(
        *[F.col(src).alias(dst) for src, dst in FORMATTED_RENAMES], *_external_ids(prefix),
        F.lit("Item").alias("Item_Type"),
    )


def _key(col: F.Column, collation: str | None) -> F.Column:
    """A match key compared as it is, or under a collation such as ``UTF8_LCASE_RTRIM`` (case and
    trailing spaces ignored, as a database's default collation would compare them)."""
    return col if collation is None else F.collate(col, collation)


def _preview_base(staged: DataFrame, prefix: str) -> DataFrame:
    return staged.select(*[F.col(c).alias("RPM_Account_ID") if c == "account_id" else F.col(c) for c in staged.columns],
                         *_external_ids(prefix), F.lit("Item").alias("Item_Type"))


def _attach(staged: DataFrame, matches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Join the wide item rows once to the matches of their key combination.

    ``matches`` holds the key columns (renamed ``_m_<key>``) and the ``SF_*`` columns, with one row
    per match of each combination (several where the CRM side repeats a key). The keys compare
    null-safe, so an item with a NULL key still finds its combination.
    """
    base = _preview_base(staged, prefix)
    item_col = {k: ("RPM_Account_ID" if k == "account_id" else k) for k in keys}
    cond = None
    for k in keys:
        term = F.col(item_col[k]).eqNullSafe(F.col(f"_m_{k}"))
        cond = term if cond is None else cond & term
    out = base.join(matches, cond, "inner")
    return out.select(*base.columns, "SF_Company_ID", "SF_Agency_ID", "SF_Supplier_ID", "SF_Rep_ID", "SF_Account_ID")


AS_WRITTEN_KEYS = ["account_id", "account_customer_id", "primary_rep_agency_id", "account_supplier_id"]


def preview_items_as_written(staged: DataFrame, crm: dict[str, DataFrame], prefix: str,
                             key_collation: str | None = None) -> DataFrame:
    """Staged items matched to the six staged CRM tables exactly as the preview query is written.

    Bare item ids are compared with the CRM columns as they are, the strategist is matched on the
    rep's agency id, each ``SF_*`` column echoes the matched CRM key, and a key repeated on the CRM
    side repeats the item (a company with two agency links gives two rows). ``key_collation``
    compares the keys under that collation instead of byte for byte.

    The six matches are made for the distinct key combinations of the items (deduplicated
    map-side), and the wide item rows are joined once to the result, instead of once per CRM table.
    """
    combos = staged.select(*AS_WRITTEN_KEYS).distinct()
    ac = crm["commission_account"].select(F.col("Account_ID__c").alias("SF_Account_ID"))
    aci = crm["agency_company_identifier"].select(F.col("Company_ID__c").alias("SF_Company_ID"))
    ag = crm["agency"].select(F.col("Agency_ID__c").alias("SF_Agency_ID"))
    sup = crm["supplier"].select(F.col("Supplier_ID__c").alias("SF_Supplier_ID"))
    strat = crm["strategist"].select(F.col("Sales_Rep_ID__c").alias("SF_Rep_ID"))
    comp = crm["company"].select(F.col("Company_ID__c").alias("_company_id"))

    def eq(item: str, side: str) -> F.Column:
        return _key(F.col(item), key_collation) == _key(F.col(side), key_collation)

    matches = (
        combos.join(ac, eq("account_id", "SF_Account_ID"), "left")
        .join(aci, eq("account_customer_id", "SF_Company_ID"), "left")
        .join(ag, eq("primary_rep_agency_id", "SF_Agency_ID"), "left")
        .join(sup, eq("account_supplier_id", "SF_Supplier_ID"), "left")
        .join(strat, eq("primary_rep_agency_id", "SF_Rep_ID"), "left")
        .join(comp, eq("account_customer_id", "_company_id"), "left")
    ).select(*[F.col(k).alias(f"_m_{k}") for k in AS_WRITTEN_KEYS],
             "SF_Company_ID", "SF_Agency_ID", "SF_Supplier_ID", "SF_Rep_ID", "SF_Account_ID")
    return _attach(staged, matches, AS_WRITTEN_KEYS, prefix)


def _one_per_key(crm: DataFrame, keys: list[str], collation: str | None = None) -> DataFrame:
    """One CRM record per match key (the smallest Id), so a match never repeats an item."""
    return crm.where(F.col(keys[0]).isNotNull()).groupBy(*[_key(F.col(k), collation).alias(k) for k in keys]).agg(
        F.min("Id").alias("Id"))


#: Tasks that share the rows of one key in ``spread_join``.
SPREAD = 16


def spread_join(rows: DataFrame, side: DataFrame, condition: F.Column) -> DataFrame:
    """A left join for keys that very many rows share, with a side that has one row per key.

    Each key is dealt to ``SPREAD`` tasks, and the side repeated for each. Spark splits hot keys by itself only
    if neither side was grouped by the key before.
    """
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))
    copies = side.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = rows.withColumn("_share", share).join(copies, condition & (F.col("_share") == F.col("_copy")), "left")
    return joined.drop("_share", "_copy")


RESOLVED_KEYS = ["account_id", "account_customer_id", "primary_rep_agency_id", "account_supplier_id", "primary_rep_id"]


def preview_items_resolved(staged: DataFrame, crm: dict[str, DataFrame], prefix: str,
                           key_collation: str | None = None) -> DataFrame:
    """Staged items matched to the CRM with the keys the CRM actually stores.

    Prefixed external ids are compared with prefixed item ids, strategists match the rep's own id,
    agency-company links match on both company and agency, each ``SF_*`` column returns the CRM
    ``Id`` of the match, and at most one CRM record matches per key, so there is one row per item.
    ``key_collation`` compares the keys under that collation instead of byte for byte. As in the
    written form, matches are made per distinct key combination and the items joined once.
    """
    c = key_collation
    combos = staged.select(*RESOLVED_KEYS).distinct().select(
        *RESOLVED_KEYS,
        match_id(prefix, F.col("primary_rep_agency_id")).alias("_p_agency"),
        match_id(prefix, F.col("account_supplier_id")).alias("_p_supplier"),
        match_id(prefix, F.col("primary_rep_id")).alias("_p_rep"),
    )
    ac = _one_per_key(crm["commission_account"], ["Account_ID__c"], c).select(
        F.col("Account_ID__c").alias("_ac_key"), F.col("Id").alias("SF_Account_ID"))
    aci = _one_per_key(crm["agency_company_identifier"], ["Company_ID__c", "Agency_ID__c"], c).select(
        F.col("Company_ID__c").alias("_aci_company"), F.col("Agency_ID__c").alias("_aci_agency"),
        F.col("Id").alias("SF_Company_ID"))
    ag = _one_per_key(crm["agency"], ["Agency_ID__c"], c).select(
        F.col("Agency_ID__c").alias("_ag_key"), F.col("Id").alias("SF_Agency_ID"))
    sup = _one_per_key(crm["supplier"], ["Supplier_ID__c"], c).select(
        F.col("Supplier_ID__c").alias("_sup_key"), F.col("Id").alias("SF_Supplier_ID"))
    strat = _one_per_key(crm["strategist"], ["Sales_Rep_ID__c"], c).select(
        F.col("Sales_Rep_ID__c").alias("_strat_key"), F.col("Id").alias("SF_Rep_ID"))

    def eq(item: str, side: str) -> F.Column:
        return _key(F.col(item), c) == F.col(side)

    matches = combos.join(ac, eq("account_id", "_ac_key"), "left").join(
        aci, eq("account_customer_id", "_aci_company") & eq("primary_rep_agency_id", "_aci_agency"), "left")
    # One agency, supplier or rep may stand behind a large part of all combinations.
    for side, item, key in ((ag, "_p_agency", "_ag_key"), (sup, "_p_supplier", "_sup_key"), (strat, "_p_rep", "_strat_key")):
        matches = spread_join(matches, side, eq(item, key))
    matches = matches.select(*[F.col(k).alias(f"_m_{k}") for k in RESOLVED_KEYS],
             "SF_Company_ID", "SF_Agency_ID", "SF_Supplier_ID", "SF_Rep_ID", "SF_Account_ID")
    return _attach(staged, matches, RESOLVED_KEYS, prefix)


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


ITEM_MATCH_KEYS = RESOLVED_KEYS


def crm_match_rates(staged: DataFrame, crm: dict[str, DataFrame], prefix: str,
                    key_collation: str | None = None) -> DataFrame:
    """Share of staged items that find a CRM record per target, as written and resolved.

    Items are first counted per distinct combination of their match keys (combined map-side).
    Each combination becomes one row per match rule, summed per key before the join, so that a key that
    very many items share is one row in it. All rules are matched in one left join against the union of
    the rules' distinct CRM keys, tagged with the rule, so a match never repeats a row. Rules that compare
    the same keys (the account in both modes) share one rule. ``key_collation`` compares the keys
    under that collation.
    """
    c = key_collation
    combos = staged.groupBy(*ITEM_MATCH_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    acc, link = crm["commission_account"], crm["agency_company_identifier"]
    null = F.lit(None).cast("string")

    def p(col: str) -> F.Column:
        return match_id(prefix, F.col(col))

    # rule -> (item key columns, CRM table, CRM key columns); a second key is NULL when unused.
    rules = {
        "account": ([F.col("account_id"), null], acc, ["Account_ID__c"]),
        "company_written": ([F.col("account_customer_id"), null], link, ["Company_ID__c"]),
        "agency_written": ([F.col("primary_rep_agency_id"), null], crm["agency"], ["Agency_ID__c"]),
        "supplier_written": ([F.col("account_supplier_id"), null], crm["supplier"], ["Supplier_ID__c"]),
        "rep_written": ([F.col("primary_rep_agency_id"), null], crm["strategist"], ["Sales_Rep_ID__c"]),
        "company_resolved": ([F.col("account_customer_id"), F.col("primary_rep_agency_id")], link,
                             ["Company_ID__c", "Agency_ID__c"]),
        "agency_resolved": ([p("primary_rep_agency_id"), null], crm["agency"], ["Agency_ID__c"]),
        "supplier_resolved": ([p("account_supplier_id"), null], crm["supplier"], ["Supplier_ID__c"]),
        "rep_resolved": ([p("primary_rep_id"), null], crm["strategist"], ["Sales_Rep_ID__c"]),
    }
    report = [
        ("as_written", "account", "account"), ("as_written", "company", "company_written"),
        ("as_written", "agency", "agency_written"), ("as_written", "supplier", "supplier_written"),
        ("as_written", "rep", "rep_written"), ("resolved", "account", "account"),
        ("resolved", "company", "company_resolved"), ("resolved", "agency", "agency_resolved"),
        ("resolved", "supplier", "supplier_resolved"), ("resolved", "rep", "rep_resolved"),
    ]
    per_rule = F.array(*[F.struct(F.lit(rule).alias("rule"), _key(k1, c).alias("k1"), _key(k2, c).alias("k2"))
                         for rule, ([k1, k2], _, _) in rules.items()])
    items = combos.select("_n", F.inline(per_rule)).groupBy("rule", "k1", "k2").agg(F.sum("_n").alias("_n"))
    keys = None
    for rule, (_, side, side_keys) in rules.items():
        cols = [_key(F.col(k), c) for k in side_keys] + ([_key(null, c)] if len(side_keys) == 1 else [])
        one = side.select(F.lit(rule).alias("_rule"), cols[0].alias("_k1"), cols[1].alias("_k2")).where(
            F.col("_k1").isNotNull() & (F.col("_k2").isNotNull() if len(side_keys) == 2 else F.lit(True)))
        keys = one if keys is None else keys.unionByName(one)
    keys = keys.distinct().withColumn("_hit", F.lit(True))
    cond = (F.col("rule") == F.col("_rule")) & (F.col("k1") == F.col("_k1")) & F.col("k2").eqNullSafe(F.col("_k2"))
    matched = items.join(keys, cond, "left")

    def total(col: F.Column) -> F.Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")

    first = next(iter(rules))
    counts = matched.agg(total(F.when(F.col("rule") == F.lit(first), F.col("_n"))).alias("items"),
                         *[total(F.when((F.col("rule") == F.lit(r)) & F.col("_hit"), F.col("_n"))).alias(r)
                           for r in rules])
    rows = F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(t).alias("target"), F.col(r).alias("matched"))
                     for m, t, r in report])
    out = counts.select("items", F.explode(rows).alias("r"))
    return out.select(
        "r.mode", "r.target", "items", F.col("r.matched").alias("matched"),
        F.when(F.col("items") > 0, F.col("r.matched") * F.lit(100.0) / F.col("items")).otherwise(F.lit(0.0))
        .alias("match_rate"),
    )


def unmatched_accounts_crm(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Item accounts with no exact CRM account, flagging near matches (case and blanks ignored)."""
    per_account = staged.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("item_rows"))
    exact = accounts.select(F.col("Account_ID__c").alias("account_id")).where(F.col("account_id").isNotNull()).distinct()
    near = _flag(accounts.select(F.lower(F.trim(F.col("Account_ID__c"))).alias("_norm")).where(F.col("_norm").isNotNull()),
                 "near_match")
    missing = per_account.join(exact, "account_id", "left_anti")
    return missing.withColumn("_norm", F.lower(F.trim(F.col("account_id")))).join(near, "_norm", "left").select(
        "account_id", "item_rows", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))


def _total(col: str) -> F.Column:
    return F.sum(col).cast(TOTAL)


def rep_commission_preview(staged: DataFrame) -> DataFrame:
    """Per active run and primary rep: items and totals of billed, gross, sales and deductions."""
    return staged.groupBy("run_ym", "primary_rep_id").agg(
        F.max("primary_rep_name").alias("primary_rep_name"), F.count(F.lit(1)).alias("item_rows"),
        _total("commission_item_net_billed").alias("net_billed"),
        _total("commission_item_gross_commission").alias("gross_commission"),
        _total("commission_item_sales_commission").alias("sales_commission"),
        _total("commission_item_referral_deduction").alias("referral_deduction"),
    )


def agency_referral_payouts(staged_payments: DataFrame) -> DataFrame:
    """Per active run and payee agency: payments, distinct items paid on and total paid."""
    return staged_payments.groupBy("run_ym", "referral_agency_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("referral_payment_commission_item_id").alias("items"),
        _total("referral_payment_amount").alias("amount"),
    )


def adjustment_totals_by_type(staged_adjustments: DataFrame) -> DataFrame:
    """Per active run and adjustment type name (compared exactly): rows and summed amounts."""
    return staged_adjustments.groupBy("run_ym", "commission_adjustment_type_name").agg(
        F.count(F.lit(1)).alias("adjustments"),
        _total("commission_adjustment_net_billed").alias("net_billed"),
        _total("commission_adjustment_gross_commission").alias("gross_commission"),
        _total("commission_adjustment_sales_commission").alias("sales_commission"),
    )


def supplier_commission_totals(staged: DataFrame) -> DataFrame:
    """Per active run and account supplier: items, distinct accounts, billed and sales commission."""
    return staged.groupBy("run_ym", "account_supplier_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_distinct("account_id").alias("accounts"),
        _total("commission_item_net_billed").alias("net_billed"),
        _total("commission_item_sales_commission").alias("sales_commission"),
    )


def top_agencies_by_commission(staged: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rep agencies by sales commission in each run (ties by agency id ascending)."""
    per_agency = staged.groupBy("run_ym", "primary_rep_agency_id").agg(
        F.max("primary_rep_agency_name").alias("agency_name"),
        F.sum(F.coalesce(F.col("commission_item_sales_commission"), F.lit(0).cast("decimal(18,2)")))
        .cast(TOTAL).alias("sales_commission"),
    )
    order = Window.partitionBy("run_ym").orderBy(F.col("sales_commission").desc(), F.col("primary_rep_agency_id").asc())
    ranked = per_agency.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(top)).select(
        "run_ym", "rank", "primary_rep_agency_id", "agency_name", "sales_commission")


def unified_preview(staged: dict[str, DataFrame]) -> DataFrame:
    """Staged items, referral payments and adjustments in one layout, each row tagged with its type.

    The agency is the rep's for items, the payee for payments and the adjustment's own. A payment has no item
    amounts, as those repeat on every payment of the item.
    """
    names = ["record_id", "agency_id", "agency_name", "supplier_id", "supplier_name", "account_id", "account_customer_id",
             "product_id", "net_billed", "gross_commission", "sales_commission", "referral_payment"]
    account = ["account_supplier_id", "account_supplier_name", "account_id", "account_customer_id", "product_id"]
    layout = {
        "commission_items": ("Item", [
            "commission_item_id", "primary_rep_agency_id", "primary_rep_agency_name", *account,
            "commission_item_net_billed", "commission_item_gross_commission", "commission_item_sales_commission", None]),
        "referral_payments": ("Referral", [
            "referral_payment_referral_id", "referral_agency_id", "referral_agency_name", *account,
            None, None, None, "referral_payment_amount"]),
        "adjustment_items": ("Adjustment", [
            "commission_adjustment_id", "agency_id", "agency_name", "supplier_id", "supplier_name", None, None, None,
            "commission_adjustment_net_billed", "commission_adjustment_gross_commission",
            "commission_adjustment_sales_commission", None]),
    }
    types = ["string"] * 8 + [MONEY] * 4

    def rows(extract: str) -> DataFrame:
        item_type, columns = layout[extract]
        values = [(F.col(c) if c else F.lit(None).cast(t)).alias(n) for n, c, t in zip(names, columns, types, strict=True)]
        return staged[extract].select(F.lit(item_type).alias("Item_Type"), "run_ym", *values, *LINEAGE_COLUMNS)
    return rows("commission_items").unionByName(rows("referral_payments")).unionByName(rows("adjustment_items"))


def account_commission_gaps(item: DataFrame, run: DataFrame, account: DataFrame) -> DataFrame:
    """Months without any item after months with items, per account, and the month in which items resumed.

    Items are summed per account and month first, so that an account has at most one row per month after that.
    """
    # One value per accounting month: a short list at any data volume.
    months = sorted(row.run_ym for row in run.select("run_ym").distinct().collect() if row.run_ym is not None)
    listed = F.lit(months) if months else F.array().cast("array<string>")
    amount = clean_money_col(F.col("commission_item_sales_commission"), item.schema["commission_item_sales_commission"].dataType)
    paid = item.select("run_key", "account_key", amount.alias("_amount")).join(
        F.broadcast(run.select("run_key", F.array_position(listed, F.col("run_ym")).cast("int").alias("_month"))), "run_key")
    paid = paid.where(F.col("_month") > 0).groupBy("account_key", "_month").agg(_total("_amount").alias("last_sales_commission"))
    following = F.lead("_month").over(Window.partitionBy("account_key").orderBy("_month"))
    missing = F.coalesce(F.col("_next"), F.lit(len(months) + 1)) - F.col("_month") - 1
    gaps = paid.withColumn("_next", following).withColumn("missing_months", missing).where("missing_months > 0")

    def month(position: F.Column) -> F.Column:
        return F.get(listed, position - 1)
    return gaps.join(account.select("account_key", "account_id"), "account_key").select(
        "account_key", "account_id", month(F.col("_month") + 1).alias("first_missing_ym"), "missing_months",
        month(F.col("_month")).alias("last_paid_ym"), "last_sales_commission", month(F.col("_next")).alias("resumed_ym"))


def run_over_run_volume(item: DataFrame, run: DataFrame) -> DataFrame:
    """Per run over the whole history: items, cleaned sales commission, change from the previous run."""
    types = dict((f.name, f.dataType) for f in item.schema.fields)
    cleaned = clean_money_col(F.col("commission_item_sales_commission"), types["commission_item_sales_commission"])
    per_run = item.select("run_key", cleaned.alias("sales")).join(
        F.broadcast(run.select("run_key", "run_ym")), "run_key").groupBy("run_ym").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("sales").cast(TOTAL).alias("sales_commission"))
    # One row per accounting month: a single ordered window is small at any data volume.
    prev = F.lag("item_rows").over(Window.orderBy("run_ym"))
    return per_run.select(
        "run_ym", "item_rows", "sales_commission",
        F.when(prev > 0, (F.col("item_rows") - prev) * F.lit(100.0) / prev).alias("items_change_pct"),
    )


def distinct_accounts_per_run_approx(item: DataFrame, run: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: a HyperLogLog++ estimate of distinct accounts, and the exact row count."""
    joined = item.select("run_key", "account_key").join(F.broadcast(run.select("run_key", "run_ym")), "run_key")
    return joined.groupBy("run_ym").agg(
        F.approx_count_distinct("account_key", rsd).cast("double").alias("distinct_accounts"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def net_billed_quantiles_approx(item: DataFrame, account: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per account supplier: approximate median, 90th and 99th percentile of cleaned billed amounts.

    percentile_approx keeps a mergeable sketch per group, so a hot supplier is summarised map-side.
    """
    types = dict((f.name, f.dataType) for f in item.schema.fields)
    cleaned = clean_money_col(F.col("commission_item_net_billed"), types["commission_item_net_billed"]).cast("double")
    joined = item.select("account_key", cleaned.alias("v")).join(
        account.select("account_key", "account_supplier_id"), "account_key")
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("account_supplier_id").agg(F.count("v").alias("n"), q.alias("q")).select(
        "account_supplier_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def referral_rep_mismatch(payments: DataFrame) -> DataFrame:
    """Payments whose own rep differs from the rep of the item they pay on."""
    return payments.where(~F.col("rep_key").eqNullSafe(F.col("commission_rep_key"))).select(
        "referral_payment_referral_id", "referral_payment_commission_item_id", "rep_key", "commission_rep_key",
        "primary_rep_id")


def crm_link_fanout(staged: DataFrame, links: DataFrame) -> DataFrame:
    """Customers with several CRM agency links, and the preview rows the link join adds for them."""
    per_company = links.where(F.col("Company_ID__c").isNotNull()).groupBy(F.col("Company_ID__c").alias("company_id")).agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("Agency_ID__c").alias("agencies")).where(F.col("links") >= 2)
    items = staged.groupBy(F.col("account_customer_id").alias("company_id")).agg(F.count(F.lit(1)).alias("item_rows"))
    out = per_company.join(items, "company_id", "left").withColumn(
        "item_rows", F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint"))
    return out.select("company_id", "links", "agencies", "item_rows",
                      (F.col("item_rows") * (F.col("links") - 1)).alias("extra_preview_rows"))


# DuckDB statements of the reports that read the landed tables directly; used by the tests.


RUN_OVER_RUN_VOLUME_SQL = f"""
WITH per_run AS (
  SELECT r.run_ym, COUNT(*)::BIGINT AS item_rows,
    SUM({_duck.money('ci.commission_item_sales_commission')})::DECIMAL(38,2) AS sales_commission
  FROM wh_commission_item ci JOIN wh_run r ON ci.run_key = r.run_key GROUP BY r.run_ym)
SELECT run_ym, item_rows, sales_commission,
  CASE WHEN LAG(item_rows) OVER (ORDER BY run_ym) > 0
    THEN (item_rows - LAG(item_rows) OVER (ORDER BY run_ym)) * 100.0 / LAG(item_rows) OVER (ORDER BY run_ym) END
    AS items_change_pct
FROM per_run
"""

ACCOUNT_COMMISSION_GAPS_SQL = f"""
WITH months AS (SELECT run_ym, ROW_NUMBER() OVER (ORDER BY run_ym) AS m FROM (SELECT DISTINCT run_ym FROM wh_run)),
paid AS (
  SELECT a.account_key, a.account_id, m.m, SUM({_duck.money('ci.commission_item_sales_commission')})::DECIMAL(38,2) AS amount
  FROM wh_commission_item ci JOIN wh_run r ON ci.run_key = r.run_key JOIN months m ON r.run_ym = m.run_ym
  JOIN wh_account a ON ci.account_key = a.account_key GROUP BY ALL),
missed AS (  -- every account and month without items; months of one gap share m minus their rank
  SELECT f.account_key, m.m, m.m - ROW_NUMBER() OVER (PARTITION BY f.account_key ORDER BY m.m) AS gap
  FROM (SELECT account_key, MIN(m) AS lo FROM paid GROUP BY account_key) f JOIN months m ON m.m > f.lo
  WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.account_key = f.account_key AND p.m = m.m)),
gaps AS (SELECT account_key, MIN(m) AS lo, MAX(m) AS hi FROM missed GROUP BY account_key, gap)
SELECT g.account_key, p.account_id, first.run_ym AS first_missing_ym, (g.hi - g.lo + 1)::INT AS missing_months,
  last.run_ym AS last_paid_ym, p.amount AS last_sales_commission, back.run_ym AS resumed_ym
FROM gaps g JOIN paid p ON p.account_key = g.account_key AND p.m = g.lo - 1
JOIN months first ON first.m = g.lo JOIN months last ON last.m = g.lo - 1 LEFT JOIN months back ON back.m = g.hi + 1
"""

REFERRAL_REP_MISMATCH_SQL = """
SELECT pay.referral_payment_referral_id, pay.referral_payment_commission_item_id, pay.rep_key,
  ci.rep_key AS commission_rep_key, rp.rep_id AS primary_rep_id
FROM wh_referral_payment pay JOIN wh_run r ON pay.run_key = r.run_key
JOIN wh_commission_item ci ON pay.referral_payment_commission_item_id = ci.commission_item_id
JOIN wh_agency ag ON pay.pay_to_agency_key = ag.agency_key JOIN wh_rep rp ON ci.rep_key = rp.rep_key
JOIN wh_account a ON pay.account_key = a.account_key JOIN wh_product p ON pay.product_key = p.product_key
WHERE (r.run_is_closed = false OR (r.run_is_closed = true AND r.run_date_closed >= TIMESTAMP '2026-12-10 00:00:00'))
  AND pay.rep_key IS DISTINCT FROM ci.rep_key
"""
