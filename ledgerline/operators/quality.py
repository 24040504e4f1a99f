"""Data-quality reports over the warehouse facts: what the extracts' joins lose or repeat.

Reference checks are left joins to the surrogate keys of each dimension, which are unique, so a fact row
is never repeated by a check. No aggregate stands between shuffle and join: Spark then splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.extracts import active_runs
from ledgerline.params import RunParams
from ledgerline.sources.warehouse import Tables


def _keys(df: DataFrame, column: str, alias: str, flag: str) -> DataFrame:
    return df.select(F.col(column).alias(alias), F.lit(True).alias(flag))


def _run_flags(tables: Tables, params: RunParams) -> DataFrame:
    run = tables["wh_run"]
    active = active_runs(run, params).select("run_key", F.lit(True).alias("_active"))
    # One row per accounting month.
    return F.broadcast(run.select("run_key").distinct().join(active, "run_key", "left").select(
        "run_key", F.coalesce(F.col("_active"), F.lit(False)).alias("_active")))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for name, missing in reversed(checks):
        expr = F.when(missing, F.lit(name)).otherwise(expr)
    return expr


def _counted(df: DataFrame, fact: str, checks: list[tuple[str, Column]]) -> DataFrame:
    # Rows of a known but inactive run are outside every extract, so they are not losses.
    kept = df.where(F.col("_active").isNull() | F.col("_active"))
    reasons = kept.select(_first_reason(checks).alias("reason")).where(F.col("reason").isNotNull())
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lost_rows")).select(
        F.lit(fact).alias("fact_table"), "reason", "lost_rows")


def orphan_fact_report(tables: Tables, params: RunParams) -> DataFrame:
    """Fact rows lost by the extracts' inner joins, per fact table and first unmatched reference."""
    runs = _run_flags(tables, params)
    accounts = _keys(tables["wh_account"], "account_key", "account_key", "_account")
    products = _keys(tables["wh_product"], "product_key", "product_key", "_product")
    agency_ids = _keys(tables["wh_agency"], "agency_id", "rep_agency_id", "_agency").distinct()  # ids may repeat
    reps = tables["wh_rep"].select("rep_key", "rep_agency_id", F.lit(True).alias("_rep")).join(
        agency_ids, "rep_agency_id", "left").drop("rep_agency_id")

    items = (tables["wh_commission_item"].select("run_key", "account_key", "rep_key", "product_key")
             .join(runs, "run_key", "left").join(accounts, "account_key", "left")
             .join(reps, "rep_key", "left").join(products, "product_key", "left"))
    item_loss = _counted(items, "commission_item", [
        ("run", F.col("_active").isNull()), ("account", F.col("_account").isNull()),
        ("rep", F.col("_rep").isNull()), ("agency", ~F.coalesce(F.col("_agency"), F.lit(False))),
        ("product", F.col("_product").isNull()),
    ])

    rep_keys = _keys(tables["wh_rep"], "rep_key", "rep_key", "_known_rep")
    item_ids = tables["wh_commission_item"].select(
        F.col("commission_item_id").alias("referral_payment_commission_item_id"), "rep_key").join(
        rep_keys, "rep_key", "left").groupBy("referral_payment_commission_item_id").agg(
        F.lit(True).alias("_item"), F.bool_or(F.coalesce(F.col("_known_rep"), F.lit(False))).alias("_item_rep"))
    payees = _keys(tables["wh_agency"], "agency_key", "pay_to_agency_key", "_payee")
    payments = (tables["wh_referral_payment"].select(
        "run_key", "referral_payment_commission_item_id", "pay_to_agency_key", "account_key", "product_key")
        .join(runs, "run_key", "left").join(item_ids, "referral_payment_commission_item_id", "left")
        .join(payees, "pay_to_agency_key", "left").join(accounts, "account_key", "left")
        .join(products, "product_key", "left"))
    payment_loss = _counted(payments, "referral_payment", [
        ("run", F.col("_active").isNull()), ("commission_item", F.col("_item").isNull()),
        ("payee_agency", F.col("_payee").isNull()), ("rep", ~F.coalesce(F.col("_item_rep"), F.lit(False))),
        ("account", F.col("_account").isNull()), ("product", F.col("_product").isNull()),
    ])

    agencies = _keys(tables["wh_agency"], "agency_key", "agency_key", "_adj_agency")
    suppliers = _keys(tables["wh_supplier"], "supplier_key", "supplier_key", "_supplier")
    types = F.broadcast(_keys(tables["wh_adjustment_type"], "commission_adjustment_type_key",
                              "commission_adjustment_type_key", "_type"))
    adjustments = (tables["wh_commission_adjustment"].select(
        "run_key", "agency_key", "supplier_key", "commission_adjustment_type_key")
        .join(runs, "run_key", "left").join(agencies, "agency_key", "left")
        .join(suppliers, "supplier_key", "left").join(types, "commission_adjustment_type_key", "left"))
    adjustment_loss = _counted(adjustments, "commission_adjustment", [
        ("run", F.col("_active").isNull()), ("agency", F.col("_adj_agency").isNull()),
        ("supplier", F.col("_supplier").isNull()), ("adjustment_type", F.col("_type").isNull()),
    ])
    return item_loss.unionByName(payment_loss).unionByName(adjustment_loss)


def agency_fanout_items(tables: Tables, params: RunParams) -> DataFrame:
    """Items of active runs repeated by the extract because their rep's agency id is on several rows."""
    repeated = tables["wh_agency"].groupBy("agency_id").agg(F.count(F.lit(1)).alias("agency_rows")).where(
        F.col("agency_rows") >= 2)
    reps = tables["wh_rep"].select("rep_key", F.col("rep_agency_id").alias("agency_id")).join(repeated, "agency_id")
    runs = F.broadcast(active_runs(tables["wh_run"], params).select("run_key"))
    items = tables["wh_commission_item"].select("run_key", "rep_key", "commission_item_id").join(runs, "run_key").join(
        reps, "rep_key")
    grouped = items.groupBy("commission_item_id", "agency_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.first("agency_rows").alias("agency_rows"))
    return grouped.select("commission_item_id", "agency_id", "agency_rows", "item_rows",
                          (F.col("item_rows") * F.col("agency_rows")).alias("extract_rows"))


def late_item_changes(tables: Tables, params: RunParams) -> DataFrame:
    """Items added after their run had closed, with how late and whether the run is still active."""
    run = tables["wh_run"]
    active = active_runs(run, params).select("run_key", F.lit(True).alias("_active"))
    runs = F.broadcast(run.where(F.col("run_is_closed") & F.col("run_date_closed").isNotNull())
                       .select("run_key", "run_ym", "run_date_closed").join(active, "run_key", "left"))
    joined = tables["wh_commission_item"].select("commission_item_id", "run_key", "commission_item_date_added").join(
        runs, "run_key").where(F.col("commission_item_date_added") > F.col("run_date_closed"))
    micros = F.timestamp_diff("MICROSECOND", F.col("run_date_closed"), F.col("commission_item_date_added"))
    return joined.select(
        "commission_item_id", "run_key", "run_ym", "run_date_closed", "commission_item_date_added",
        F.floor(micros / F.lit(86_400_000_000)).cast("bigint").alias("days_late"),
        F.coalesce(F.col("_active"), F.lit(False)).alias("in_active_run"),
    )


def duplicate_item_ids(item: DataFrame) -> DataFrame:
    """Item ids on more than one row, with their row and distinct-version counts.

    Repeated ids are found in that column alone, and only their rows, notes included, are compared. Versions are
    counted in two partial aggregations (per distinct row, then per id), which treat NULL as equal to NULL and
    NaN as equal to NaN.
    """
    repeated = item.groupBy(F.col("commission_item_id").alias("_id")).count().where("count > 1")
    item = item.join(repeated, F.col("commission_item_id").eqNullSafe(F.col("_id")), "left_semi")
    versions = item.groupBy(*item.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = versions.groupBy("commission_item_id").agg(
        F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("version_count"),
        F.min("commission_item_date_added").alias("first_date_added"),
        F.max("commission_item_date_added").alias("last_date_added"),
    ).where(F.col("row_count") >= 2)
    return per_id.select("commission_item_id", "row_count", "version_count",
                         (F.col("row_count") - F.col("version_count")).alias("exact_repeats"),
                         "first_date_added", "last_date_added")


# DuckDB statements of the quality reports for as_of 2026-12-14, 4 grace days; used by the tests.
_ACTIVE_SQL = ("(run_is_closed = false OR (run_is_closed = true AND "
               "run_date_closed >= TIMESTAMP '2026-12-10 00:00:00'))")

LATE_ITEM_CHANGES_SQL = f"""
SELECT ci.commission_item_id, ci.run_key, r.run_ym, r.run_date_closed, ci.commission_item_date_added,
  (date_diff('microsecond', r.run_date_closed, ci.commission_item_date_added) // 86400000000)::BIGINT AS days_late,
  COALESCE({_ACTIVE_SQL}, false) AS in_active_run
FROM wh_commission_item ci JOIN wh_run r ON ci.run_key = r.run_key
WHERE r.run_is_closed AND r.run_date_closed IS NOT NULL AND ci.commission_item_date_added > r.run_date_closed
"""

DUPLICATE_ITEM_IDS_SQL = """
SELECT commission_item_id, SUM(n)::BIGINT AS row_count, COUNT(*)::BIGINT AS version_count,
  (SUM(n) - COUNT(*))::BIGINT AS exact_repeats, MIN(commission_item_date_added) AS first_date_added,
  MAX(commission_item_date_added) AS last_date_added
FROM (SELECT *, COUNT(*) AS n FROM wh_commission_item GROUP BY ALL) GROUP BY commission_item_id HAVING SUM(n) >= 2
"""

AGENCY_FANOUT_ITEMS_SQL = f"""
WITH ag AS (SELECT agency_id, COUNT(*) AS agency_rows FROM wh_agency GROUP BY agency_id HAVING COUNT(*) >= 2)
SELECT ci.commission_item_id, ag.agency_id, ANY_VALUE(ag.agency_rows)::BIGINT AS agency_rows,
  COUNT(*)::BIGINT AS item_rows, (COUNT(*) * ANY_VALUE(ag.agency_rows))::BIGINT AS extract_rows
FROM wh_commission_item ci JOIN wh_run r ON ci.run_key = r.run_key JOIN wh_rep rp ON ci.rep_key = rp.rep_key
JOIN ag ON rp.rep_agency_id = ag.agency_id WHERE {_ACTIVE_SQL}
GROUP BY ci.commission_item_id, ag.agency_id
"""

ORPHAN_FACT_REPORT_SQL = f"""
WITH runs AS (SELECT run_key, COALESCE({_ACTIVE_SQL}, false) AS active FROM wh_run),
items AS (
  SELECT CASE WHEN r.run_key IS NULL THEN 'run'
    WHEN NOT EXISTS (SELECT 1 FROM wh_account a WHERE a.account_key = ci.account_key) THEN 'account'
    WHEN NOT EXISTS (SELECT 1 FROM wh_rep rp WHERE rp.rep_key = ci.rep_key) THEN 'rep'
    WHEN NOT EXISTS (SELECT 1 FROM wh_rep rp JOIN wh_agency ag ON rp.rep_agency_id = ag.agency_id
                     WHERE rp.rep_key = ci.rep_key) THEN 'agency'
    WHEN NOT EXISTS (SELECT 1 FROM wh_product p WHERE p.product_key = ci.product_key) THEN 'product' END AS reason
  FROM wh_commission_item ci LEFT JOIN runs r ON ci.run_key = r.run_key WHERE r.run_key IS NULL OR r.active),
pays AS (
  SELECT CASE WHEN r.run_key IS NULL THEN 'run'
    WHEN NOT EXISTS (SELECT 1 FROM wh_commission_item ci WHERE ci.commission_item_id = p.referral_payment_commission_item_id)
      THEN 'commission_item'
    WHEN NOT EXISTS (SELECT 1 FROM wh_agency ag WHERE ag.agency_key = p.pay_to_agency_key) THEN 'payee_agency'
    WHEN NOT EXISTS (SELECT 1 FROM wh_commission_item ci JOIN wh_rep rp ON ci.rep_key = rp.rep_key
                     WHERE ci.commission_item_id = p.referral_payment_commission_item_id) THEN 'rep'
    WHEN NOT EXISTS (SELECT 1 FROM wh_account a WHERE a.account_key = p.account_key) THEN 'account'
    WHEN NOT EXISTS (SELECT 1 FROM wh_product pr WHERE pr.product_key = p.product_key) THEN 'product' END AS reason
  FROM wh_referral_payment p LEFT JOIN runs r ON p.run_key = r.run_key WHERE r.run_key IS NULL OR r.active),
adjs AS (
  SELECT CASE WHEN r.run_key IS NULL THEN 'run'
    WHEN NOT EXISTS (SELECT 1 FROM wh_agency ag WHERE ag.agency_key = a.agency_key) THEN 'agency'
    WHEN NOT EXISTS (SELECT 1 FROM wh_supplier s WHERE s.supplier_key = a.supplier_key) THEN 'supplier'
    WHEN NOT EXISTS (SELECT 1 FROM wh_adjustment_type t
                     WHERE t.commission_adjustment_type_key = a.commission_adjustment_type_key) THEN 'adjustment_type'
    END AS reason
  FROM wh_commission_adjustment a LEFT JOIN runs r ON a.run_key = r.run_key WHERE r.run_key IS NULL OR r.active)
SELECT 'commission_item' AS fact_table, reason, COUNT(*)::BIGINT AS lost_rows FROM items WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'referral_payment', reason, COUNT(*)::BIGINT FROM pays WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'commission_adjustment', reason, COUNT(*)::BIGINT FROM adjs WHERE reason IS NOT NULL GROUP BY reason
"""
