"""The three warehouse extracts: star joins of the facts of active runs with their dimensions.

Joins are single-column equi-joins with bag semantics: repeated rows stay repeated and a
dimension key present on two rows doubles its facts. The run dimension holds one row per
accounting month, so the active runs are broadcast; the other dimensions grow with the data and
are left to Spark's size-checked broadcast and AQE (including its skew-join split for hot keys).
Dimension-to-dimension joins (rep to agency) run before the fact join so the fact side meets
each dimension once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import ntz_literal
from ledgerline.params import RunParams
from ledgerline.schemas import (
    ADJUSTMENT_ITEMS_EXTRACT, COMMISSION_ITEMS_EXTRACT, ITEM_COLUMNS, REFERRAL_PAYMENTS_EXTRACT, RUN_COLUMNS,
)
from ledgerline.sources.warehouse import Tables


#: Item ids that are sent to every executor at most (some 100 MB).
BROADCAST_IDS = 1_000_000


def active_runs(run: DataFrame, params: RunParams) -> DataFrame:
    """Runs whose data is still refreshed: open runs, and runs closed at or after the cutoff.

    The cutoff is midnight ``grace_days`` before ``as_of``. Three-valued logic: a NULL flag drops
    the run, and so does a closed run with no close time; an open run is kept whatever its close time.
    """
    cutoff = ntz_literal(params.cutoff)
    keep = (F.col("run_is_closed") == F.lit(False)) | (
        (F.col("run_is_closed") == F.lit(True)) & (F.col("run_date_closed") >= cutoff)
    )
    return run.where(keep)


def run_keys(runs: DataFrame) -> list[int]:
    """The keys of some runs: a short list, as there is one run per month."""
    return sorted(row.run_key for row in runs.select("run_key").distinct().collect() if row.run_key is not None)


def _facts_of(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """The facts of some runs, with the columns of their run. There is one run per month, so their keys make
    a short list, and as literals they reach the scan: of a table partitioned by run, only those folders are read."""
    # One row per accounting month: a size bound that holds at any data volume.
    return facts.where(F.col("run_key").isin(run_keys(runs))).join(F.broadcast(runs.select("run_key", *RUN_COLUMNS)), "run_key")


def primary_reps(rep: DataFrame, agency: DataFrame) -> DataFrame:
    """Reps joined to their agency by business id; nothing from the agency is kept."""
    agency_ids = agency.select(F.col("agency_id").alias("rep_agency_id"))
    return rep.join(agency_ids, "rep_agency_id", "inner").select(
        "rep_key",
        F.col("rep_name").alias("primary_rep_name"), F.col("rep_id").alias("primary_rep_id"),
        F.col("rep_agency_id").alias("primary_rep_agency_id"),
        F.col("rep_agency_name").alias("primary_rep_agency_name"),
        F.col("rep_agency_group").alias("primary_rep_agency_group"),
    )


def commission_items_of(tables: Tables, runs: DataFrame) -> DataFrame:
    """Items of the given runs with their run, account, rep (through the rep's agency) and product.
    ``tables`` may hold the ``primary_reps`` already."""
    reps = tables["primary_reps"] if "primary_reps" in tables else primary_reps(tables["wh_rep"], tables["wh_agency"])
    joined = (
        _facts_of(runs, tables["wh_commission_item"])
        .join(tables["wh_account"], "account_key", "inner")
        .join(reps, "rep_key", "inner")
        .join(tables["wh_product"], "product_key", "inner")
    )
    nulls = [F.lit(None).cast("string").alias(c) for c in
             ["referral_agency_key", "referral_agency_id", "referral_agency_name", "referral_agency_group"]]
    cols = [c for c in COMMISSION_ITEMS_EXTRACT if not c.startswith("referral_agency_")]
    out = joined.select(*cols, *nulls)
    return out.select(*COMMISSION_ITEMS_EXTRACT)


def paid_items(tables: Tables, payments: DataFrame) -> DataFrame:
    """The items, of any run, that some payments pay on.

    Payments are few beside items. Up to ``BROADCAST_IDS`` distinct ids are sent to every task that scans the items, so
    the long notes of all others never leave the scan. Beyond that, Spark matches them in a shuffle.
    """
    ids = payments.select(F.col("referral_payment_commission_item_id").alias("commission_item_id")).distinct()
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return tables["wh_commission_item"].join(F.broadcast(ids) if few else ids, "commission_item_id", "left_semi")


def referral_payments_of(tables: Tables, runs: DataFrame) -> DataFrame:
    """Payments of the given runs with their item (by business id, whatever its run), payee agency,
    the item's rep, and the payment's account and product. ``tables`` may hold the ``paid_items`` already."""
    payments = _facts_of(runs, tables["wh_referral_payment"])
    item = (tables["paid_items"] if "paid_items" in tables else paid_items(tables, payments)).select(
        F.col("commission_item_id").alias("referral_payment_commission_item_id"),
        F.col("rep_key").alias("commission_rep_key"), *ITEM_COLUMNS,
    )
    rep = tables["wh_rep"].select(
        F.col("rep_key").alias("commission_rep_key"),
        F.col("rep_name").alias("primary_rep_name"), F.col("rep_id").alias("primary_rep_id"),
        F.col("rep_agency_id").alias("primary_rep_agency_id"),
        F.col("rep_agency_name").alias("primary_rep_agency_name"),
        F.col("rep_agency_group").alias("primary_rep_agency_group"),
    )
    payee = tables["wh_agency"].select(
        F.col("agency_key").alias("pay_to_agency_key"),
        F.col("agency_key").alias("referral_agency_key"), F.col("agency_id").alias("referral_agency_id"),
        F.col("agency_name").alias("referral_agency_name"), F.col("agency_group").alias("referral_agency_group"),
    )
    joined = (
        payments.join(item, "referral_payment_commission_item_id", "inner")
        .join(payee, "pay_to_agency_key", "inner")
        .join(rep, "commission_rep_key", "inner")
        .join(tables["wh_account"], "account_key", "inner")
        .join(tables["wh_product"], "product_key", "inner")
    )
    return joined.select(*REFERRAL_PAYMENTS_EXTRACT)


def adjustment_items_of(tables: Tables, runs: DataFrame) -> DataFrame:
    """Adjustments of the given runs with their run, agency, supplier and adjustment type."""
    joined = (
        _facts_of(runs, tables["wh_commission_adjustment"])
        .join(tables["wh_agency"], "agency_key", "inner")
        .join(tables["wh_supplier"], "supplier_key", "inner")
        # Adjustment types are a short fixed list.
        .join(F.broadcast(tables["wh_adjustment_type"]), "commission_adjustment_type_key", "inner")
    )
    return joined.select(*ADJUSTMENT_ITEMS_EXTRACT)


def commission_items_extract(tables: Tables, params: RunParams) -> DataFrame:
    return commission_items_of(tables, active_runs(tables["wh_run"], params))


def referral_payments_extract(tables: Tables, params: RunParams) -> DataFrame:
    return referral_payments_of(tables, active_runs(tables["wh_run"], params))


def adjustment_items_extract(tables: Tables, params: RunParams) -> DataFrame:
    return adjustment_items_of(tables, active_runs(tables["wh_run"], params))


EXTRACT_BUILDERS = {
    "commission_items": commission_items_of,
    "referral_payments": referral_payments_of,
    "adjustment_items": adjustment_items_of,
}


def warehouse_extracts(tables: Tables, params: RunParams) -> dict[str, DataFrame]:
    """The three warehouse extracts of the active runs, by name."""
    runs = active_runs(tables["wh_run"], params)
    return {name: build(tables, runs) for name, build in EXTRACT_BUILDERS.items()}


def query_args(tables: Tables, params: RunParams) -> dict:
    """What configured queries may refer to: ``:cutoff`` and ``:active_runs``, the list of the active runs' keys.

    As a literal the list reaches the scan of the facts: of a table partitioned by run, only those folders are read.
    """
    keys = run_keys(active_runs(tables["wh_run"], params))
    # An empty list has no type, so that without active runs it holds a key that no run has.
    return {"cutoff": params.cutoff.isoformat(sep=" "), "active_runs": F.array(*map(F.lit, keys or [-(1 << 63)]))}


def named_extracts(spark, queries: dict[str, str], tables: Tables, args: dict | None = None) -> dict[str, DataFrame]:
    """Run configured extract queries by name over the registered source tables.

    ``queries`` maps an extract name to its SQL text; None or blank text marks a query file that
    could not be read, and that extract is skipped. A query that fails to analyse raises, which
    aborts the run before anything is written.
    """
    tables.register_views()
    results: dict[str, DataFrame] = {}
    for name, text in queries.items():
        if text is None or not text.strip():
            continue
        results[name] = spark.sql(text, args=args or {})
    return results


# DuckDB statements of the extracts for as_of 2026-12-14 and 4 grace days (cutoff 2026-12-10),
# over the landed tables registered as views under their names; used by the tests.
_ACTIVE_RUN_SQL = ("(r.run_is_closed = false OR (r.run_is_closed = true AND "
                   "r.run_date_closed >= TIMESTAMP '2026-12-10 00:00:00'))")

ACTIVE_RUNS_SQL = f"SELECT r.* FROM wh_run r WHERE {_ACTIVE_RUN_SQL}"

_RUN_SQL = ", ".join(f"r.{c}" for c in RUN_COLUMNS)
_ITEM_SQL = ", ".join(f"ci.{c}" for c in ITEM_COLUMNS)

COMMISSION_ITEMS_EXTRACT_SQL = f"""
SELECT {_RUN_SQL}, rp.rep_name AS primary_rep_name, rp.rep_id AS primary_rep_id,
  rp.rep_agency_id AS primary_rep_agency_id, rp.rep_agency_name AS primary_rep_agency_name,
  rp.rep_agency_group AS primary_rep_agency_group, NULL::VARCHAR AS referral_agency_key,
  NULL::VARCHAR AS referral_agency_id, NULL::VARCHAR AS referral_agency_name, NULL::VARCHAR AS referral_agency_group,
  a.account_id, a.account_number, a.account_customer_id, a.account_supplier_id, a.account_supplier_name,
  a.account_customer_name, p.product_id, p.product_name, p.product_supplier_name, p.product_supplier_id,
  ci.rep_key, ci.account_key, ci.run_key, ci.account_group_key, ci.product_key, {_ITEM_SQL}
FROM wh_commission_item ci JOIN wh_run r ON ci.run_key = r.run_key
JOIN wh_account a ON ci.account_key = a.account_key JOIN wh_rep rp ON ci.rep_key = rp.rep_key
JOIN wh_agency ag ON rp.rep_agency_id = ag.agency_id JOIN wh_product p ON ci.product_key = p.product_key
WHERE {_ACTIVE_RUN_SQL}
"""

REFERRAL_PAYMENTS_EXTRACT_SQL = f"""
SELECT {_RUN_SQL}, rp.rep_name AS primary_rep_name, rp.rep_id AS primary_rep_id,
  rp.rep_agency_id AS primary_rep_agency_id, rp.rep_agency_name AS primary_rep_agency_name,
  rp.rep_agency_group AS primary_rep_agency_group, ag.agency_key AS referral_agency_key,
  ag.agency_id AS referral_agency_id, ag.agency_name AS referral_agency_name, ag.agency_group AS referral_agency_group,
  a.account_id, a.account_number, a.account_customer_id, a.account_supplier_id, a.account_customer_name,
  a.account_supplier_name, p.product_id, p.product_name, p.product_supplier_name, p.product_supplier_id,
  ci.rep_key AS commission_rep_key, {_ITEM_SQL}, pay.referral_payment_referral_id,
  pay.referral_payment_commission_item_id, pay.run_key, pay.account_key, pay.product_key, pay.rep_key,
  pay.pay_to_agency_key, pay.referral_payment_amount
FROM wh_referral_payment pay JOIN wh_run r ON pay.run_key = r.run_key
JOIN wh_commission_item ci ON pay.referral_payment_commission_item_id = ci.commission_item_id
JOIN wh_agency ag ON pay.pay_to_agency_key = ag.agency_key JOIN wh_rep rp ON ci.rep_key = rp.rep_key
JOIN wh_account a ON pay.account_key = a.account_key JOIN wh_product p ON pay.product_key = p.product_key
WHERE {_ACTIVE_RUN_SQL}
"""

ADJUSTMENT_ITEMS_EXTRACT_SQL = f"""
SELECT {_RUN_SQL}, ag.agency_id, ag.agency_name, ag.agency_group, s.supplier_id, s.supplier_name,
  adj.commission_adjustment_id, adj.run_key, adj.supplier_key, adj.agency_key, adj.commission_adjustment_net_billed,
  adj.commission_adjustment_gross_commission, adj.commission_adjustment_sales_commission,
  adj.commission_adjustment_note_for_staff, adj.commission_adjustment_note, adj.commission_adjustment_last_modified,
  adj.commission_adjustment_type_key, t.commission_adjustment_type_name
FROM wh_commission_adjustment adj JOIN wh_run r ON adj.run_key = r.run_key
JOIN wh_agency ag ON adj.agency_key = ag.agency_key JOIN wh_supplier s ON adj.supplier_key = s.supplier_key
JOIN wh_adjustment_type t ON adj.commission_adjustment_type_key = t.commission_adjustment_type_key
WHERE {_ACTIVE_RUN_SQL}
"""
