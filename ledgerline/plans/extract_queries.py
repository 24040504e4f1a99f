"""The configured warehouse extract queries as Spark SQL over the registered source views.

A query may use the named parameters ``:active_runs`` (the keys of the active runs, a short list that reaches the
scans) and ``:cutoff`` (midnight grace days before the run date, as text, so that the session time zone can't
move it). They state the same star joins as ``ledgerline.operators.extracts`` and are what ``named_extracts``
runs. Further extracts are added by configuration: the setting ``extracts`` lists names, and
``extract.<name>`` is the path of a file with that extract's SQL. The nightly job stages them too.
``READY_QUERIES`` come with the library: listing their name is enough.

CRM queries are added alike: the setting ``crm_queries`` lists names, and ``crm_query.<name>`` holds the object and
its fields, such as ``commission_account: Id, Name``. ``READY_CRM_QUERIES`` come with the library.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from ledgerline.session import setting

log = logging.getLogger(__name__)

_RUN = """r.run_id, r.run_ym, r.run_month_name, r.run_year, r.run_is_closed, r.run_first_day_of_month,
    r.run_last_day_of_month, r.run_date_opened, r.run_date_closed"""
_ITEM = """ci.commission_item_id, ci.commission_item_created_from_item_name, ci.commission_item_net_billed,
    ci.commission_item_gross_commission, ci.commission_item_sales_commission, ci.commission_item_referral_override,
    ci.commission_item_referral_deduction, ci.commission_item_gross_profit, ci.commission_item_is_adjusted_rate,
    ci.commission_item_split_rate, ci.commission_item_sales_commission_rate, ci.commission_item_raw_sales_commission,
    ci.commission_item_date_added, ci.commission_item_note_for_agents, ci.commission_item_note_for_staff,
    ci.commission_item_variable_2471_bill_month, ci.commission_item_variable_4641_master_supplier"""

COMMISSION_ITEMS_SQL = f"""
SELECT {_RUN},
    rp.rep_name AS primary_rep_name, rp.rep_id AS primary_rep_id, rp.rep_agency_id AS primary_rep_agency_id,
    rp.rep_agency_name AS primary_rep_agency_name, rp.rep_agency_group AS primary_rep_agency_group,
    CAST(NULL AS STRING) AS referral_agency_key, CAST(NULL AS STRING) AS referral_agency_id,
    CAST(NULL AS STRING) AS referral_agency_name, CAST(NULL AS STRING) AS referral_agency_group,
    a.account_id, a.account_number, a.account_customer_id, a.account_supplier_id, a.account_supplier_name,
    a.account_customer_name, p.product_id, p.product_name, p.product_supplier_name, p.product_supplier_id,
    ci.rep_key, ci.account_key, ci.run_key, ci.account_group_key, ci.product_key, {_ITEM}
FROM wh_commission_item ci
JOIN wh_run r ON ci.run_key = r.run_key
JOIN wh_account a ON ci.account_key = a.account_key
JOIN wh_rep rp ON ci.rep_key = rp.rep_key
JOIN wh_agency ag ON rp.rep_agency_id = ag.agency_id
JOIN wh_product p ON ci.product_key = p.product_key
WHERE array_contains(:active_runs, ci.run_key)
"""

REFERRAL_PAYMENTS_SQL = f"""
SELECT {_RUN},
    rp.rep_name AS primary_rep_name, rp.rep_id AS primary_rep_id, rp.rep_agency_id AS primary_rep_agency_id,
    rp.rep_agency_name AS primary_rep_agency_name, rp.rep_agency_group AS primary_rep_agency_group,
    ag.agency_key AS referral_agency_key, ag.agency_id AS referral_agency_id, ag.agency_name AS referral_agency_name,
    ag.agency_group AS referral_agency_group,
    a.account_id, a.account_number, a.account_customer_id, a.account_supplier_id, a.account_customer_name,
    a.account_supplier_name, p.product_id, p.product_name, p.product_supplier_name, p.product_supplier_id,
    ci.rep_key AS commission_rep_key, {_ITEM},
    pay.referral_payment_referral_id, pay.referral_payment_commission_item_id, pay.run_key, pay.account_key,
    pay.product_key, pay.rep_key, pay.pay_to_agency_key, pay.referral_payment_amount
FROM wh_referral_payment pay
JOIN wh_run r ON pay.run_key = r.run_key
JOIN wh_commission_item ci ON pay.referral_payment_commission_item_id = ci.commission_item_id
JOIN wh_agency ag ON pay.pay_to_agency_key = ag.agency_key
JOIN wh_rep rp ON ci.rep_key = rp.rep_key
JOIN wh_account a ON pay.account_key = a.account_key
JOIN wh_product p ON pay.product_key = p.product_key
WHERE array_contains(:active_runs, pay.run_key)
"""

ADJUSTMENT_ITEMS_SQL = f"""
SELECT {_RUN},
    ag.agency_id, ag.agency_name, ag.agency_group, s.supplier_id, s.supplier_name,
    adj.commission_adjustment_id, adj.run_key, adj.supplier_key, adj.agency_key,
    adj.commission_adjustment_net_billed, adj.commission_adjustment_gross_commission,
    adj.commission_adjustment_sales_commission, adj.commission_adjustment_note_for_staff,
    adj.commission_adjustment_note, adj.commission_adjustment_last_modified,
    adj.commission_adjustment_type_key, t.commission_adjustment_type_name
FROM wh_commission_adjustment adj
JOIN wh_run r ON adj.run_key = r.run_key
JOIN wh_agency ag ON adj.agency_key = ag.agency_key
JOIN wh_supplier s ON adj.supplier_key = s.supplier_key
JOIN wh_adjustment_type t ON adj.commission_adjustment_type_key = t.commission_adjustment_type_key
WHERE array_contains(:active_runs, adj.run_key)
"""

EXTRACT_QUERIES = {
    "commission_items": COMMISSION_ITEMS_SQL,
    "referral_payments": REFERRAL_PAYMENTS_SQL,
    "adjustment_items": ADJUSTMENT_ITEMS_SQL,
}


# Items of active runs that the item extract loses, as their account, product, rep or rep's agency is unknown. The
# known keys are distinct, so no item is repeated, and Spark splits the hot keys of such joins.
LOST_ITEMS_SQL = """
SELECT r.run_ym, ci.commission_item_id, ci.rep_key, ci.account_key, ci.product_key, ci.commission_item_net_billed,
    ci.commission_item_sales_commission, ci.commission_item_split_rate, ci.commission_item_date_added
FROM wh_commission_item ci
JOIN wh_run r ON ci.run_key = r.run_key
LEFT JOIN (SELECT DISTINCT account_key FROM wh_account) a ON ci.account_key = a.account_key
LEFT JOIN (SELECT DISTINCT product_key FROM wh_product) p ON ci.product_key = p.product_key
LEFT JOIN (SELECT DISTINCT rp.rep_key FROM wh_rep rp LEFT SEMI JOIN wh_agency ag ON rp.rep_agency_id = ag.agency_id) k
    ON ci.rep_key = k.rep_key
WHERE array_contains(:active_runs, ci.run_key) AND (a.account_key IS NULL OR p.product_key IS NULL OR k.rep_key IS NULL)
"""

READY_QUERIES = {"lost_items": LOST_ITEMS_SQL}


def added_queries(spark: SparkSession, more: tuple[str, ...] = ()) -> dict[str, str | None]:
    """The SQL of each extract that the configuration or the caller adds, by name; None where its file can't be read."""
    found: dict[str, str | None] = {}
    listed = [part.strip() for part in setting(spark, "extracts").split(",")]
    for name in filter(None, [*listed, *more]):
        path = setting(spark, f"extract.{name}")
        if not path and name in READY_QUERIES:
            found[name] = READY_QUERIES[name]
            continue
        try:
            found[name] = spark.read.text(path, wholetext=True).first()[0]
        except Exception as fault:
            log.warning("extract %s is skipped: its query file %r can't be read (%s)", name, path, fault)
            found[name] = None
    return found


# How many contacts each account has, and when it changed.
READY_CRM_QUERIES = {"account_contacts": "commission_account: Id, Account_ID__c, Contacts__r, CreatedDate, LastModifiedDate"}


def added_crm_queries(spark: SparkSession, more: tuple[str, ...] = ()) -> dict[str, tuple[str, list[str]] | None]:
    """Object and fields of each CRM query that the configuration or the caller adds, by name; None where they can't be read.

    ``Id`` is always among the fields, as it names the record.
    """
    found: dict[str, tuple[str, list[str]] | None] = {}
    for name in filter(None, [*(part.strip() for part in setting(spark, "crm_queries").split(",")), *more]):
        obj, _, listed = setting(spark, f"crm_query.{name}", READY_CRM_QUERIES.get(name, "")).partition(":")
        fields = [field.strip() for field in listed.split(",")]
        if obj.strip() and all(field.isidentifier() for field in fields):
            found[name] = obj.strip(), list(dict.fromkeys(fields if "Id" in fields else ["Id", *fields]))
        else:
            log.warning("CRM query %s is skipped: its setting does not name an object and its fields", name)
            found[name] = None
    return found
