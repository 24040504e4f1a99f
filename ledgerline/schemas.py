"""Declared schemas: warehouse sources, CRM records, extracts, staging tables and their limits.

Every read uses a declared schema, so an empty source still has its columns, and every staging
table has one declared type per column that drives both cleaning and validation.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(8, 4)
TOTAL = T.DecimalType(38, 2)

# Warehouse source tables, as landed.
WAREHOUSE_DDL = {
    "wh_run": "run_key BIGINT, run_id STRING, run_ym STRING, run_month_name STRING, run_year INT, "
    "run_is_closed BOOLEAN, run_first_day_of_month DATE, run_last_day_of_month DATE, "
    "run_date_opened TIMESTAMP_NTZ, run_date_closed TIMESTAMP_NTZ",
    "wh_rep": "rep_key BIGINT, rep_id STRING, rep_name STRING, rep_agency_id STRING, "
    "rep_agency_name STRING, rep_agency_group STRING",
    "wh_agency": "agency_key BIGINT, agency_id STRING, agency_name STRING, agency_group STRING",
    "wh_account": "account_key BIGINT, account_id STRING, account_number STRING, account_customer_id STRING, "
    "account_supplier_id STRING, account_supplier_name STRING, account_customer_name STRING",
    "wh_product": "product_key BIGINT, product_id STRING, product_name STRING, product_supplier_name STRING, "
    "product_supplier_id STRING",
    "wh_supplier": "supplier_key BIGINT, supplier_id STRING, supplier_name STRING",
    "wh_adjustment_type": "commission_adjustment_type_key BIGINT, commission_adjustment_type_name STRING",
    "wh_commission_item": "rep_key BIGINT, account_key BIGINT, run_key BIGINT, account_group_key BIGINT, "
    "product_key BIGINT, commission_item_id STRING, commission_item_created_from_item_name STRING, "
    "commission_item_net_billed DOUBLE, commission_item_gross_commission DOUBLE, "
    "commission_item_sales_commission DOUBLE, commission_item_referral_override DOUBLE, "
    "commission_item_referral_deduction DOUBLE, commission_item_gross_profit DOUBLE, "
    "commission_item_is_adjusted_rate BOOLEAN, commission_item_split_rate DOUBLE, "
    "commission_item_sales_commission_rate DOUBLE, commission_item_raw_sales_commission DECIMAL(38,6), "
    "commission_item_date_added TIMESTAMP_NTZ, commission_item_note_for_agents STRING, "
    "commission_item_note_for_staff STRING, commission_item_variable_2471_bill_month STRING, "
    "commission_item_variable_4641_master_supplier STRING",
    "wh_referral_payment": "run_key BIGINT, account_key BIGINT, product_key BIGINT, rep_key BIGINT, "
    "pay_to_agency_key BIGINT, referral_payment_referral_id STRING, referral_payment_commission_item_id STRING, "
    "referral_payment_amount DOUBLE",
    "wh_commission_adjustment": "commission_adjustment_id STRING, run_key BIGINT, supplier_key BIGINT, "
    "agency_key BIGINT, commission_adjustment_type_key BIGINT, commission_adjustment_net_billed STRING, "
    "commission_adjustment_gross_commission STRING, commission_adjustment_sales_commission STRING, "
    "commission_adjustment_note_for_staff STRING, commission_adjustment_note STRING, "
    "commission_adjustment_last_modified TIMESTAMP_NTZ",
    "crm_pages": "page_id BIGINT, object_name STRING, page_number INT, fetched_at TIMESTAMP_NTZ, body STRING",
    "etl_metrics": "batch_id STRING, recorded_at TIMESTAMP_NTZ, source STRING, table_name STRING, "
    "rows_queried BIGINT, rows_inserted BIGINT",
}

RUN_COLUMNS = [
    "run_id", "run_ym", "run_month_name", "run_year", "run_is_closed", "run_first_day_of_month",
    "run_last_day_of_month", "run_date_opened", "run_date_closed",
]
PRIMARY_REP_COLUMNS = [
    "primary_rep_name", "primary_rep_id", "primary_rep_agency_id", "primary_rep_agency_name",
    "primary_rep_agency_group",
]
REFERRAL_AGENCY_COLUMNS = ["referral_agency_key", "referral_agency_id", "referral_agency_name", "referral_agency_group"]
PRODUCT_COLUMNS = ["product_id", "product_name", "product_supplier_name", "product_supplier_id"]
ITEM_KEY_COLUMNS = ["rep_key", "account_key", "run_key", "account_group_key", "product_key"]
ITEM_MONEY_COLUMNS = [
    "commission_item_net_billed", "commission_item_gross_commission", "commission_item_sales_commission",
    "commission_item_referral_override", "commission_item_referral_deduction", "commission_item_gross_profit",
]
ITEM_RATE_COLUMNS = ["commission_item_split_rate", "commission_item_sales_commission_rate"]
ITEM_RAW_COLUMN = "commission_item_raw_sales_commission"
ITEM_COLUMNS = [
    "commission_item_id", "commission_item_created_from_item_name", *ITEM_MONEY_COLUMNS,
    "commission_item_is_adjusted_rate", *ITEM_RATE_COLUMNS, ITEM_RAW_COLUMN, "commission_item_date_added",
    "commission_item_note_for_agents", "commission_item_note_for_staff",
    "commission_item_variable_2471_bill_month", "commission_item_variable_4641_master_supplier",
]
ADJUSTMENT_AMOUNT_COLUMNS = [
    "commission_adjustment_net_billed", "commission_adjustment_gross_commission",
    "commission_adjustment_sales_commission",
]

# The commission-item extract: 50 columns.
COMMISSION_ITEMS_EXTRACT = [
    *RUN_COLUMNS, *PRIMARY_REP_COLUMNS, *REFERRAL_AGENCY_COLUMNS,
    "account_id", "account_number", "account_customer_id", "account_supplier_id", "account_supplier_name",
    "account_customer_name", *PRODUCT_COLUMNS, *ITEM_KEY_COLUMNS, *ITEM_COLUMNS,
]
# The referral-payment extract: 54 columns.
REFERRAL_PAYMENTS_EXTRACT = [
    *RUN_COLUMNS, *PRIMARY_REP_COLUMNS, *REFERRAL_AGENCY_COLUMNS,
    "account_id", "account_number", "account_customer_id", "account_supplier_id", "account_customer_name",
    "account_supplier_name", *PRODUCT_COLUMNS, "commission_rep_key", *ITEM_COLUMNS,
    "referral_payment_referral_id", "referral_payment_commission_item_id", "run_key", "account_key",
    "product_key", "rep_key", "pay_to_agency_key", "referral_payment_amount",
]
# The adjustment extract: 26 columns.
ADJUSTMENT_ITEMS_EXTRACT = [
    *RUN_COLUMNS, "agency_id", "agency_name", "agency_group", "supplier_id", "supplier_name",
    "commission_adjustment_id", "run_key", "supplier_key", "agency_key", *ADJUSTMENT_AMOUNT_COLUMNS,
    "commission_adjustment_note_for_staff", "commission_adjustment_note", "commission_adjustment_last_modified",
    "commission_adjustment_type_key", "commission_adjustment_type_name",
]

LINEAGE_COLUMNS = ["etl_batch_id", "extracted_at"]

# CRM objects: the record members each staging query selects, after Id.
CRM_OBJECT_FIELDS = {
    "agency": ["Name", "Agency_ID__c", "RPM_Agency_Name__c"],
    "agency_company_identifier": ["Company__c", "Agency__c", "Agency_ID__c", "Company_ID__c"],
    "commission_account": [
        "Name", "Account_ID__c", "Supplier__c", "Primary_Agency__c", "Primary_Company__c", "Full_Account_Number__c",
    ],
    "company": ["Company_ID__c"],
    "strategist": ["Sales_Rep_ID__c", "Agency_Id__c"],
    "supplier": ["Supplier_ID__c"],
}
CRM_OBJECTS = list(CRM_OBJECT_FIELDS)
WAREHOUSE_EXTRACTS = ["commission_items", "referral_payments", "adjustment_items"]


def staging_table_name(source: str, extract: str) -> str:
    """stg_<extract> for warehouse extracts, stg_sf_<extract> for CRM objects."""
    return f"stg_{extract}" if source == "redshift" else f"stg_sf_{extract}"


def crm_columns(obj: str) -> list[str]:
    return ["Id", *CRM_OBJECT_FIELDS[obj]]


# Staging length limits in characters. Notes are unlimited; every other text column is checked.
def text_limit(column: str) -> int | None:
    """The staging length limit of a text column, or None when it is unlimited."""
    name = column
    if name == "run_ym":
        return 7
    if name == "run_month_name":
        return 20
    if name == "etl_batch_id":
        return 20
    if "note" in name.lower():
        return None
    if name == "Id" or name in {"Company__c", "Agency__c", "Supplier__c", "Primary_Agency__c",
                                "Primary_Company__c", "Agency_Id__c"}:
        return 18
    if name in {"Agency_ID__c", "Company_ID__c", "Account_ID__c", "Sales_Rep_ID__c", "Supplier_ID__c"}:
        return 50
    if name in {"Name", "RPM_Agency_Name__c"}:
        return 255
    if name == "Full_Account_Number__c":
        return 100
    lowered = name.lower()
    if lowered.endswith("_group") or lowered == "account_number" or "bill_month" in lowered \
            or "master_supplier" in lowered or lowered == "commission_adjustment_type_name":
        return 100
    if lowered.endswith("_name"):
        return 255
    if lowered.endswith("_id") or lowered.endswith("_key"):
        return 50
    return None
