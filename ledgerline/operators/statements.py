"""Reports for settling commissions: what each agency is owed, who was credited by mistake, what changed overnight.

Items are summed per key before any join, so a hot account or agency is one row in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import LINEAGE_COLUMNS, TOTAL

#: Per staged table of the statement: the id that counts once, the date of a version, the agency, the amount, and
#: the statement's columns for the number of entries and their sum.
ENTRIES = {
    "commission_items": ("commission_item_id", "commission_item_date_added", "primary_rep_agency_id",
                         "commission_item_sales_commission", "items", "item_commission"),
    "referral_payments": ("referral_payment_referral_id", None, "referral_agency_id",
                          "referral_payment_amount", "referrals", "referral_payments"),
    "adjustment_items": ("commission_adjustment_id", "commission_adjustment_last_modified", "agency_id",
                         "commission_adjustment_sales_commission", "adjustments", "adjustment_amount"),
}


def agency_commission_statement(staged: dict[str, DataFrame], agency: DataFrame) -> DataFrame:
    """Per active run and agency: its reps' commission, the referral payments to it and its adjustments, with a total.

    Staged rows repeat an id where a line was issued again or a rep's agency has several rows. The latest version
    counts, then the one with the greatest amount, run and agency. A missing amount counts as 0.
    """
    def entries(extract: str) -> DataFrame:
        record_id, date, agency_id, amount, number, total = ENTRIES[extract]
        version = F.struct(
            (F.col(date) if date else F.lit(None).cast("timestamp_ntz")).alias("date"), F.col(amount).alias("amount"),
            F.col("run_ym").alias("run_ym"), F.col(agency_id).alias("agency_id"))
        latest = staged[extract].groupBy(record_id).agg(F.max(version).alias("latest"))
        return latest.groupBy("latest.run_ym", "latest.agency_id").agg(
            F.count(F.lit(1)).alias(number), F.sum("latest.amount").cast(TOTAL).alias(total))

    numbers = [number for *_, number, _ in ENTRIES.values()]
    totals = [total for *_, total in ENTRIES.values()]
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), map(entries, ENTRIES))
    zero = F.lit(0).cast(TOTAL)
    summed = rows.groupBy("run_ym", "agency_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in numbers],
        *[F.coalesce(F.sum(name).cast(TOTAL), zero).alias(name) for name in totals])
    names = agency.groupBy("agency_id").agg(F.max("agency_name").alias("agency_name"))
    total = reduce(lambda one, other: one + other, map(F.col, totals)).cast(TOTAL)
    return summed.join(names, "agency_id", "left").select("run_ym", "agency_id", "agency_name", *numbers, *totals, total.alias("total"))


def account_agency_mismatch(items: DataFrame, accounts: DataFrame, agencies: DataFrame, prefix: str) -> DataFrame:
    """Staged items credited to an agency that none of the account's CRM records names as its primary agency.

    Accounts without a CRM record, or whose records name no agency, are left out. The case of the agency id's
    ``prefix`` doesn't matter.
    """
    written = F.col("Agency_ID__c")
    has_prefix = F.lower(F.substring(written, 1, len(prefix))) == prefix.lower()
    agency_id = F.when(has_prefix, F.substring(written, len(prefix) + 1, 1 << 30)).otherwise(written)
    named = accounts.select(F.col("Account_ID__c").alias("account_id"), F.col("Primary_Agency__c").alias("_agency")).dropna().distinct().join(
        agencies.select(F.col("Id").alias("_agency"), agency_id.alias("_agency_id")).where("_agency_id is not null"), "_agency")
    named = named.groupBy("account_id").agg(F.array_sort(F.collect_set("_agency_id")).alias("crm_agency_ids"))
    credited = items.groupBy("run_ym", "account_id", "primary_rep_agency_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("commission_item_sales_commission").cast(TOTAL).alias("sales_commission"))
    agrees = F.coalesce(F.array_contains("crm_agency_ids", F.col("primary_rep_agency_id")), F.lit(False))
    return credited.join(named, "account_id").where(~agrees).select(
        "run_ym", "account_id", "primary_rep_agency_id", "crm_agency_ids", "item_rows", "sales_commission")


def preview_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Items whose staged rows differ between two nights: ``added``, ``removed`` or ``changed``, with rows and commission.

    Rows are compared in full but for their lineage, repeats included. Only their digests are shuffled, not the notes.
    """
    def night(staged: DataFrame, late: int) -> DataFrame:
        columns = [F.col(name) for name in staged.columns if name not in LINEAGE_COLUMNS]
        # Hashes pass over nulls, so where they are is hashed too.
        values = [*columns, *[column.isNull() for column in columns]]
        return staged.select(
            "run_ym", "commission_item_id", F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *values).alias("_h2"),
            F.lit(1 - late).alias("_before"), F.lit(late).alias("_after"), F.col("commission_item_sales_commission").alias("_amount"))

    def amount(side: str) -> F.Column:
        return F.sum(F.when(F.col(side) > 0, F.col("_amount"))).cast(TOTAL)

    # Equal rows first, then the different rows of an item.
    rows = night(before, 0).unionByName(night(after, 1)).groupBy("run_ym", "commission_item_id", "_h1", "_h2").agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"),
        amount("_before").alias("_amount_before"), amount("_after").alias("_amount_after"))
    items = rows.groupBy("run_ym", "commission_item_id").agg(
        F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"),
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.sum("_amount_before").cast(TOTAL).alias("sales_commission_before"),
        F.sum("_amount_after").cast(TOTAL).alias("sales_commission_after"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return items.where("_differs").select("run_ym", "commission_item_id", change.alias("change"), "rows_before", "rows_after",
                                          "sales_commission_before", "sales_commission_after")
