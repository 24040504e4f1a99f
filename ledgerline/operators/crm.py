"""Reports over the landed CRM pages: repeated records, record counts and page-chain integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import parse_iso_text
from ledgerline.sources.crm import RECORDS_SQL, latest_version_key, page_records


#: Members of staged CRM records that hold the Id of another record, with the object they refer to.
REFERENCES = {
    "agency_company_identifier": {"Company__c": "company", "Agency__c": "agency"},
    "commission_account": {"Supplier__c": "supplier", "Primary_Agency__c": "agency", "Primary_Company__c": "company"},
    "strategist": {"Agency_Id__c": "agency"},
}


def crm_dangling_references(staged: dict[str, DataFrame], pages: DataFrame) -> DataFrame:
    """References of staged CRM records to records that are not staged, and whether those were deleted.

    Only semi and anti joins with plain Ids are used: they never repeat a reference, and Spark splits the rows of
    a record that very many others refer to.
    """
    def union(frames: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, frames)

    references = union([staged[obj].select(
        F.lit(obj).alias("object_name"), F.col("Id").alias("record_id"), F.inline(F.array(*[
            F.struct(F.lit(field).alias("field_name"), F.lit(target).alias("target_object"), F.col(field).alias("target_id"))
            for field, target in fields.items()]))) for obj, fields in REFERENCES.items()])
    known = union([staged[obj].select(F.lit(obj).alias("target_object"), F.col("Id").alias("target_id"))
                   for obj in ("agency", "company", "supplier")])
    deleted = page_records(pages).where("is_deleted").select(
        F.col("object_name").alias("target_object"), F.col("record_id").alias("target_id"))
    target = ["target_object", "target_id"]
    dangling = references.where(F.col("target_id").isNotNull()).join(known, target, "left_anti")
    found = union([dangling.join(deleted, target, how).withColumn("target_deleted", F.lit(how == "left_semi"))
                   for how in ("left_semi", "left_anti")])
    return found.select("object_name", "record_id", "field_name", *target, "target_deleted")


def crm_duplicate_records(pages: DataFrame) -> DataFrame:
    """Record Ids occurring more than once, with occurrences, versions and pages involved."""
    rows = page_records(pages)
    grouped = rows.groupBy("object_name", "record_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("modified_text").alias("versions"),
        F.count_distinct("page_id").alias("pages"), F.coalesce(F.bool_or(F.col("is_deleted")), F.lit(False)).alias("deleted_any"),
    )
    return grouped.where(F.col("occurrences") >= 2)


def crm_record_counts(pages: DataFrame) -> DataFrame:
    """Per object: occurrences, distinct Ids, and Ids whose latest version is live or deleted."""
    rows = page_records(pages).withColumn("modified", parse_iso_text(F.col("modified_text")))
    per_object = rows.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("record_id").alias("distinct_ids"))
    latest = rows.where(F.col("record_id").isNotNull()).groupBy("object_name", "record_id").agg(
        F.max(F.struct(latest_version_key().alias("k"), F.col("is_deleted").alias("is_deleted"))).alias("v"))
    states = latest.groupBy("object_name").agg(
        F.count_if(F.col("v.is_deleted") == F.lit(False)).alias("live_ids"),
        F.count_if(F.col("v.is_deleted") == F.lit(True)).alias("deleted_ids"))
    return per_object.join(states, "object_name", "left").select(
        "object_name", "occurrences", "distinct_ids",
        F.coalesce(F.col("live_ids"), F.lit(0)).cast("bigint").alias("live_ids"),
        F.coalesce(F.col("deleted_ids"), F.lit(0)).cast("bigint").alias("deleted_ids"))


def crm_page_integrity(pages: DataFrame) -> DataFrame:
    """Per object: page-chain gaps, repeated pages, and records against the reported totalSize.

    A page number landed twice counts once, using the copy with the lowest page_id.
    """
    meta = pages.select(
        "object_name", "page_number", "page_id",
        F.from_json("body", "totalSize BIGINT, done BOOLEAN, records ARRAY<STRING>").alias("p"))
    meta = meta.select("object_name", "page_number", "page_id", F.col("p.totalSize").alias("total_size"),
                       F.col("p.done").alias("done"), F.coalesce(F.size("p.records"), F.lit(0)).alias("n"))
    kept = meta.groupBy("object_name", "page_number").agg(
        F.min(F.struct("page_id", "total_size", "done", "n")).alias("k"), F.count(F.lit(1)).alias("copies"))
    per_object = kept.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("pages"), F.max("page_number").alias("max_page"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_pages"),
        F.sum(F.col("k.n")).cast("bigint").alias("records"),
        F.max(F.struct(F.col("page_number"), F.col("k.total_size").alias("total_size"), F.col("k.done").alias("done")))
        .alias("last"),
    )
    out = per_object.select(
        "object_name", "pages", "max_page", (F.col("max_page") - F.col("pages")).cast("bigint").alias("missing_pages"),
        "repeated_pages", "records", F.col("last.total_size").alias("total_size"), F.col("last.done").alias("last_done"))
    complete = (F.col("missing_pages") == 0) & F.coalesce(F.col("last_done"), F.lit(False)) & \
        F.coalesce(F.col("records") == F.col("total_size"), F.lit(False))
    return out.withColumn("complete", complete)


# DuckDB statement of the repeated-record report over ``crm_pages``; used by the tests.
CRM_DUPLICATE_RECORDS_SQL = f"""WITH {RECORDS_SQL}
SELECT object_name, json_extract_string(record, '$.Id') AS record_id, COUNT(*)::BIGINT AS occurrences,
  COUNT(DISTINCT json_extract_string(record, '$.LastModifiedDate'))::BIGINT AS versions,
  COUNT(DISTINCT page_id)::BIGINT AS pages,
  COALESCE(BOOL_OR(json_extract(record, '$.IsDeleted')::BOOLEAN), false) AS deleted_any
FROM recs GROUP BY 1, 2 HAVING COUNT(*) >= 2"""
