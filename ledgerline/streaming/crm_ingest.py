"""Streaming ingest of landed CRM pages into the current state of every CRM record.

Pages arrive as files in any order and in batches of any size. Each micro-batch explodes its pages
into record occurrences and a streaming aggregation keeps, per (object, Id), the latest version
(parsed LastModifiedDate with NULL oldest, then fetched_at, page_id and record_index) in the state
store. Updated keys are written per micro-batch into an epoch-partitioned change log with dynamic
partition overwrite, so a replayed epoch replaces its own output instead of adding to it; the
checkpoint keeps source progress and state, so a restart neither loses nor repeats pages. A page
landed twice only offers the same versions again, which cannot change the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import parse_iso_text
from ledgerline.schemas import WAREHOUSE_DDL
from ledgerline.session import path_exists
from ledgerline.sources.crm import page_records


def _versions(pages: DataFrame) -> DataFrame:
    rows = page_records(pages).where(F.col("record_id").isNotNull())
    rows = rows.withColumn("modified", parse_iso_text(F.col("modified_text")))
    return rows.groupBy("object_name", "record_id").agg(F.max(F.struct(
        F.col("modified").alias("modified"), F.col("fetched_at").alias("fetched_at"),
        F.col("page_id").alias("page_id"), F.col("record_index").alias("record_index"),
        F.col("is_deleted").alias("is_deleted"),
    )).alias("v"))


def start_ingest(spark: SparkSession, pages_dir: str, state_dir: str,
                 files_per_batch: int | None = None):
    """Start the stream; returns the StreamingQuery (run with availableNow to drain what landed)."""
    reader = spark.readStream.schema(WAREHOUSE_DDL["crm_pages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(pages_dir)
    log_path = f"{state_dir}/changes"

    def write_changes(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(log_path))

    return (_versions(pages).writeStream.outputMode("update").foreachBatch(write_changes)
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Live records with their latest version: one row per (object_name, record_id)."""
    schema = ("object_name STRING, record_id STRING, v STRUCT<modified: TIMESTAMP_NTZ, fetched_at: TIMESTAMP_NTZ, "
              "page_id: BIGINT, record_index: INT, is_deleted: BOOLEAN>, epoch INT")
    if not path_exists(spark, f"{state_dir}/changes"):
        return spark.createDataFrame([], "object_name STRING, record_id STRING, modified TIMESTAMP_NTZ, "
                                         "page_id BIGINT, record_index INT")
    log = spark.read.schema(schema).parquet(f"{state_dir}/changes")
    latest = log.groupBy("object_name", "record_id").agg(F.max("v").alias("v"))
    return latest.where(F.col("v.is_deleted") == F.lit(False)).select(
        "object_name", "record_id", F.col("v.modified").alias("modified"), F.col("v.page_id").alias("page_id"),
        F.col("v.record_index").alias("record_index"))


def ingest_pages(spark: SparkSession, pages_dir: str, state_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Drain every landed page through the stream and return the current live state."""
    query = start_ingest(spark, pages_dir, state_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_state(spark, state_dir)
