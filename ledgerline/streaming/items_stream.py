"""Streaming commission-item extract against the current dimensions.

Items are appended as files; each micro-batch is joined (stream-static inner joins) to the active
runs, accounts, reps with their agencies and products as listed when the stream starts, and
appended to a Parquet file sink. The file sink's commit log and the checkpoint make the output
exactly-once: a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.extracts import commission_items_extract
from ledgerline.params import RunParams
from ledgerline.schemas import WAREHOUSE_DDL
from ledgerline.sources.warehouse import Tables


def start_items_stream(spark: SparkSession, tables: Tables, items_dir: str, out_dir: str, params: RunParams,
                       files_per_batch: int | None = None):
    reader = spark.readStream.schema(WAREHOUSE_DDL["wh_commission_item"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(items_dir)
    extract = commission_items_extract(tables.with_table("wh_commission_item", stream), params)
    return (extract.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{out_dir}/_checkpoint").option("path", f"{out_dir}/rows")
            .trigger(availableNow=True).start())


def stream_items(spark: SparkSession, tables: Tables, items_dir: str, out_dir: str, params: RunParams,
                 files_per_batch: int | None = None) -> DataFrame:
    """Drain every landed item file through the stream; returns the emitted extract rows."""
    query = start_items_stream(spark, tables, items_dir, out_dir, params, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = commission_items_extract(tables, params).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/rows")
