"""Loads the full history once: the warehouse extracts of every run, closed runs included, in tables kept by run.

Below ``root`` each extract has a table (see ``VersionedTable``) whose partitions are runs. It holds accepted
rows and rejected ones with their ``reject_reason`` and ``reject_column``. Runs are loaded some at a time, and
``loaded`` lists those that a batch has finished. A backfill that stopped goes on with the others; what it left
half done is replaced, as loading a run replaces all rows of that run and no others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.extracts import paid_items, primary_reps
from ledgerline.operators.staging import StagingInput, inputs_of_runs
from ledgerline.params import RunParams
from ledgerline.plans.history import PART, VersionedTable
from ledgerline.plans.nightly import stage_frame
from ledgerline.schemas import TOTAL
from ledgerline.session import new_run_dir, path_exists
from ledgerline.sources.warehouse import Tables

LOADED_DDL = "batch_id STRING, run_key BIGINT"
AMOUNTS = {
    "commission_items": "commission_item_sales_commission",
    "referral_payments": "referral_payment_amount",
    "adjustment_items": "commission_adjustment_sales_commission",
}


def run_table(spark: SparkSession, root: str, inp: StagingInput, params: RunParams) -> VersionedTable:
    """The lasting table of one extract."""
    return VersionedTable(spark, f"{root}/{inp.table_name}", stage_frame(inp, params).schema, "run_key")


def load_runs(spark: SparkSession, tables: Tables, root: str, params: RunParams, run_keys: list[int]) -> None:
    """Load the extracts of some runs, in place of all rows that these runs had."""
    runs = tables["wh_run"].where(F.col("run_key").isin(run_keys))
    inputs = inputs_of_runs(tables, runs)

    def load(inp: StagingInput) -> None:
        table = run_table(spark, root, inp, params)
        table.write_partitions(stage_frame(inp, params).withColumn(PART, table.part()), [f"p{key}" for key in run_keys])

    with ThreadPoolExecutor(max_workers=len(inputs)) as pool:
        list(pool.map(load, inputs))


def _kept(spark: SparkSession, tables: Tables, name: str, rows: DataFrame) -> Tables:
    """``tables`` with some rows under a name, written once for all steps."""
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return tables.with_table(name, spark.read.schema(rows.schema).parquet(path))


def backfill(spark: SparkSession, tables: Tables, root: str, params: RunParams, runs_at_once: int = 12) -> DataFrame:
    """Load every run that this batch has not loaded yet; returns ``backfill_report``."""
    log = f"{root}/loaded"
    done = set()
    if path_exists(spark, log):
        batch = spark.read.schema(LOADED_DDL).parquet(log).where(F.col("batch_id") == F.lit(params.batch_id))
        done = {row.run_key for row in batch.collect()}
    # One run per accounting month: a short list at any data volume.
    keys = sorted({row.run_key for row in tables["wh_run"].select("run_key").collect()} - done - {None})
    if keys:  # one pass over the items finds those that any payment is for
        payments = tables["wh_referral_payment"].where(F.col("run_key").isin(keys))
        tables = _kept(spark, tables, "paid_items", paid_items(tables, payments))
        # Spark knows the size of a written table, but overrates that of a join: it would shuffle all items to meet few reps.
        tables = _kept(spark, tables, "primary_reps", primary_reps(tables["wh_rep"], tables["wh_agency"]))
    for start in range(0, len(keys), runs_at_once):
        some = keys[start:start + runs_at_once]
        load_runs(spark, tables, root, params, some)
        spark.createDataFrame([(params.batch_id, key) for key in some], LOADED_DDL).coalesce(1).write.mode("append").parquet(log)
    return backfill_report(spark, tables, root, params)


def backfill_report(spark: SparkSession, tables: Tables, root: str, params: RunParams) -> DataFrame:
    """Per run and extract: rows queried, inserted and rejected, and the total amount of the inserted ones."""
    runs = tables["wh_run"].select("run_key", "run_ym").distinct()
    accepted = F.col("reject_reason").isNull()
    out = None
    for inp in inputs_of_runs(tables, tables["wh_run"].limit(0)):
        counts = run_table(spark, root, inp, params).read().groupBy(F.col("run_key").cast("bigint").alias("run_key")).agg(
            F.count(F.lit(1)).alias("rows_queried"), F.count_if(accepted).alias("rows_inserted"),
            F.sum(F.when(accepted, F.col(AMOUNTS[inp.extract]))).cast(TOTAL).alias("amount"))
        queried, inserted = (F.coalesce(F.col(c), F.lit(0)) for c in ("rows_queried", "rows_inserted"))
        rows = runs.join(counts, "run_key", "left").select(
            "run_key", "run_ym", F.lit(inp.extract).alias("table_name"), queried.alias("rows_queried"),
            inserted.alias("rows_inserted"), (queried - inserted).alias("rows_rejected"), "amount")
        out = rows if out is None else out.unionByName(rows)
    return out
