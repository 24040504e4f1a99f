"""The nightly refresh: extract, clean, validate, stage, publish and record metrics.

1. Build every extract (three warehouse star joins, six live CRM tables, and what the configuration
   adds) as lazy plans; a query that fails to analyse stops the run here, before anything is written.
2. Stage: each table's validated rows are written once under ``batches/<batch>/<attempt>``,
   partitioned into accepted and rejected rows; counts are gathered while writing.
3. Publish: only after all tables staged, one append makes them current together.
4. Record: this batch's counts replace its own partition of the metrics history.

A stopped run leaves the published tables as they were; running again with the same parameters
stages a fresh attempt and gives the same tables, rejects and metrics, with no duplicates.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.metrics import append_batch
from ledgerline.operators.extracts import named_extracts, query_args
from ledgerline.operators.staging import (
    REJECT_COLUMNS, StagingInput, crm_inputs, selected_crm_inputs, staging_inputs, undeclared_inputs, warehouse_inputs,
    with_lineage,
)
from ledgerline.params import RunParams
from ledgerline.plans.extract_queries import added_crm_queries, added_queries
from ledgerline.schemas import CRM_OBJECTS, LINEAGE_COLUMNS, WAREHOUSE_EXTRACTS
from ledgerline.sources.staging_store import StagingStore
from ledgerline.sources.warehouse import Tables

log = logging.getLogger(__name__)

COUNT_DDL = "source STRING, table_name STRING, rows_queried BIGINT, rows_inserted BIGINT, rows_rejected BIGINT"


@dataclass
class StagedTable:
    inp: StagingInput
    schema: T.StructType


def stage_frame(inp: StagingInput, params: RunParams) -> DataFrame:
    """Declared columns, lineage, and the reject reason and column of every validated row."""
    with_meta = with_lineage(inp.validated, params)
    return with_meta.select(*inp.columns, *LINEAGE_COLUMNS, "reject_reason", "reject_column")


def stage_tables(store: StagingStore, inputs: list[StagingInput], params: RunParams, attempt: str) -> list[dict]:
    """Write every input under the batch attempt; returns one count row per table, in input order.

    The tables are submitted as concurrent Spark jobs: the small CRM tables then use the slots
    that the large item extract leaves idle in its last tasks, instead of waiting behind it. Any
    failed write fails the whole staging step before anything is published.
    """
    def one(inp: StagingInput) -> dict:
        got = store.stage(stage_frame(inp, params), params.batch_id, attempt, inp.table_name)
        return {"source": inp.source, "table_name": inp.extract, **got,
                "rows_rejected": got["rows_queried"] - got["rows_inserted"]}

    with ThreadPoolExecutor(max_workers=max(1, len(inputs))) as pool:
        return list(pool.map(one, inputs))


def load_each(store: StagingStore, inputs: list[StagingInput], params: RunParams) -> list[tuple[str, str, str, int]]:
    """Load every table on its own: source, extract, table and rows inserted.

    A table whose write fails keeps its earlier contents and reports 0; the reason is logged.
    """
    attempt = store.new_attempt(params.batch_id)

    def one(inp: StagingInput) -> int | None:
        try:
            return stage_tables(store, [inp], params, attempt)[0]["rows_inserted"]
        except Exception as fault:
            log.warning("%s was not loaded: %s", inp.table_name, fault)
            return None

    with ThreadPoolExecutor(max_workers=max(1, len(inputs))) as pool:
        inserted = list(pool.map(one, inputs))
    loaded = [inp.table_name for inp, rows in zip(inputs, inserted, strict=True) if rows is not None]
    if loaded:
        store.publish(params.batch_id, attempt, loaded)
    return [(inp.source, inp.extract, inp.table_name, rows or 0) for inp, rows in zip(inputs, inserted, strict=True)]


def run_refresh(spark: SparkSession, tables: Tables, root: str, params: RunParams, inputs: list[StagingInput] | None = None,
                record_metrics: bool = True) -> DataFrame:
    """Stage, publish and (optionally) record one batch. Returns its load counts with rejects."""
    store = StagingStore(spark, root)
    inputs = inputs if inputs is not None else staging_inputs(tables, params)
    for inp in inputs:
        inp.validated.schema  # analyse every plan before the first write
    attempt = store.new_attempt(params.batch_id)
    counts = stage_tables(store, inputs, params, attempt)
    store.publish(params.batch_id, attempt, [i.table_name for i in inputs])
    result = spark.createDataFrame([(c["source"], c["table_name"], c["rows_queried"], c["rows_inserted"],
                                     c["rows_rejected"]) for c in counts], COUNT_DDL)
    if record_metrics:
        rows = append_batch(store.metrics().limit(0), result.drop("rows_rejected"), params.batch_id, params.load_time)
        store.write_batch_metrics(rows)
    return result


def nightly_refresh(spark: SparkSession, tables: Tables, root: str, params: RunParams, more: tuple[str, ...] = (),
                    more_crm: tuple[str, ...] = ()) -> DataFrame:
    """The whole nightly job: all nine staging tables, and those of the queries that the configuration or the caller adds.

    ``more`` names warehouse extracts, ``more_crm`` CRM queries. An added query that can't be read keeps its earlier
    table; its counts are null.
    """
    queries, crm_queries = added_queries(spark, more), added_crm_queries(spark, more_crm)
    added = added_inputs(spark, tables, params, queries) + added_crm_inputs(tables, crm_queries)
    counts = run_refresh(spark, tables, root, params, staging_inputs(tables, params) + added)
    skipped = [(source, name, None, None, None) for source, found in (("redshift", queries), ("salesforce", crm_queries))
               for name, query in found.items() if not query]
    return counts.unionByName(spark.createDataFrame(skipped, COUNT_DDL)) if skipped else counts


def _refuse_taken(names: set[str]) -> None:
    if names:
        raise ValueError(f"the configuration adds extracts under names in use: {sorted(names)}")


def added_crm_inputs(tables: Tables, queries: dict[str, tuple[str, list[str]] | None]) -> list[StagingInput]:
    """The staging inputs of added CRM queries; their names must differ from those of the library's own."""
    _refuse_taken(queries.keys() & set(CRM_OBJECTS))
    return selected_crm_inputs(tables["crm_pages"], {name: query for name, query in queries.items() if query})


def added_inputs(spark: SparkSession, tables: Tables, params: RunParams, queries: dict[str, str | None]) -> list[StagingInput]:
    """The staging inputs of added extracts; their names must differ from those of the library's own."""
    if not queries:
        return []
    _refuse_taken(queries.keys() & set(WAREHOUSE_EXTRACTS))
    return undeclared_inputs(named_extracts(spark, queries, tables, query_args(tables, params)))


def refresh_nights(spark: SparkSession, tables: Tables, root: str, first: RunParams, nights: int) -> DataFrame:
    """The nightly job for several nights in a row, each going on from what the one before it stored.

    ``first`` holds the parameters of the first night; each next one is a day later and a batch of its own.
    Returns the metrics history after the last night.
    """
    for day in range(nights):
        later = dt.timedelta(days=day)
        night = first if not day else replace(first.with_batch(
            RunParams.batch_id_for(first.load_time + later), first.load_time + later), as_of=first.as_of + later)
        nightly_refresh(spark, tables, root, night)
    return metrics_history(spark, tables, root)


def warehouse_refresh(spark: SparkSession, tables: Tables, root: str, params: RunParams) -> DataFrame:
    """The warehouse half: the three star-join extracts staged and published."""
    return run_refresh(spark, tables, root, params, warehouse_inputs(tables, params), record_metrics=False)


def crm_refresh(spark: SparkSession, tables: Tables, root: str, params: RunParams) -> DataFrame:
    """The CRM half: the six live CRM tables staged and published."""
    return run_refresh(spark, tables, root, params, crm_inputs(tables["crm_pages"]), record_metrics=False)


def metrics_history(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """The metrics history after the batches recorded under ``root``, over the landed history."""
    return StagingStore(spark, root).history(tables["etl_metrics"])


def published_table(spark: SparkSession, root: str, inp: StagingInput, params: RunParams) -> DataFrame:
    """The current accepted rows of one staging table, with its declared columns and lineage."""
    schema = stage_frame(inp, params).schema
    return StagingStore(spark, root).read(inp.table_name, schema).select(*inp.columns, *LINEAGE_COLUMNS)


def published_rejects(spark: SparkSession, root: str, inputs: list[StagingInput], params: RunParams) -> DataFrame:
    """Rejected rows of the current staging tables, with reason and column."""
    store = StagingStore(spark, root)
    frames = []
    for inp in inputs:
        schema = stage_frame(inp, params).schema
        rejected = store.read(inp.table_name, schema, status="rejected")
        frames.append(rejected.select(F.lit(inp.table_name).alias("table_name"), F.col(inp.id_column).alias("record_id"),
                                      F.col("reject_reason").alias("reason"), F.col("reject_column").alias("column_name")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*REJECT_COLUMNS)


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: ``python -m ledgerline.plans.nightly <source_dir> <staging_root>``.

    Parameters come from the session configuration (``spark.ledgerline.as_of`` and friends). Returns 0
    on success and 1 on any failure, with the published tables left as they were.
    """
    from ledgerline.params import params_from_conf

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: nightly <source_dir> <staging_root>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.getOrCreate()
    try:
        counts = nightly_refresh(spark, Tables(spark, args[0]), args[1], params_from_conf(spark))
        for row in counts.collect():
            print(row.asDict())
        return 0
    except Exception as exc:
        print(f"nightly refresh failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
