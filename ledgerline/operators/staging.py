"""Validation of staging inputs and the staged tables.

A staging target refuses rows whose amounts are not numbers, whose text is longer than its
column, or whose CRM Id repeats an Id already kept. Instead of letting the write fail, each row
gets a ``reject_reason`` and ``reject_column`` from the same frame, so accepted plus rejected rows
always equal the input. Duplicate Ids keep their latest version, found with a map-side partial
ranking in parts of each Id first, so a hot Id never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import ntz_literal
from ledgerline.operators.cleaning import clean_by_type, clean_to_staging
from ledgerline.operators.extracts import EXTRACT_BUILDERS, active_runs
from ledgerline.params import RunParams
from ledgerline.schemas import CRM_OBJECTS, LINEAGE_COLUMNS, crm_columns, staging_table_name, text_limit
from ledgerline.sources.crm import latest_version_key, records_by_object, selected_records
from ledgerline.sources.warehouse import Tables

RECORD_ID_COLUMN = {
    "commission_items": "commission_item_id",
    "referral_payments": "referral_payment_referral_id",
    "adjustment_items": "commission_adjustment_id",
}
#: Parts in which the versions of a CRM Id are ranked before their best ones meet.
PARTS_PER_ID = 64
REJECT_COLUMNS = ["table_name", "record_id", "reason", "column_name"]


@dataclass
class StagingInput:
    """One staging table's input: its validated rows and the names that describe it."""

    source: str
    extract: str
    columns: list[str]
    validated: DataFrame

    @property
    def table_name(self) -> str:
        return staging_table_name(self.source, self.extract)

    @property
    def id_column(self) -> str:
        """The column that names a row; of an extract that the configuration adds, its first one."""
        return RECORD_ID_COLUMN.get(self.extract, "Id" if self.source == "salesforce" else self.columns[0])


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first failing check, in staging column order."""
    expr = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def _length_checks(df: DataFrame, columns: list[str]) -> list[tuple[str, Column]]:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    checks = []
    for c in columns:
        limit = text_limit(c)
        if limit is not None and types.get(c) == "string":
            checks.append((c, F.coalesce(F.length(F.col(c)) > F.lit(limit), F.lit(False))))
    return checks


def validate(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``reject_reason`` and ``reject_column`` for bad numbers and over-long text."""
    bad_number = F.lit(None).cast("string")
    if "failed_columns" in df.columns:
        bad_number = F.when(F.size("failed_columns") > 0, F.col("failed_columns")[0])
    too_long = _first_failure(_length_checks(df, columns))
    return df.select(
        "*",
        F.when(bad_number.isNotNull(), F.lit("bad_number")).when(too_long.isNotNull(), F.lit("too_long"))
        .alias("reject_reason"),
        F.coalesce(bad_number, too_long).alias("reject_column"),
    )


def keep_latest_per_id(df: DataFrame, id_column: str = "Id") -> DataFrame:
    """Among rows that passed the other checks, reject all but the latest version of each Id.

    Versions order by parsed LastModifiedDate (NULL oldest), then fetched_at, page_id and
    record_index; the last one is kept.
    """
    passes = F.col("reject_reason").isNull()
    newest = [passes.desc(), latest_version_key().desc()]
    # The best of each part of an Id first, then the best of those: one pass, and no task ranks all rows of a hot Id.
    part = F.pmod(F.xxhash64("page_id", "record_index"), F.lit(PARTS_PER_ID))
    in_part = Window.partitionBy(id_column, "_part").orderBy(*newest)
    ranked = df.withColumn("_part", part).withColumn("_best", F.row_number().over(in_part) == 1)
    ranked = ranked.withColumn("_part", F.when(F.col("_best"), F.lit(-1)).otherwise(F.col("_part")))
    ranked = ranked.withColumn("_kept", F.col("_best") & (F.row_number().over(in_part) == 1))
    duplicate = passes & ~F.col("_kept")
    return ranked.select(
        *[c for c in df.columns if c not in ("reject_reason", "reject_column")],
        F.when(duplicate, F.lit("duplicate_key")).otherwise(F.col("reject_reason")).alias("reject_reason"),
        F.when(duplicate, F.lit(None).cast("string")).otherwise(F.col("reject_column")).alias("reject_column"),
    )


def warehouse_inputs(tables: Tables, params: RunParams) -> list[StagingInput]:
    """The three warehouse extracts of the active runs, cleaned to staging types and validated."""
    return inputs_of_runs(tables, active_runs(tables["wh_run"], params))


def input_of_runs(tables: Tables, runs: DataFrame, name: str) -> StagingInput:
    """One warehouse extract of the given runs, cleaned to staging types and validated."""
    extract = EXTRACT_BUILDERS[name](tables, runs)
    return StagingInput("redshift", name, extract.columns, validate(clean_to_staging(extract), extract.columns))


def inputs_of_runs(tables: Tables, runs: DataFrame) -> list[StagingInput]:
    """The three warehouse extracts of the given runs."""
    return [input_of_runs(tables, runs, name) for name in EXTRACT_BUILDERS]


def undeclared_inputs(extracts: dict[str, DataFrame]) -> list[StagingInput]:
    """Extracts without a declared staging schema: names and types decide the cleaning, every row is accepted."""
    passed = {name: F.lit(None).cast("string") for name in ("reject_reason", "reject_column")}
    return [StagingInput("redshift", name, extract.columns, clean_by_type(extract).withColumns(passed))
            for name, extract in extracts.items()]


def crm_inputs(pages: DataFrame, objects: list[str] = CRM_OBJECTS) -> list[StagingInput]:
    """The live CRM tables, validated, with repeated Ids resolved to their latest version. The pages are parsed once."""
    out = []
    for obj, records in records_by_object(pages, objects).items():
        live = records.where(F.col("is_deleted") == F.lit(False))
        out.append(StagingInput("salesforce", obj, crm_columns(obj), keep_latest_per_id(validate(live, crm_columns(obj)))))
    return out


def selected_crm_inputs(pages: DataFrame, queries: dict[str, tuple[str, list[str]]]) -> list[StagingInput]:
    """Live records of CRM queries that the configuration adds: name -> object and fields.

    They have no declared staging schema: only records without an Id and older versions of one are refused.
    """
    out = []
    for name, (obj, fields) in queries.items():
        live = selected_records(pages, obj, fields).where(F.col("is_deleted") == F.lit(False))
        no_id = F.col("Id").isNull()
        checked = live.withColumns({"reject_reason": F.when(no_id, F.lit("missing_key")), "reject_column": F.when(no_id, F.lit("Id"))})
        out.append(StagingInput("salesforce", name, fields, keep_latest_per_id(checked)))
    return out


def staging_inputs(tables: Tables, params: RunParams) -> list[StagingInput]:
    return warehouse_inputs(tables, params) + crm_inputs(tables["crm_pages"])


def with_lineage(df: DataFrame, params: RunParams) -> DataFrame:
    """Stamp the batch id and the load time (taken once per table) on every row."""
    return df.withColumns({
        "etl_batch_id": F.lit(params.batch_id),
        "extracted_at": ntz_literal(params.load_time),
    })


def accepted_rows(inp: StagingInput, params: RunParams) -> DataFrame:
    """The staged table: accepted rows with the declared columns and lineage."""
    ok = inp.validated.where(F.col("reject_reason").isNull()).select(*inp.columns)
    return with_lineage(ok, params).select(*inp.columns, *LINEAGE_COLUMNS)


def rejected_rows(inp: StagingInput) -> DataFrame:
    """The rows the target would refuse, with reason and first failing column."""
    return inp.validated.where(F.col("reject_reason").isNotNull()).select(
        F.lit(inp.table_name).alias("table_name"), F.col(inp.id_column).alias("record_id"),
        F.col("reject_reason").alias("reason"), F.col("reject_column").alias("column_name"),
    )


def staging_rejects(inputs: list[StagingInput]) -> DataFrame:
    frames = [rejected_rows(i) for i in inputs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_counts(inputs: list[StagingInput]) -> DataFrame:
    """Rows queried (before cleaning or validation) and rows inserted (accepted) per extract."""
    frames = []
    for inp in inputs:
        frames.append(inp.validated.agg(
            F.count(F.lit(1)).alias("rows_queried"),
            F.count_if(F.col("reject_reason").isNull()).alias("rows_inserted"),
        ).select(F.lit(inp.source).alias("source"), F.lit(inp.extract).alias("table_name"),
                 "rows_queried", "rows_inserted"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
