"""Table-level cleaning jobs and their profiles.

The staging schema decides each column's rule once per table (not per value): keys become their
decimal text, money becomes decimal(18,2), rates decimal(8,4), timestamps are cut to the second
and text is left exactly as it is. The result is one generated ``select``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import duck as _duck
from ledgerline.functions.cleaning import (
    MONEY_BOUND, RATE_BOUND, clean_archived_col, clean_money_col, clean_rate_col, numeric_text_ok,
    parse_iso_text, parse_numeric_text, truncate_to_second,
)
from ledgerline.schemas import ADJUSTMENT_AMOUNT_COLUMNS, ITEM_MONEY_COLUMNS, ITEM_RATE_COLUMNS, ITEM_RAW_COLUMN
from ledgerline.sources.crm import page_records

MONEY_COLUMNS = [*ITEM_MONEY_COLUMNS, ITEM_RAW_COLUMN, "referral_payment_amount"]
RATE_COLUMNS = list(ITEM_RATE_COLUMNS)
KEY_COLUMNS = {
    "rep_key", "account_key", "run_key", "account_group_key", "product_key", "supplier_key", "agency_key",
    "commission_adjustment_type_key", "referral_agency_key", "commission_rep_key", "pay_to_agency_key",
}


def staging_rule(name: str, dtype: T.DataType) -> str:
    """Which cleaning rule the staging schema gives a column: key, money, rate, numeric_text,
    timestamp or keep. Names alone never override the declared type of a text or flag column."""
    if name in KEY_COLUMNS:
        return "key"
    if name in MONEY_COLUMNS:
        return "money"
    if name in RATE_COLUMNS:
        return "rate"
    if name in ADJUSTMENT_AMOUNT_COLUMNS:
        return "numeric_text"
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return "keep"


def cleaned_column(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    rule = staging_rule(name, dtype)
    if rule == "key":
        return col.cast("string").alias(name)
    if rule == "money":
        return clean_money_col(col, dtype).alias(name)
    if rule == "rate":
        return clean_rate_col(col, dtype).alias(name)
    if rule == "numeric_text":
        return parse_numeric_text(col).alias(name)
    if rule == "timestamp":
        return truncate_to_second(col).alias(name)
    return col


def clean_to_staging(df: DataFrame) -> DataFrame:
    """Clean every column of a table into its staging type, keeping names and order.

    Adjustment text amounts that are not numbers are listed in ``failed_columns`` (in column
    order) when the table has any.
    """
    fields = df.schema.fields
    cols = [cleaned_column(f.name, f.dataType) for f in fields]
    amounts = [f.name for f in fields if staging_rule(f.name, f.dataType) == "numeric_text"]
    if amounts:
        cols.append(failed_columns(amounts).alias("failed_columns"))
    return df.select(*cols)


def clean_by_type(df: DataFrame) -> DataFrame:
    """Clean a table that has no declared staging schema, keeping names and order.

    Fractional numbers become rates if ``rate`` or ``split`` is a word of their name, else money; timestamps
    are cut to the second; keys, ids and all other columns stay as they are.
    """
    def cleaned(name: str, dtype: T.DataType) -> Column:
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            clean = clean_rate_col if {"rate", "split"} & set(name.lower().split("_")) else clean_money_col
            return clean(F.col(name), dtype).alias(name)
        if isinstance(dtype, T.TimestampNTZType):
            return truncate_to_second(F.col(name)).alias(name)
        return F.col(name)
    return df.select(*[cleaned(f.name, f.dataType) for f in df.schema.fields])


def failed_columns(amounts: list[str]) -> Column:
    """Names of the text amounts that are present but not numbers, in column order."""
    flags = [F.when(numeric_text_ok(F.col(c)) == F.lit(False), F.lit(c)) for c in amounts]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def clean_money(item: DataFrame) -> DataFrame:
    """Every money value of the items cleaned to decimal(18,2)."""
    types = dict((f.name, f.dataType) for f in item.schema.fields)
    return item.select(
        "commission_item_id",
        *[clean_money_col(F.col(c), types[c]).alias(c) for c in [*ITEM_MONEY_COLUMNS, ITEM_RAW_COLUMN]],
    )


def clean_rates(item: DataFrame) -> DataFrame:
    """Rate and split values of the items cleaned to decimal(8,4)."""
    types = dict((f.name, f.dataType) for f in item.schema.fields)
    return item.select("commission_item_id", *[clean_rate_col(F.col(c), types[c]).alias(c) for c in ITEM_RATE_COLUMNS])


def clean_numeric_text(adjustment: DataFrame) -> DataFrame:
    """Adjustment text amounts parsed into money, with the names of those that are not numbers."""
    return adjustment.select(
        "commission_adjustment_id",
        *[parse_numeric_text(F.col(c)).alias(c) for c in ADJUSTMENT_AMOUNT_COLUMNS],
        failed_columns(ADJUSTMENT_AMOUNT_COLUMNS).alias("failed_columns"),
    )


def clean_timestamps(item: DataFrame, adjustment: DataFrame) -> DataFrame:
    """Warehouse timestamps cut to whole seconds, as staging datetime columns hold them."""
    items = item.select(
        F.lit("commission_item").alias("source_table"), F.col("commission_item_id").alias("record_id"),
        F.col("commission_item_date_added").alias("raw"),
    )
    adjustments = adjustment.select(
        F.lit("commission_adjustment").alias("source_table"), F.col("commission_adjustment_id").alias("record_id"),
        F.col("commission_adjustment_last_modified").alias("raw"),
    )
    both = items.unionByName(adjustments)
    return both.select("source_table", "record_id", "raw", truncate_to_second(F.col("raw")).alias("cleaned"))


def clean_iso_text(pages: DataFrame) -> DataFrame:
    """CRM CreatedDate and LastModifiedDate text parsed into wall-clock timestamps."""
    return page_records(pages).select(
        "page_id", "record_index", "record_id",
        parse_iso_text(F.col("created_text")).alias("created"),
        parse_iso_text(F.col("modified_text")).alias("modified"),
    )


def clean_table(item: DataFrame) -> DataFrame:
    """The raw item table cleaned column by column into the staging types."""
    return clean_to_staging(item)


def archived_number_cleaning(item: DataFrame) -> DataFrame:
    """The archived rule: every double or decimal column clamped to 16 integer digits, 2 places."""
    numeric = [f for f in item.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType))]
    return item.select("commission_item_id", *[clean_archived_col(F.col(f.name), f.dataType).alias(f.name) for f in numeric])


def _numeric_columns(df: DataFrame) -> list[tuple[str, T.DataType, str]]:
    out = []
    for f in df.schema.fields:
        if f.name in MONEY_COLUMNS:
            out.append((f.name, f.dataType, "money"))
        elif f.name in RATE_COLUMNS:
            out.append((f.name, f.dataType, "rate"))
    return out


def _capped(name: str, dtype: T.DataType, kind: str) -> Column:
    """True when |v| > 1,000 and cleaning changed the magnitude by more than 0.01."""
    col = F.col(name)
    cleaned = clean_money_col(col, dtype) if kind == "money" else clean_rate_col(col, dtype)
    if isinstance(dtype, T.DecimalType):
        change = F.abs(F.abs(col) - F.abs(cleaned))
        return (F.abs(col) > F.lit(Decimal(1000))) & (change > F.lit(Decimal("0.01")))
    v = col.cast("double")
    change = F.abs(F.abs(v) - F.abs(cleaned.cast("double")))
    return (F.abs(v) > F.lit(1000.0)) & (change > F.lit(0.01))


def capped_value_counts(df: DataFrame) -> DataFrame:
    """Per numeric column: values above 1,000 in magnitude that cleaning changed by more than 0.01."""
    cols = _numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name STRING, capped_values BIGINT")
    counts = df.agg(*[F.count_if(_capped(n, t, k)).alias(n) for n, t, k in cols])
    return counts.unpivot([], [n for n, _, _ in cols], "column_name", "capped_values")


def _beyond(name: str, dtype: T.DataType, limit: Decimal) -> Column:
    """True when |v| is greater than the limit; doubles compare on their shortest decimal form."""
    col = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return F.abs(col) > F.lit(limit)
    v = F.abs(col.cast("double"))
    exact = v.cast(T.DecimalType(38, 18)) > F.lit(limit)
    return ~F.isnan(v) & F.when(v >= F.lit(1e20), F.lit(True)).otherwise(exact)


def out_of_range_profile(df: DataFrame) -> DataFrame:
    """Per numeric column, before cleaning: values beyond the staging limit and the largest of them."""
    cols = _numeric_columns(df)
    aggs = []
    for n, t, k in cols:
        limit = MONEY_BOUND if k == "money" else RATE_BOUND
        beyond = _beyond(n, t, limit)
        aggs.append(F.struct(
            F.lit(n).alias("column_name"), F.lit(limit).cast("decimal(19,4)").alias("limit_value"),
            F.count_if(beyond).alias("out_of_range"),
            F.max(F.when(beyond, F.abs(F.col(n).cast("double")))).alias("max_abs"),
        ).alias(n))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[F.col(n) for n, _, _ in cols])).alias("p")).select("p.*")


def transform_summary(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per extract: rows into cleaning, rows out, rows skipped (none) and values capped."""
    frames = []
    for name, df in extracts.items():
        cols = _numeric_columns(df)
        capped = sum((F.count_if(_capped(n, t, k)) for n, t, k in cols), F.lit(0).cast("bigint"))
        frames.append(df.agg(F.count(F.lit(1)).alias("rows_in"), capped.alias("capped_values"))
                      .select(F.lit(name).alias("table_name"), "rows_in", F.col("rows_in").alias("rows_out"),
                              F.lit(0).cast("bigint").alias("rows_skipped"),
                              F.col("capped_values").cast("bigint").alias("capped_values")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# DuckDB statements of the cleaning jobs, over the landed tables; used by the tests.

CLEAN_MONEY_SQL = "SELECT commission_item_id, " + ", ".join(
    [f"{_duck.money(c)} AS {c}" for c in ITEM_MONEY_COLUMNS]
    + [f"{_duck.money(ITEM_RAW_COLUMN, decimal=True)} AS {ITEM_RAW_COLUMN}"]) + " FROM wh_commission_item"

CLEAN_RATES_SQL = "SELECT commission_item_id, " + ", ".join(
    f"{_duck.rate(c)} AS {c}" for c in ITEM_RATE_COLUMNS) + " FROM wh_commission_item"

CLEAN_NUMERIC_TEXT_SQL = "SELECT commission_adjustment_id, " + ", ".join(
    f"{_duck.numeric_text(c)} AS {c}" for c in ADJUSTMENT_AMOUNT_COLUMNS) + ", list_filter([" + ", ".join(
    f"CASE WHEN {_duck.numeric_ok(c)} = false THEN '{c}' END" for c in ADJUSTMENT_AMOUNT_COLUMNS
) + "], lambda x: x IS NOT NULL) AS failed_columns FROM wh_commission_adjustment"

CLEAN_TIMESTAMPS_SQL = """
SELECT 'commission_item' AS source_table, commission_item_id AS record_id, commission_item_date_added AS raw,
  date_trunc('second', commission_item_date_added) AS cleaned FROM wh_commission_item
UNION ALL
SELECT 'commission_adjustment', commission_adjustment_id, commission_adjustment_last_modified,
  date_trunc('second', commission_adjustment_last_modified) FROM wh_commission_adjustment
"""

ARCHIVED_NUMBER_CLEANING_SQL = "SELECT commission_item_id, " + ", ".join(
    [f"{_duck.money(c, bound='9999999999999999.99', limit='1e16')} AS {c}" for c in [*ITEM_MONEY_COLUMNS, *ITEM_RATE_COLUMNS]]
    + [f"{_duck.money(ITEM_RAW_COLUMN, decimal=True, bound='9999999999999999.99')} AS {ITEM_RAW_COLUMN}"]
) + " FROM wh_commission_item"
