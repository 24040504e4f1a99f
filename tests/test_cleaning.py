"""Cleaning rules on small made-up values, including the edge cases the staging types imply."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleaning import (
    clean_archived_col, clean_money_col, clean_rate_col, numeric_text_ok, parse_iso_text, parse_numeric_text,
    truncate_to_second,
)
from ledgerline.operators import cleaning

BOUND = Decimal("999999999999999.99")


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v")).alias("c")).collect()]


def test_money_examples(spark):
    got = _one(spark, [2.675, 2.665, 0.125, None, float("nan"), float("inf"), float("-inf"), 1e17, -1e17, 1e15,
                       999999999999999.9, 12.0], T.DoubleType(), clean_money_col)
    assert got == [Decimal("2.68"), Decimal("2.66"), Decimal("0.12"), None, None, BOUND, -BOUND, BOUND, -BOUND, BOUND,
                   Decimal("999999999999999.90"), Decimal("12.00")]


def test_money_decimals_clamp_on_magnitude(spark):
    dtype = T.DecimalType(38, 19)
    got = _one(spark, [Decimal("0.1234567890123456789"), Decimal("1234567890123456789.0")], dtype,
               lambda c: clean_money_col(c, dtype))
    assert got == [Decimal("0.12"), BOUND]
    wide = T.DecimalType(38, 0)
    assert _one(spark, [Decimal("123456789012345678901")], wide, lambda c: clean_money_col(c, wide)) == [BOUND]


def test_rate_examples(spark):
    got = _one(spark, [10000.0, 10001.0, 1e10, 9999.99995, -12000.5, 0.15555, float("nan"), None], T.DoubleType(),
               clean_rate_col)
    top = Decimal("9999.9999")
    assert got == [top, top, top, top, -top, Decimal("0.1556"), None, None]


def test_archived_rule_rounds_rates_to_cents(spark):
    got = _one(spark, [0.155, 0.145, 1e17, float("-inf")], T.DoubleType(), clean_archived_col)
    assert got == [Decimal("0.16"), Decimal("0.14"), Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")]


def test_numeric_text(spark):
    texts = [" 12 ", "1e3", "inf", "-Infinity", "nan", "1,250.75", "(35.00)", "$99.10", "1_000", "-", "NULL",
             "١٢", "1" * 26, "", "\t", None, "1d", "0x1p3", ".5", "5."]
    ok = _one(spark, texts, T.StringType(), numeric_text_ok)
    val = _one(spark, texts, T.StringType(), parse_numeric_text)
    assert ok == [True, True, True, True, True, False, False, False, False, False, False, False, False, None, None, None,
                  False, False, True, True]
    assert val[:5] == [Decimal("12.00"), Decimal("1000.00"), BOUND, -BOUND, None]
    assert all(v is None for v in val[5:18])
    assert val[18:] == [Decimal("0.50"), Decimal("5.00")]


def test_failed_columns_in_column_order(spark):
    df = spark.createDataFrame([("a", "x", "1", "$2"), ("b", None, "", " 3 ")],
                               "commission_adjustment_id string, commission_adjustment_net_billed string, "
                               "commission_adjustment_gross_commission string, commission_adjustment_sales_commission string")
    rows = {r[0]: r for r in cleaning.clean_numeric_text(df).collect()}
    assert rows["a"]["failed_columns"] == ["commission_adjustment_net_billed", "commission_adjustment_sales_commission"]
    assert rows["b"]["failed_columns"] == []
    assert rows["b"]["commission_adjustment_sales_commission"] == Decimal("3.00")


def test_timestamps_cut_toward_earlier_second(spark):
    df = spark.sql("SELECT timestamp_ntz'1969-12-31 23:59:59.5' AS t UNION ALL SELECT timestamp_ntz'2026-03-08 02:30:00.999999'"
                   " UNION ALL SELECT CAST(NULL AS TIMESTAMP_NTZ)")
    got = [r[0] for r in df.select(truncate_to_second(F.col("t"))).collect()]
    assert got == [dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2026, 3, 8, 2, 30, 0), None]


def test_iso_text(spark):
    texts = ["2023-05-01T10:30:00Z", "2023-05-01T10:30:00-05:00", "2023-05-01T10:30:00.123+0000", "2023-05-01 10:30:00",
             "TBD", "2023-02-30T00:00:00Z", "0000-00-00T00:00:00Z", "", None, "2023-05-01T25:00:00Z"]
    got = _one(spark, texts, T.StringType(), parse_iso_text)
    want = dt.datetime(2023, 5, 1, 10, 30)
    assert got == [want, want, want, want, None, None, None, None, None, None]


def test_capped_and_out_of_range_counts(spark):
    df = spark.createDataFrame([(10000.0, 1000.004), (10001.0, 1e17), (None, float("nan")), (1e10, float("inf"))],
                               "commission_item_split_rate double, commission_item_net_billed double")
    capped = {r[0]: r[1] for r in cleaning.capped_value_counts(df).collect()}
    assert capped == {"commission_item_split_rate": 2, "commission_item_net_billed": 2}
    profile = {r["column_name"]: r for r in cleaning.out_of_range_profile(df).collect()}
    assert profile["commission_item_split_rate"]["out_of_range"] == 3
    assert profile["commission_item_net_billed"]["out_of_range"] == 2
    assert profile["commission_item_net_billed"]["max_abs"] == float("inf")


def test_clean_table_keeps_text_and_types(spark, sf001):
    from ledgerline import jobs
    df = jobs.clean_table(spark, sf001)
    types = dict(df.dtypes)
    assert types["rep_key"] == "string" and types["commission_item_id"] == "string"
    assert types["commission_item_net_billed"] == "decimal(18,2)"
    assert types["commission_item_split_rate"] == "decimal(8,4)"
    assert types["commission_item_is_adjusted_rate"] == "boolean"
    assert types["commission_item_date_added"] == "timestamp_ntz"
    raw = spark.read.parquet(f"{sf001}/wh_commission_item.parquet")
    assert df.count() == raw.count()
    notes = df.select("commission_item_note_for_staff").exceptAll(raw.select("commission_item_note_for_staff")).count()
    assert notes == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=20))
def test_money_idempotent_and_bounded(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    once = df.select(clean_money_col(F.col("v")).alias("c"))
    twice = once.select("c", clean_money_col(F.col("c"), T.DecimalType(18, 2)).alias("cc"))
    for c, cc in twice.collect():
        assert c == cc
        assert c is None or -BOUND <= c <= BOUND


def test_transform_summary_matches_extracts_and_capped_counts(spark, sf01):
    from ledgerline.operators import extracts as extract_ops
    from ledgerline.params import params_from_conf
    from ledgerline.sources.warehouse import Tables

    t = Tables(spark, sf01)
    frames = extract_ops.warehouse_extracts(t, params_from_conf(spark))
    got = {r["table_name"]: tuple(r)[1:] for r in cleaning.transform_summary(frames).collect()}
    want = {}
    for name, df in frames.items():
        n = df.count()
        capped = sum(r["capped_values"] for r in cleaning.capped_value_counts(df).collect())
        want[name] = (n, n, 0, capped)
    assert got == want
