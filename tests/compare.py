"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "wh_run", "wh_rep", "wh_agency", "wh_account", "wh_product", "wh_supplier", "wh_adjustment_type",
    "wh_commission_item", "wh_referral_payment", "wh_commission_adjustment", "crm_pages", "etl_metrics",
]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("n",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, source_dir: str, sql: str, columns: list[str] | None = None):
    names, expected = duck_rows(source_dir, sql)
    cols = columns or spark_df.columns
    assert [c.lower() for c in cols] == [n.lower() for n in names], (cols, names)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        missing = list((b_exp - b_got).elements())[:5]
        extra = list((b_got - b_exp).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
