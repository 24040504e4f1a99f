"""Deals documents to shards in a shuffled order that can be computed again.

Documents get global row numbers, and a Feistel network permutes them. The permuted number gives
shard and slot: shards differ by one row at most, and slots have no gaps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup, saved

#: Rounds of the network, and the most steps of a cycle walk (see :func:`permuted`).
ROUNDS = 6
WALK = 32
#: Rows are numbered in buckets of about this many, in 512 buckets at least.
BUCKET_ROWS = 500_000


def number_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", number: str = "row_number") -> tuple[DataFrame, int]:
    """``docs`` with the column ``number`` (from 0, without gaps), and the number of rows.

    The order follows a hash of id and text, so it does not depend on how the input is partitioned.
    Identical rows are interchangeable. Buckets are numbered side by side: each starts after the
    counted rows of those before it.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    total = docs.count()
    buckets = max(512, total // BUCKET_ROWS)
    keyed = docs.withColumns({"__key": key}).withColumn("__bucket", F.pmod("__key", F.lit(buckets)).cast("int"))
    counts = saved(keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__rows")), "buckets")
    # One row per bucket.
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = lookup(counts.select("__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")), "starts")
    within = F.row_number().over(Window.partitionBy("__bucket").orderBy("__key", doc_id)) - 1
    numbered = keyed.withColumn("__at", within).join(starts, "__bucket")
    return numbered.withColumn(number, F.col("__start") + F.col("__at")).drop(
        "__key", "__bucket", "__start", "__at"), total


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """A reproducible permutation of 0 ... ``total`` - 1.

    The network works on pairs (left, right) of a grid of ``wide`` x ``high`` cells, which has fewer
    than ``wide`` cells too many. A number that lands on one of them walks on until it is inside. For
    up to 1,000 rows ``WALK`` steps always suffice; beyond that a longer walk has a probability
    below 30 to the power -32.
    """
    wide = max(1, math.isqrt(max(total - 1, 0)) + 1)
    high = max(1, -(-total // wide))

    def mixed(value: Column, turn: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), turn, value), F.lit(size))

    def turned(pair: Column, turn: Column) -> Column:
        left, right = pair["left"], pair["right"]
        return F.when(turn % 2 == 0, F.struct(((left + mixed(right, turn, wide)) % wide).alias("left"), right.alias("right"))
                      ).otherwise(F.struct(left.alias("left"), ((right + mixed(left, turn, high)) % high).alias("right")))

    def network(value: Column) -> Column:
        start = F.struct((value % wide).alias("left"), F.floor(value / wide).cast("long").alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned,
                           lambda pair: pair["right"] * wide + pair["left"])

    return F.aggregate(F.sequence(F.lit(0), F.lit(WALK)), number.cast("long"),
                       lambda value, step: F.when((step == 0) | (value >= total), network(value)).otherwise(value))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``shard`` (0 ... ``shards`` - 1) and ``slot`` (from 0 in each shard).

    Nulls and repeated rows get places like any other row; an empty table gives an empty result.
    """
    numbered, total = number_rows(docs, doc_id, text, "__number")
    placed = numbered.withColumn("__place", permuted(F.col("__number"), total, seed))
    return placed.withColumns({
        "shard": (F.col("__place") % shards).cast("int"),
        "slot": F.floor(F.col("__place") / shards).cast("long"),
    }).drop("__place", "__number")
