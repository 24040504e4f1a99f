"""Finds for each asked vector the vectors with the largest inner products, exactly.

The vectors are ordered by length and searched in buckets, the longest first. What a query has found so
far gives the least score that can still matter. Divided by both lengths, it is the cosine that a vector
of the bucket needs (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", 2015):

* over 1, the query skips the bucket;
* close to 1, only vectors near the query in its largest coordinates can reach it (coordinate pruning);
* else, only vectors that are long enough (length pruning).

The products of all that remain are computed in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved
from ledgerline.llm.vectors import matrix, products

#: Components of the queries that are searched for at once and sent to every executor (32 MB).
QUERY_VALUES = 1 << 23
#: From this cosine on, coordinates prune more than lengths.
COORDINATES_FROM = 0.9
#: Coordinates looked at.
FOCUS = 4
#: Shares of the vectors, the longest first, after which the queries' least scores are brought together.
ROUNDS = (1 / 64, 1 / 8, 1)
#: Products computed at once in a task.
PRODUCTS = 1 << 22
#: Least score of a query that has not found enough yet.
NONE = -(1 << 62)
#: Allows for rounding where a vector is ruled out by floating-point numbers.
SLACK = 1e-6


class Bucket:
    """Vectors of about the same length, the longest first."""

    def __init__(self, rows: pd.DataFrame, k: int):
        values = matrix(rows["vector"])
        # Only the first copies of a vector can be among the best.
        copy = pd.Series([value.tobytes() for value in values]).to_frame("of").assign(id=rows["id"].to_numpy())
        first = copy.sort_values("id").groupby("of").cumcount().sort_index().to_numpy() <= k
        lengths = rows["length"].to_numpy()[first]
        order = np.argsort(-lengths, kind="stable")
        self.values, self.lengths = values[first][order], lengths[order]
        self.rows, self.ids = rows["row"].to_numpy()[first][order], rows["id"].to_numpy()[first][order]
        self.unit = self.values / np.maximum(self.lengths, 1)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near(self, unit: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors whose coordinates allow this cosine with the unit vector, by its largest coordinates."""
        at = None
        for focus in np.argsort(-np.abs(unit))[:FOCUS].tolist():
            middle, spread = unit[focus] * cosine, math.sqrt(max(0.0, (1 - cosine ** 2) * (1 - unit[focus] ** 2))) + SLACK
            if at is None:
                if focus not in self.sorted:
                    order = np.argsort(self.unit[:, focus])
                    self.sorted[focus] = order, self.unit[order, focus]
                order, column = self.sorted[focus]
                at = order[np.searchsorted(column, middle - spread):np.searchsorted(column, middle + spread, "right")]
            else:
                at = at[np.abs(self.unit[at, focus] - middle) <= spread]
        return at


def search_bucket(queries: pd.DataFrame, values: np.ndarray, least: np.ndarray, bucket: Bucket, k: int) -> pd.DataFrame:
    """The best ``k`` of the bucket for each query, as far as they reach its least score, which is raised by them."""
    rows, lengths = queries["row"].to_numpy(), np.maximum(queries["length"].to_numpy(), 1)
    needed = least / lengths * (1 - SLACK)  # the length that a vector must have at least
    cosine = needed / max(bucket.lengths[0], 1)
    found = [(np.zeros(0, np.int64),) * 3]

    def verify(asked: np.ndarray, among: np.ndarray) -> None:
        scores = products(values[asked], bucket.values[among], lengths[asked].max() * bucket.lengths[0])
        floor = least[asked]
        if len(among) > k + 1 and np.count_nonzero(scores >= floor[:, None]) > 4 * k * len(asked):
            # One more than wanted, as the query itself may be among them.
            floor = np.maximum(floor, np.partition(scores, -k - 1, axis=1)[:, -k - 1].astype(np.int64))
        query, at = np.nonzero(scores >= floor[:, None])
        found.append((asked[query], among[at], scores[query, at].astype(np.int64)))

    for one in np.flatnonzero((cosine >= COORDINATES_FROM) & (cosine <= 1)):
        verify(np.array([one]), bucket.near(values[one] / lengths[one], cosine[one]))
    others = np.flatnonzero(cosine < COORDINATES_FROM)
    others = others[np.argsort(-needed[others], kind="stable")]
    for asked in np.array_split(others, max(1, len(others) * len(bucket.ids) // PRODUCTS)):
        if len(asked):
            verify(asked, np.flatnonzero(bucket.lengths >= needed[asked].min()))

    at, hit, score = (np.concatenate(part) for part in zip(*found, strict=True))
    best = pd.DataFrame({"at": at, "row": rows[at], "vec_id": bucket.ids[hit], "score": score})[bucket.rows[hit] != rows[at]]
    best = best.sort_values(["at", "score", "vec_id"], ascending=[True, False, True]).groupby("at").head(k)
    full = best[best.groupby("at").cumcount() == k - 1]
    least[full["at"]] = np.maximum(least[full["at"]], full["score"])
    return best[["row", "vec_id", "score"]]


def _searcher(queries: pd.DataFrame, k: int):
    by_size = {size: (some, matrix(some["vector"])) for size, some in queries.groupby(queries["vector"].map(len))}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = {size: some["least"].to_numpy().copy() for size, (some, _) in by_size.items()}
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                if size in by_size:
                    yield search_bucket(*by_size[size], least[size], Bucket(rows, k), k)
    return search


def top_products(vectors: DataFrame, asked: str, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` best rows for each row that meets the condition ``asked``: ``query_id, rank, vec_id, score``.

    Vectors are arrays of whole numbers. All rows but the query's own are searched; ties go to the smaller
    id. Rows without a vector or an id take no part. A row that repeats another is a row of its own, both as a
    query and as a result. Only vectors with as many components as the query are compared with it.
    """
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), length.alias("length"),
                          F.expr(asked).alias("asked")).where("id is not null and length is not null")
    ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"))
    ordered = saved(ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "by_length")

    queries = ordered.where("asked")
    parts, values = ordered.agg(F.max("part") + 1, F.sum(F.when(F.col("asked"), F.size("vector") + 1))).first()
    ends = sorted({math.ceil((parts or 0) * share) for share in ROUNDS})
    blocks = math.ceil((values or 0) / QUERY_VALUES)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    results = [ordered.sparkSession.createDataFrame([], "row long, vec_id long, score long, rank int")]
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "vector", "length").toPandas()
        best = results[0]
        for start, end in zip([0, *ends], ends, strict=False):
            least = best.where(F.col("rank") == k).select("row", F.col("score").alias("least")).toPandas()
            known = some.merge(least, "left", "row").fillna({"least": NONE}).astype({"least": np.int64})
            found = ordered.where(F.col("part").between(start, end - 1)).select("row", "id", "vector", "length").mapInPandas(
                _searcher(known, k), "row long, vec_id long, score long")
            ranked = best.drop("rank").union(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            best = saved(ranked, "best")
        results.append(best)
    while len(results) > 1:  # a balanced tree of unions, as there may be many blocks
        results = [a.union(b) for a, b in zip(results[::2], results[1::2], strict=False)] + results[len(results) // 2 * 2:]
    ids = queries.select("row", F.col("id").alias("query_id"))
    return results[0].join(ids, "row").select("query_id", "rank", "vec_id", "score")
