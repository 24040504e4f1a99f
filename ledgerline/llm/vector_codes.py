"""Compresses vectors to short codes: each part of a vector becomes the number of the nearest codebook entry.

The codebooks are learned by k-means over all vectors. From one round to the next few parts change their
entry, so each part keeps what spares it most of the search (Drake and Hamerly, "Accelerated k-means with
adaptive distance bounds", 2012): its next closest entries, a lower bound for the distance to each of them,
and one bound for all others. When the entries have moved, the bounds shrink by as much. A part nearer to its
entry than its bounds allow for any other keeps it; the rest are decided by distances in whole numbers. How many
entries are kept follows from how many were needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved
from ledgerline.llm.vectors import matrix, products

STATE = "code binary, near binary, bounds binary, error long"
#: Bounds are kept in 16 bits, rounded down by this factor.
ROUNDED_DOWN = 1 - 2.0 ** -10


def nearest_entries(part: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row the ``keep`` + 1 nearest entries, ties by number, and the distances of these and of the next one."""
    squares = [(side.astype(np.int64) ** 2).sum(axis=1) for side in (part, book)]
    crossed = products(part, book, float(np.sqrt(squares[0].max(initial=0) * float(squares[1].max())))).astype(np.int64)
    apart = squares[0][:, None] - 2 * crossed + squares[1][None, :]
    order = np.argsort(apart, axis=1, kind="stable")[:, :keep + 2]
    apart = np.sqrt(np.take_along_axis(apart, order, axis=1))
    return order[:, :keep + 1], np.pad(apart, [(0, 0), (0, keep + 2 - apart.shape[1])], constant_values=np.inf)


def reassign(part: np.ndarray, book: np.ndarray, moved: np.ndarray, known: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Brings the entries ``known`` (own one first) and their bounds up to date; returns how many bounds each row needed."""
    bounds[:, :-1] -= moved[known[:, 1:]]
    bounds[:, -1] -= moved.max()
    bounds[:] = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]
    own = np.sqrt(((part - book[known[:, 0]]).astype(np.int64) ** 2).sum(axis=1))
    needed = (own[:, None] >= bounds).sum(axis=1)

    lost = needed == bounds.shape[1]
    if lost.any():
        known[lost], apart = nearest_entries(part[lost], book, known.shape[1] - 1)
        bounds[lost] = apart[:, 1:]
    unsure = np.flatnonzero((needed > 0) & ~lost)
    apart = ((part[unsure, None] - book[known[unsure]]).astype(np.int64) ** 2).sum(axis=2)
    order = np.lexsort((known[unsure], apart))
    known[unsure] = np.take_along_axis(known[unsure], order, axis=1)
    bounds[unsure, :-1] = np.sqrt(np.take_along_axis(apart, order, axis=1))[:, 1:]
    return needed


def _assigner(books: np.ndarray, before: np.ndarray | None):
    """A function of vectors and their state that finds the nearest entries of all parts."""
    parts, entries, width = books.shape
    moved = None if before is None else np.sqrt(((books - before).astype(np.float64) ** 2).sum(axis=2))

    def assign(vectors: np.ndarray, known: np.ndarray | None, bounds: np.ndarray | None) -> pd.DataFrame:
        cut = vectors.reshape(len(vectors), parts, width).astype(np.int64)
        if known is None:
            keep = min(entries - 1, max(2, entries // 8))
            found = [nearest_entries(cut[:, at], books[at], keep) for at in range(parts)]
            known, bounds = np.stack([near for near, _ in found], axis=1), np.stack([apart[:, 1:] for _, apart in found], axis=1)
        else:
            needed = [reassign(cut[:, at], books[at], moved[at], known[:, at], bounds[:, at]) for at in range(parts)]
            # Keep as many as nearly all parts needed. What goes is covered by the last bound.
            keep = min(known.shape[2] - 1, max(2, int(np.quantile(needed, 0.99))))
            bounds = np.concatenate([bounds[:, :, :keep], bounds[:, :, keep:].min(axis=2, keepdims=True)], axis=2)
            known = known[:, :, :keep + 1]
        own = books[np.arange(parts), known[:, :, 0]]
        rounded = (np.clip(bounds, 0, 60_000) * ROUNDED_DOWN).astype(np.float16)
        return pd.DataFrame({
            "code": [row.tobytes() for row in known[:, :, 0].astype(np.uint8)],
            "near": [row.tobytes() for row in known[:, :, 1:].astype(np.uint8)],
            "bounds": [row.tobytes() for row in rounded], "error": ((cut - own) ** 2).sum(axis=(1, 2))})

    @F.pandas_udf(STATE)
    def first(vector: pd.Series) -> pd.DataFrame:
        return assign(matrix(vector), None, None)

    @F.pandas_udf(STATE)
    def later(vector: pd.Series, state: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, at in vector.groupby(state["near"].map(len)).indices.items():  # rows that keep equally many entries
            code, near, bounds = (np.frombuffer(b"".join(state[name].iloc[at]), kind).reshape(len(at), parts, -1)
                                  for name, kind in (("code", np.uint8), ("near", np.uint8), ("bounds", np.float16)))
            known = np.concatenate([code, near], axis=2).astype(np.int64)
            out.append(assign(matrix(vector.iloc[at]), known, bounds.astype(np.float64)).set_index(at))
        return pd.concat(out).sort_index() if out else assign(np.zeros((0, parts * width)), None, None)

    return first if before is None else later


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def add(batches):
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            code = np.frombuffer(b"".join(batch["code"]), np.uint8).reshape(-1, parts)
            slot = (code + np.arange(parts) * entries).reshape(-1)
            np.add.at(total, slot, matrix(batch["vector"]).reshape(-1, width))
            count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pd.DataFrame({"slot": used, "n": count[used], "total": list(total[used])})

    sums = coded.select("vector", "state.code").mapInPandas(add, "slot long, n long, total array<long>").groupBy("slot").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(at))) for at in range(width))).alias("total")).toPandas()
    learned = books.reshape(-1, width).copy()
    if len(sums):
        learned[sums["slot"]] = matrix(sums["total"]) // sums["n"].to_numpy()[:, None]
    return learned.reshape(books.shape)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, vec_id: str = "vec_id",
                   vector: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """All rows of ``vectors`` with ``code`` (one byte for each part) and ``error`` (its squared distance), and the codebooks.

    Vectors are arrays of whole numbers. The codebooks start from the vectors with the smallest ids and have
    the shape (parts, entries, components of a part). Ties go to the entry with the lower number. Rows without a
    vector, or with another number of components than the first, have no code; rows without an id have one.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    sized = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).select(vec_id, F.col(vector).alias("vector"))
    first = sized.orderBy(vec_id, "vector").limit(entries).toPandas()["vector"]
    size = len(first[0]) if len(first) else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    first = first[first.map(len) == size]
    if not len(first):
        empty = vectors.withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
        return empty, np.zeros((parts, 0, size // parts), np.int64)
    books, before = matrix(first).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2), None

    fits = F.coalesce(F.size(vector) == size, F.lit(False))
    others = [name for name in vectors.columns if name not in (vector, "code", "error")]
    coded = vectors.where(fits).select(F.struct(*others).alias("row"), F.col(vector).alias("vector"))
    for at in range(rounds + 1):
        state = _assigner(books, before)("vector", *(["state"] if at else []))
        coded = saved(coded.withColumn("state", state), f"codes_{at}")
        if at < rounds:
            before, books = books, _means(coded, books)
    done = coded.select(F.col("vector").alias(vector), *(F.col("row")[name].alias(name) for name in others), "state.code", "state.error")
    done = done.unionByName(vectors.where(~fits).select(vector, *others), allowMissingColumns=True)
    return done.select(*(name for name in vectors.columns if name not in ("code", "error")), "code", "error"), books
