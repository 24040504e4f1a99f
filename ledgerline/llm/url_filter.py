"""URL allow and block lists of any length, tested without a join by a cascade of Bloom filters.

The first filter of a cascade holds the listed keys. The second holds the keys of the corpus that pass
the first by mistake, the third the listed keys that pass the second, and so on until none is left. As
all keys that the corpus can ask for took part, the answers are exact for it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

#: A filter takes 2 bytes per key, in each task; hashes per key.
BITS_PER_KEY = 16
HASHES = 8


def url_host(url: str) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.col(url), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """From behind the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The places of each key in a filter, one column per hash."""
    first, second = first.view(np.uint64)[:, None], second.view(np.uint64)[:, None] | np.uint64(1)
    return ((first + np.arange(HASHES, dtype=np.uint64) * second) % np.uint64(bits)).astype(np.int64)


class Cascade:
    """The filters in order; even ones hold listed keys, odd ones others."""

    def __init__(self) -> None:
        self.filters: list[np.ndarray] = []

    def passes(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        held = self.filters[level]
        places = _places(first, second, len(held) * 8)
        return (held[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)

    def lists(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first filter that a key fails tells."""
        listed = np.full(len(first), len(self.filters) % 2 == 1)
        undecided = np.arange(len(first))
        for level in range(len(self.filters)):
            on = self.passes(level, first[undecided], second[undecided])
            listed[undecided[~on]] = level % 2 == 1
            undecided = undecided[on]
        return listed

    def add(self, keys: DataFrame, count: int) -> None:
        """Another filter with ``count`` keys. The bytes are put together by Spark."""
        size = max(64, -(-count * BITS_PER_KEY // 8))

        def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = _places(batch["first"].to_numpy(), batch["second"].to_numpy(), size * 8).ravel()
                yield pd.DataFrame({"byte": at >> 3, "bits": 1 << (at & 7)})

        marked = keys.select("first", "second").mapInPandas(places, "byte long, bits long").groupBy("byte").agg(
            F.bit_or("bits").alias("bits")).toPandas()
        held = np.zeros(size, np.uint8)
        held[marked["byte"].to_numpy(np.int64)] = marked["bits"]
        self.filters.append(held)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the keys of ``listed`` from all others in ``universe``; both have column ``key``."""
    def hashed(keys: DataFrame) -> DataFrame:
        return keys.select("key", F.xxhash64("key").alias("first"), F.xxhash64(F.lit(1), "key").alias("second"))

    cascade = Cascade()
    holds, others = saved(hashed(listed.distinct()), "listed"), hashed(universe)
    count = holds.count()
    while count:
        cascade.add(holds, count)
        level = len(cascade.filters) - 1

        def wrong(batches: Iterator[pd.DataFrame], level: int = level) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[cascade.passes(level, batch["first"].to_numpy(), batch["second"].to_numpy())]

        passing = others.mapInPandas(wrong, others.schema)
        # From then on only keys that went wrong before take part, and they are distinct.
        passing = passing.join(holds.select("key"), "key", "left_anti").distinct() if level == 0 else passing
        holds, others = saved(passing, f"passing{level}"), holds
        count = holds.count()
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains if the path starts with the rule's. The longest one wins (host and path together; the
    longer host, then block, if even). Without a rule, or with a null url, ``verdict`` is ``default``.
    """
    # Hosts have at most 127 labels and rules a few thousand characters: few different shapes. As one literal
    # they take one expression, however many lengths a list has.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    listed = F.from_json(F.lit(json.dumps([shape.asDict() for shape in shapes])), "array<struct<labels: int, chars: int>>")
    asked = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    labels, chars = F.size(F.split("host", r"\.")), F.length("path")

    def key(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"])
        return F.struct((F.length(host) + shape["chars"]).alias("chars"), F.length(host).alias("host_chars"),
                        F.concat(host, F.substring("path", F.lit(1), shape["chars"])).alias("key"))

    fitting = F.filter(listed, lambda shape: (shape["labels"] <= labels) & (shape["chars"] <= chars))
    asked = asked.withColumn("__keys", F.sort_array(F.transform(fitting, key), asc=False)["key"])
    universe = asked.select(F.explode("__keys").alias("key"))
    cascades = {verdict: build_cascade(rules.where(F.col("verdict") == verdict).select(
        F.concat("host", "path").alias("key")), universe) for verdict in ("block", "allow")}
    sent = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("block int, allow int")
    def first_listed(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        """The place of the first listed key in each row's keys; null if none is."""
        sizes = first.map(len).to_numpy()
        row, start = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        flat = [np.concatenate([np.zeros(0, np.int64), *column]).astype(np.int64) for column in (first, second)]
        out = {}
        for verdict, cascade in sent.value.items():
            at = np.flatnonzero(cascade.lists(*flat)) if cascade.filters else np.zeros(0, np.int64)
            rows, firsts = np.unique(row[at], return_index=True)
            found = pd.array([None] * len(sizes), dtype="Int32")
            found[rows] = (at[firsts] - start[rows]).astype(np.int32)
            out[verdict] = found
        return pd.DataFrame(out)

    judged = asked.withColumn("__at", first_listed(
        F.transform("__keys", lambda key: F.xxhash64(key)), F.transform("__keys", lambda key: F.xxhash64(F.lit(1), key))))
    block, allow = F.col("__at.block"), F.col("__at.allow")
    return judged.withColumns({
        "rule": F.get("__keys", F.least(block, allow)),
        "verdict": F.when(block.isNull() & allow.isNull(), default).when(
            allow.isNull() | (block <= allow), "block").otherwise("allow"),
    }).drop("__keys", "__at")
