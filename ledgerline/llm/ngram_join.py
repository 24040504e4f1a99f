"""Finds all documents that share most of their word n-grams (MinHash banding).

Similarity is the Jaccard index of the two sets of word n-grams, in lower case. Documents with equal
sets form one class, and only one document of each class goes on. Documents whose signatures agree in
a whole band meet in a bucket; each pair is verified on the full sets in the first band it shares.

Nowhere is a row made per pair: a task returns, for each document, how many others it is linked to and
the smallest document it hangs together with. Large buckets are cut into blocks, and each two blocks
meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup, saved
from ledgerline.llm.words import mixed, windows, word_hashes
from ledgerline.operators.graph import connected_components

#: Signatures have at most this many hashes.
MOST_HASHES = 128
#: Documents of a bucket that are compared with each other at once.
BLOCK = 128


def choose_bands(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band: the most rows that still find ``recall`` of the pairs at ``similarity``."""
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= MOST_HASHES:
            return bands, rows
    raise ValueError(f"{MOST_HASHES} hashes can't find {recall} of the pairs at {similarity}")


def ngram_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the word n-grams. A shorter text is a single n-gram; one without words has none."""
    words = (text or "").lower().split()
    return np.unique(windows(word_hashes(words), min(width, len(words)))) if words else np.zeros(0, np.uint64)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    random = np.random.default_rng(0)
    factor = random.integers(1 << 62, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 4096):
        least = np.minimum(least, (grams[start:start + 4096, None] * factor).min(axis=0))
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for column in mixed(least).reshape(bands, rows).T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def _signed(values) -> np.ndarray:
    return np.asarray(values, np.uint64).view(np.int64)


def signatures(docs: DataFrame, doc_id: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, number and two sums of the n-gram hashes (equal for equal sets), and the band hashes."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, body in zip(batch["id"], batch["text"], strict=True):
                grams = ngram_set(body, width)
                sums = _signed([grams.sum(dtype=np.uint64), mixed(grams).sum(dtype=np.uint64)])
                out.append((key, len(grams), *sums, band_hashes(grams, bands, rows).view(np.int64) if len(grams) else []))
            yield pd.DataFrame(out, columns=["id", "grams", "sum1", "sum2", "bands"])

    rows_in = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return rows_in.mapInPandas(sign, "id long, grams long, sum1 long, sum2 long, bands array<long>")


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one cell after another, from batches sorted by cell."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cell = batch["cell"].to_numpy()
        ends = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        for start, end in zip([0, *ends], ends, strict=False):
            yield batch.iloc[start:end]
        rest = batch.iloc[ends[-1]:] if len(ends) else batch
    if rest is not None and len(rest):
        yield rest


def _pairs(cell: pd.DataFrame) -> np.ndarray:
    """Which rows of a cell are to be compared: those that share its band, and none before it."""
    band, own, bands = cell["band"].iloc[0], cell["block"].to_numpy(), np.stack(cell["bands"].to_numpy())
    meet = bands[:, None, band] == bands[None, :, band]
    for earlier in range(band):
        meet &= bands[:, None, earlier] != bands[None, :, earlier]
    if cell["mixed"].iloc[0]:
        meet &= own[:, None] != own[None, :]
    np.fill_diagonal(meet, False)
    return meet


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, step = np.zeros((len(sets), len(sets)), np.float64), 4096
    for start in range(0, int(column[-1]) + 1, step):
        low, high = np.searchsorted(column, [start, start + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        total += has @ has.T
    return total


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that have something to be compared with in their cell."""
    found, size = [], 0
    for cell in _cells(batches):
        if len(cell) > 1 and (busy := _pairs(cell).any(axis=1)).any():
            found.append(cell[busy])
            size += int(busy.sum())
        if size > 5000:
            yield pd.concat(found)
            found, size = [], 0
    if found:
        yield pd.concat(found)


def _verifier(width: int, similarity: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _cells(batches):
            sets = [ngram_set(body, width) for body in cell["text"]]
            # Another row may have the same id: only the text that stands for the class counts, and once.
            meant = _signed([grams.sum(dtype=np.uint64) for grams in sets]) == cell["sum1"].to_numpy()
            meant &= ~cell["id"].where(meant).duplicated().to_numpy()
            cell, sets = cell[meant], [grams for grams, right in zip(sets, meant, strict=True) if right]
            if len(sets) < 2:
                continue
            sizes, both = np.array([len(x) for x in sets]), shared_grams(sets)
            linked = _pairs(cell) & (both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-9)
            if linked.any():
                ids, hub = cell["id"].to_numpy(), cell["id"].to_numpy().copy()
                while (lower := np.minimum(hub, np.where(linked, hub[None, :], np.iinfo(np.int64).max).min(axis=1))).tolist() != hub.tolist():
                    hub = lower
                some, first = linked.any(axis=1), np.where(linked, ids[None, :], np.iinfo(np.int64).max).min(axis=1)
                yield pd.DataFrame({"id": ids[some], "hub": hub[some], "first": first[some],
                                    "links": (linked @ cell["copies"].to_numpy())[some]})
    return verify


#: Equal for equal sets of n-grams.
ALIKE = ["grams", "sum1", "sum2"]


def find_links(docs: DataFrame, doc_id: str, text: str, width: int, similarity: float, recall: float) -> tuple[DataFrame, ...]:
    """Signatures of all documents, classes of those with equal sets, and links between the first of each class.

    A link row holds, for one document in one bucket, the smallest document it hangs together with (``hub``), the
    smallest it is linked to (``first``), and to how many documents it is linked.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = saved(signatures(docs, doc_id, text, width, bands, rows), "signatures")
    classes = saved(signed.where("grams > 0").groupBy(ALIKE).agg(
        F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "classes")

    members = classes.select(F.col("copy_of").alias("id"), "sum1", "copies", "bands", F.posexplode("bands").alias("band", "hash"))
    crowded = lookup(members.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "crowded")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = members.join(crowded, "hash").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.select(
        F.xxhash64("hash", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        (F.col("block") != F.col("other")).alias("mixed"), "block", "band", "id", "sum1", "copies", "bands")
    busy = placed.repartition("cell").sortWithinPartitions("cell").mapInPandas(_candidates, placed.schema)

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    busy = lookup(busy, "candidates")
    verified = texts.join(busy, "id").repartition("cell").sortWithinPartitions("cell").mapInPandas(
        _verifier(width, similarity), "id long, hub long, first long, links long")
    return signed, classes, saved(verified, "links")


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                 similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document id with what it is similar to.

    * ``class_id``: the smallest id among the documents it hangs together with through links;
    * ``copy_of``: the smallest id with the same set of n-grams;
    * ``n_links``: the number of documents with at least the given similarity, copies included.

    Null, empty or blank texts have no n-grams and no links. Rows that repeat an id are links of it if
    their texts are similar. Rows without an id are left out, as nothing can name them; ids are whole numbers.
    """
    signed, classes, links = find_links(docs, doc_id, text, width, similarity, recall)
    groups = connected_components(links.select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    linked = saved(groups.join(counts, groups["node"] == counts["id"]).select("node", "label", "links"), "linked")
    known = lookup(classes.select(*ALIKE, "copy_of", "copies").join(
        linked, F.col("copy_of") == F.col("node"), "left").where("copies > 1 or label is not null"), "known")
    found = signed.select("id", *ALIKE).join(known, ALIKE, "left")
    return found.select(
        F.col("id").alias(doc_id), F.coalesce("label", "copy_of", "id").alias("class_id"),
        F.coalesce("copy_of", "id").alias("copy_of"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, similarity: float = 0.8,
                 recall: float = 0.999) -> DataFrame:
    """Rows of ``docs`` of which no two are similar, such that every row left out is similar to one that stays.

    A row stays if it is similar to none before it, and those similar to it go. Rows whose similar ones before them
    have all gone are judged again, beside the rows that stay. Rows are told apart by a number of their own, whatever
    their ids; those without an id come last. Null, empty and blank texts are similar to nothing and stay.
    """
    nameless = F.col(doc_id).isNull()
    number = F.monotonically_increasing_id() + F.when(nameless, 1 << 62).otherwise(0)
    rows = saved(docs.withColumn("__row", number), "numbered")
    asked, dropped = rows.select(F.col("__row").alias("key"), F.col("__row").alias("id"), F.col(text).alias("text")), []
    while True:
        signed, classes, links = find_links(asked, "id", "text", width, similarity, recall)
        first = lookup(links.groupBy("id").agg(F.min("first").alias("first")), "first")
        known = lookup(classes.join(first, F.col("copy_of") == F.col("id"), "left").where("copies > 1 or first is not null").select(
            *ALIKE, "copy_of", "first"), "known")
        found = saved(signed.select("id", *ALIKE).join(known, ALIKE).select("id", "copy_of", "first"), "found")
        stays = (F.col("id") == F.col("copy_of")) & F.coalesce(F.col("id") < F.col("first"), F.lit(True))
        heads = lookup(found.where(stays).select(F.col("id").alias("head")), "heads")
        judged = found.join(heads, F.col("first") == F.col("head"), "left").select("id", F.when(stays, "stays").when(
            (F.col("id") != F.col("copy_of")) | F.col("head").isNotNull(), "goes").otherwise("open").alias("fate"))
        judged = saved(asked.select("key", "id").join(lookup(judged, "judged"), "id"), "fates")
        dropped.append(judged.where("fate = 'goes'").select("key"))
        if judged.where("fate = 'open'").isEmpty():
            break
        # Rows that stay come first, so that whatever is similar to one of them goes.
        again = [rows.join(lookup(judged.where(F.col("fate") == fate).select("key"), fate), F.col("__row") == F.col("key"))
                 for fate in ("stays", "open")]
        again = again[0].union(again[1].orderBy(nameless, F.xxhash64("key")))
        asked = saved(again.select("key", F.monotonically_increasing_id().alias("id"), F.col(text).alias("text")), "again")
    gone = lookup(reduce(DataFrame.union, dropped).withColumnRenamed("key", "__row"), "gone")
    return rows.join(gone, "__row", "left_anti").select(docs.columns)
