"""Finds phrases whose words belong together: collocations such as "machine learning".

Every word begins one window: itself and the words that follow it in its piece of text, filled up with
nulls. Only these longest windows are counted. A roll-up over their columns sums the windows that begin
alike, which gives the number of occurrences of every shorter phrase, so none of them is listed on its own.

Most windows are rare and would only fill the shuffle. So runs of one to three words are counted by hash
before: a window ends ahead of the first run that is rare, as no frequent phrase goes on from there.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup, saved
from ledgerline.llm.words import mixed, word_hashes

#: No phrase goes beyond these.
PIECE_ENDS = b".,;:!?\n\x0b\f\r"
#: Language of rows that name none.
UNKNOWN = "und"
SCORE_SCALE = 2_000_000

#: Bytes of text that are split into words at once.
SLICE = 1 << 20
#: The filter of frequent runs has 2 ** 27 bits (16 MB) whatever the corpus holds. The more of them are set, the
#: fewer windows it cuts short; the counts are the same.
FILTER_BITS = 27
#: Bits of a run's hash that are counted. Runs that share them are taken for one, so none is missed.
COUNTED_BITS = 40
#: They are counted in pages of runs that differ in these last bits only: at most 16 million in a page.
REST_BITS = 24
#: Runs that a task counts before it hands them on.
RUNS_AT_ONCE = 1 << 21

_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + PIECE_ENDS + b"\t",
                         string.ascii_lowercase.encode() + b"\n" * len(PIECE_ENDS) + b" ")


def _word_runs(batch: pd.DataFrame) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Per language and slice of text: the distinct words, and the text as numbers of words, -1 between pieces."""
    part = batch["text"].str.len().cumsum() // SLICE
    for (lang, _), texts in batch["text"].groupby([batch["lang"], part], sort=False):
        data = "\n".join(texts).encode().translate(_PLAIN) + b"\n"
        start = 0
        while start < len(data):
            end = data.rfind(b"\n", start, start + SLICE) + 1 or data.index(b"\n", start) + 1
            tokens = compute.split_pattern(pa.array([data[start:end].replace(b"\n", b" \n ")]), " ").values.dictionary_encode()
            codes, words = tokens.indices.to_numpy(), tokens.dictionary.to_numpy(zero_copy_only=False)
            codes = codes[(words != b"")[codes]]
            yield lang, words, np.where((words == b"\n")[codes], -1, codes)
            start = end


def _runs(lang: str, words: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs of one, two and three words that begin at each place. Those over piece ends mean nothing."""
    one = mixed(word_hashes([word.decode() for word in words]) ^ word_hashes([lang]))[codes]
    two = mixed(one[:-1] * np.uint64(3) + one[1:])
    return [one, two, mixed(two[:-1] * np.uint64(5) + one[2:])]


def _frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which runs may be frequent: all that are, and few others."""
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def _packed(runs: list[np.ndarray]) -> pd.DataFrame:
    """The different runs with their counts, one row per page: 3 bytes for the rest of a hash, 4 for its count."""
    found, n = np.unique(np.concatenate(runs), return_counts=True)
    pages, starts = np.unique(found >> np.uint64(REST_BITS), return_index=True)
    rest, n = found.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes(), n.astype("<u4").tobytes()
    spans = list(zip(starts, [*starts[1:], len(found)], strict=True)) if len(found) else []
    return pd.DataFrame({"page": pages.astype(np.int64), "runs": [rest[3 * low:3 * high] for low, high in spans],
                         "n": [n[4 * low:4 * high] for low, high in spans]})


def _unpacked(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The runs and counts that :func:`_packed` put into the rows."""
    rest = np.frombuffer(b"".join(batch["runs"]), np.uint8).reshape(-1, 3)
    rest = np.pad(rest, ((0, 0), (0, 1))).view("<u4").ravel()
    pages = np.repeat(batch["page"].to_numpy(np.int64), batch["runs"].str.len() // 3)
    return pages << REST_BITS | rest, np.frombuffer(b"".join(batch["n"]), "<u4").astype(np.int64)


def _filter_pages(min_count: int):
    """Sums the runs of each page, from rows sorted by page, and gives the filter's bits for the frequent ones."""
    def bits_of(runs: np.ndarray) -> pd.DataFrame:
        pages, row = np.unique(runs >> REST_BITS, return_inverse=True)
        width = 1 << FILTER_BITS - COUNTED_BITS + REST_BITS
        bits = np.zeros((len(pages), width), bool)
        bits[row, runs >> COUNTED_BITS - FILTER_BITS & width - 1] = True
        return pd.DataFrame({"page": pages, "bits": [page.tobytes() for page in np.packbits(bits, axis=1, bitorder="little")]})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more, times = _unpacked(batch)
            runs, at = np.unique(np.concatenate([runs, more]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, times])).astype(np.int64)
            # The last page may go on in the next batch.
            whole = np.searchsorted(runs, int(batch["page"].iloc[-1]) << REST_BITS) if len(batch) else 0
            yield bits_of(runs[:whole][n[:whole] >= min_count])
            runs, n = runs[whole:], n[whole:]
        yield bits_of(runs[n >= min_count])
    return total


def _frequent_runs(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit for every run of one to three words that occurs ``min_count`` times in a language.

    Runs of three are counted in a second pass, as only those of frequent pairs can be frequent. Most runs are
    rare, so there are about as many as words: they are shuffled packed, and a task holds one page of them.
    """
    def counter(known: np.ndarray | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held, size = [], 0
            for batch in batches:
                for lang, words, codes in _word_runs(batch):
                    (one, two, three), inside = _runs(lang, words, codes), codes >= 0
                    pair = inside[:-1] & inside[1:]
                    if known is None:
                        runs = np.concatenate([one[inside], two[pair]])
                    else:
                        pair &= _frequent(known, two)
                        runs = three[pair[:-1] & pair[1:]]
                    held.append(runs >> np.uint64(64 - COUNTED_BITS))
                    size += len(runs)
                    if size >= RUNS_AT_ONCE:
                        yield _packed(held)
                        held, size = [], 0
            if size:
                yield _packed(held)
        return count

    bits = np.zeros((1 << COUNTED_BITS - REST_BITS, 1 << FILTER_BITS - COUNTED_BITS + REST_BITS - 3), np.uint8)
    for known in (None, bits.reshape(-1)):  # the second pass sees what the first one found
        runs = docs.mapInPandas(counter(known), "page long, runs binary, n binary")
        pages = runs.repartition("page").sortWithinPartitions("page").mapInPandas(_filter_pages(min_count), "page long, bits binary")
        for page, more in pages.toLocalIterator():
            bits[page] |= np.frombuffer(more, np.uint8)
    return bits.reshape(-1)


def count_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences ``n`` of all phrases of up to ``longest`` words that occur ``min_count`` times in their language.

    Columns ``lang, words, n``. The row without words holds the number of all words of the language.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text <> ''")
    bits = _frequent_runs(rows, min_count)
    at = [f"w{k}" for k in range(longest)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, codes in _word_runs(batch):
                one, two, three = (_frequent(bits, runs) for runs in _runs(lang, words, codes))
                goes_on = np.append(two & (codes[1:] >= 0), False)  # from each word to the next
                goes_far = np.append(three, [False] * min(2, len(codes)))  # and to the one behind it
                leads = {at[0]: np.where(one, codes, -1)}
                for k in range(1, longest):
                    before, step = leads[at[k - 1]], goes_on[k - 1:]
                    reached = (before[:len(step)] >= 0) & step
                    if k > 1:
                        reached &= goes_far[k - 2:][:len(step)]
                    leads[at[k]] = np.full(len(codes), -1)
                    leads[at[k]][:len(step)][reached] = codes[k - 1:][np.flatnonzero(reached) + 1]
                found = pd.DataFrame(leads)[codes >= 0].groupby(at, sort=False).size().reset_index(name="n")
                names = np.append([word.decode() for word in words], None).astype(object)
                yield pd.DataFrame({"lang": lang, **{name: names[found[name]] for name in at}, "n": found["n"]})

    windows = rows.mapInPandas(count, f"lang string, {', '.join(f'{name} string' for name in at)}, n long")
    summed = windows.groupBy("lang", *at).agg(F.sum("n").alias("n")).rollup("lang", *at).agg(
        F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    words = F.array_compact(F.array(*at))
    # The last bits of the grouping id stand for the columns summed over; the others must all hold a word.
    whole_phrase = F.size(words) == longest - F.bit_count("summed")
    return summed.where(F.col("lang").isNotNull() & whole_phrase & ((F.size(words) == 0) | (F.col("n") >= min_count))).select(
        "lang", words.alias("words"), "n")


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, min_count: int = 30,
                      covered_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its worst cut, ``n`` all words of the language.
    The score is 2,000,000 * a / (l + r), rounded down. A phrase goes if a longer one holds it in at least
    ``covered_percent`` of its occurrences. Null text is empty, a null language is ``und``, and a
    repeated row counts again. No documents give no phrases.
    """
    counted = saved(count_phrases(docs, longest, min_count, text, lang), "phrases")
    known = lookup(counted.select("lang", F.array_join("words", " ").alias("part"), F.col("n").alias("times")), "parts")
    phrases = counted.where(F.size("words") > 1).select(
        "lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.size("words").alias("size"))

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(known.select("lang", F.col("part").alias(part), F.col("times").alias(count)), ["lang", part])
    # In decimals, as the product may not fit a long.
    score = F.expr(f"cast({SCORE_SCALE} * cast(a as decimal(20, 0)) div (l + r) as long)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst"))

    inner = phrases.where("size > 2").withColumn("width", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)))
    holders = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("width")), " ").alias("phrase")).agg(
        F.max("a").alias("held"))
    covered = F.coalesce(100 * F.col("held") >= covered_percent * F.col("a"), F.lit(False))
    left = scored.join(holders, ["lang", "phrase"], "left").where(~covered)

    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    totals = known.where("part = ''").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
