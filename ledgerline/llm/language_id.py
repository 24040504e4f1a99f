"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a language by rank. A document's own list is
compared with each profile: every n-gram adds the distance between its two ranks, or the most
possible where the profile lacks it. The language with the smallest sum is the prediction (Cavnar
and Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup

#: N-grams in a profile, and at most in a document's list.
PROFILE_GRAMS = 400
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of 1 to 3 characters within words, as numbers, with their counts.

    Words are padded with a blank on both sides; whatever is no letter separates them.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = codes[letter | np.append(letter[1:], True)]  # of several blanks the last one stays
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    inside = codes[1:-1] != 32
    return np.unique(np.concatenate([codes[codes != 32], pairs, triples[inside]]), return_counts=True)


def top_grams(text: str | None) -> np.ndarray:
    grams, counts = gram_counts(text)
    return grams[np.lexsort((grams, -counts))[:PROFILE_GRAMS]]


def learn_profiles(labelled: DataFrame, lang: str = "lang", text: str = "text",
                   sample_docs: int = 4000) -> pd.DataFrame:
    """The profile of each language: columns ``lang``, ``gram`` and ``rank``.

    Of each language about ``sample_docs`` documents are read, chosen by a hash of their text. Rows
    without a language or text teach nothing.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    rates = rows.groupBy(F.col("lang").alias("of")).agg((F.lit(float(sample_docs)) / F.count(F.lit(1))).alias("rate"))
    sample = rows.join(lookup(rates, "rates"), F.col("lang") == F.col("of")).where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("rate") * (1 << 20)).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                grams, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": counts})

    totals = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The distinct n-grams of a language are few, whatever the corpus holds.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.withColumn("rank", rank).where(F.col("rank") < PROFILE_GRAMS).select("lang", "gram", "rank").toPandas()


def identify_language(docs: DataFrame, profiles: pd.DataFrame, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``lang_pred`` and ``score``.

    The score is 1 if the lists agree and 0 if no n-gram is known. Text that is null or has no letter
    is ``und`` with score 0, and so is every text if there are no profiles. The whole text counts.
    """
    names = sorted(profiles["lang"].unique())
    known = np.unique(profiles["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(known) + 1, len(names)), -1)
    ranks[np.searchsorted(known, profiles["gram"].to_numpy(np.int64).view(np.uint64)),
          np.searchsorted(names, profiles["lang"])] = profiles["rank"]

    def best(body: str | None) -> tuple[str, float]:
        grams = top_grams(body)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        theirs = ranks[at]
        apart = np.where(theirs < 0, PROFILE_GRAMS, np.abs(theirs - np.arange(len(grams))[:, None])).sum(axis=0)
        first = int(apart.argmin())
        return names[first], 1 - float(apart[first]) / (PROFILE_GRAMS * len(grams))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(body) for body in texts], columns=["lang", "score"])

    return docs.withColumn("__found", predict(F.col(text))).withColumns(
        {"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")
