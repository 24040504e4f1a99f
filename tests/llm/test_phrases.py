"""Collocations against a brute-force count, on made-up rows with nulls, repeats, empty texts and clashing columns."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerline.llm import phrases

COLUMNS = "text string, lang string, words string, n int, phrase string"


def brute_force(rows, min_count, most):
    """Every phrase of up to four words counted on its own."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang, plain = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[k:k + size])) for size in range(1, 5) for k in range(len(words) - size + 1))
    kept = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    found = []
    for (lang, words), a in kept.items():
        held = [b for (other, longer), b in kept.items() if other == lang and len(longer) > len(words) and 100 * b >= 80 * a
                and any(longer[k:k + len(words)] == words for k in range(len(longer)))]
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if not held:
            found.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["new", "york", "New", "York", "city", "été", "ÉTÉ", "a\xa0b", "x", " ", "the", "of"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]) for _ in range(rng.randrange(90)))
             for _ in range(300)]
    texts += ["new york city hall"] * 40 + ["go go go go go go"] * 9 + [None, "", "  ", " . ", "\n"]
    return [(text, rng.choice(["en", "en", "fr", None, "und"])) for text in texts]


@pytest.mark.parametrize("most", [2000, 7])
def test_same_as_brute_force(spark, rows, most):
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], COLUMNS).repartition(3)
    found = phrases.find_collocations(docs, min_count=12, most=most)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 12, most))


def test_slices_end_between_pieces(monkeypatch):
    batch = pd.DataFrame({"lang": "en", "text": ["One two. three " + "long " * 9, "four, five"]})
    read = [[" ".join("|" if code < 0 else words[code].decode() for code in codes)] for _, words, codes in phrases._word_runs(batch)]
    monkeypatch.setattr(phrases, "SLICE", 12)
    sliced = [" ".join("|" if code < 0 else words[code].decode() for code in codes) for _, words, codes in phrases._word_runs(batch)]
    assert len(sliced) > 2 and [" ".join(sliced)] == read[0] and read[0][0].startswith("one two | three long")


def test_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("only once", "en", "x", 1, "y"), (None, None, None, None, None)], COLUMNS)
    assert phrases.find_collocations(docs).count() == 0
    assert phrases.find_collocations(docs.limit(0)).count() == 0


def test_runs_are_summed_over_batches():
    rng = np.random.default_rng(1)
    parts = [rng.choice(rng.integers(1 << phrases.COUNTED_BITS, size=40, dtype=np.uint64) >> np.uint64(shift), 300)
             for shift in (0, 0, 17, 30)] * 2
    packed = pd.concat([phrases._packed([part[:100], part[100:]]) for part in parts]).sort_values("page", ignore_index=True)
    counts = Counter(int(run) for part in parts for run in part)
    runs, n = phrases._unpacked(packed)
    assert sum(n) == counts.total() and set(runs.tolist()) == set(counts)

    batches = [packed.iloc[start:start + 3].reset_index(drop=True) for start in range(0, len(packed), 3)]
    found = pd.concat(phrases._filter_pages(15)(iter(batches)))
    assert found["page"].is_unique
    step, width = phrases.COUNTED_BITS - phrases.FILTER_BITS, 8 * len(found["bits"].iloc[0])
    bits = {page * width + int(at) for page, held in zip(found["page"], found["bits"], strict=True)
            for at in np.flatnonzero(np.unpackbits(np.frombuffer(held, np.uint8), bitorder="little"))}
    assert bits == {run >> step for run, times in counts.items() if times >= 15}
