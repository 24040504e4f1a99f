"""The corpus jobs against plain Python over the same tables, odd rows included."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ledgerline.llm import jobs

BLANKS = " \t\n\x0b\f\r"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, source_dir):
    return spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source").collect()


def _digest(text):
    return sha256(text.encode()).hexdigest()


def test_source_mix(spark, source_dir, docs):
    def size(text):
        return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    of_source = Counter()
    for row in docs:
        of_source[row.source] += size(row.text)
    names = sorted(of_source, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[at % 3] for at, name in enumerate(names)}
    targets, left = {}, 1.5 * sum(of_source.values())
    while True:  # sources above twice their size stop there, and the others share the rest
        open_names = [name for name in names if name not in targets]
        share = {name: left * weights[name] / sum(weights[n] for n in open_names) for name in open_names}
        full = [name for name in open_names if share[name] > 2 * of_source[name]]
        if not full:
            break
        targets |= {name: 2.0 * of_source[name] for name in full}
        left -= sum(targets[name] for name in full)
    targets |= share
    found = jobs.source_mix(spark, source_dir).collect()
    assert Counter((row.doc_id, row.size, row.source_size) for row in found) == Counter(
        (row.doc_id, size(row.text), of_source[row.source]) for row in docs)
    for row in found:
        assert row.target == pytest.approx(targets[row.source]) and 0 <= row.taken <= 2 * row.size
    assert Counter(map(tuple, found)) == Counter(map(tuple, jobs.source_mix(spark, source_dir).collect()))


def test_shared_line_removal(spark, source_dir, docs):
    def key(line):
        return re.sub("[A-Z]", lambda found: found[0].lower(), line.strip(BLANKS))
    holders = defaultdict(set)
    for row in docs:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(row.doc_id)
    want = Counter()
    for row in docs:
        lines = (row.text or "").split("\n")
        stay = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == row.doc_id]
        want[row.doc_id, len(lines), len(lines) - len(stay), _digest("\n".join(stay))] += 1
    assert Counter(map(tuple, jobs.shared_line_removal(spark, source_dir).collect())) == want


def test_document_shards(spark, source_dir, docs):
    found = jobs.document_shards(spark, source_dir).collect()
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in found) == Counter(
        (row.doc_id, len((row.text or "").encode()) + 16, zlib.crc32((row.text or "").encode())) for row in docs)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(40)) and all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_exact_copies(spark, source_dir, docs):
    def plain(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = defaultdict(list)
    for row in docs:
        groups[plain(row.text)].append(row.doc_id)
    want = Counter((row.doc_id, min(groups[plain(row.text)]), len(groups[plain(row.text)]),
                    row.doc_id == min(groups[plain(row.text)]), _digest(plain(row.text))) for row in docs)
    assert Counter(map(tuple, jobs.exact_copies(spark, source_dir).collect())) == want


def _ranked_grams(text):
    """N-grams of 1 to 3 characters by frequency, then by code points. Whatever is no letter counts as one blank."""
    plain = " " + re.sub(r"[\W\d_]+", " ", (text or "").lower()) + " "
    assert all(char == " " or char.isalpha() for char in plain)
    grams = Counter(char for char in plain if char != " ")
    grams.update(plain[k:k + 2] for k in range(len(plain) - 1))
    grams.update(plain[k:k + 3] for k in range(len(plain) - 2) if plain[k + 1] != " ")
    ranked = sorted(grams, key=lambda gram: (-grams[gram], gram.rjust(3, "\0")))[:400]
    return ranked if any(char != " " for char in plain) else []


def test_document_languages(spark, source_dir):
    rows = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang").collect()
    taught = defaultdict(list)
    for row in rows:
        if row.lang is not None and row.text is not None and zlib.crc32(str(row.doc_id).encode()) % 5:
            taught[row.lang].append(row.text)
    profiles = {lang: {gram: rank for rank, gram in enumerate(_ranked_grams("\n".join(taught[lang])))} for lang in sorted(taught)}
    expected = []
    for row in rows:
        grams, found = _ranked_grams(row.text), ("und", 0.0)
        if grams:
            apart = {lang: sum(abs(ranks[gram] - k) if gram in ranks else 400 for k, gram in enumerate(grams))
                     for lang, ranks in profiles.items()}
            lang = min(apart, key=apart.get)
            found = lang, round(1 - apart[lang] / (400 * len(grams)), 9)
        expected.append((row.doc_id, zlib.crc32(str(row.doc_id).encode()) % 5 == 0, *found))
    found = [(row.doc_id, row.held_out, row.lang_pred, round(row.score, 9)) for row in jobs.document_languages(spark, source_dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_conversation_digests(spark, source_dir):
    table = spark.read.parquet(f"{source_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    turns = defaultdict(list)
    for row in table.collect():
        turns[row.conv_id].append(row)
    expected = []
    for conv_id, rows in turns.items():
        rows.sort(key=lambda row: (row.turn is None, row.turn or 0, row.role is not None, (row.role or "").encode(),
                                   row.text is not None, (row.text or "").encode()))
        learned = "".join(row.text or "" for row in rows if row.role == "assistant")
        expected.append((conv_id, len(rows), _digest("".join(f"{row.role or ''}\n{row.text or ''}\n" for row in rows)),
                         len(learned), _digest(learned)))
    found = jobs.conversation_digests(table).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
