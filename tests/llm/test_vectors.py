"""Vector search and vector codes against brute force, on made-up vectors with nulls, copies, ties and odd lengths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import vector_codes, vector_search
from ledgerline.llm.vectors import LARGEST, matrix, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, row string, length int, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(600, 32)) * rng.exponential(size=(600, 1))
    near = plain[7] * 3 + rng.normal(size=(80, 32)) * 0.02  # close to each other: found by coordinates
    copies = np.repeat(plain[:1] * 2, 90, axis=0)
    ones = np.sign(rng.normal(size=(60, 32)))  # many equal products
    rows = [(k, [float(np.float32(x)) for x in vector]) for k, vector in enumerate(np.concatenate([plain, near, copies, ones, np.zeros((3, 32))]))]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 32), (903, [float("inf")] * 32), (None, [1.0] * 32),
             (905, [1.0, 2.0]), (910, [3.0, -1.0]), (911, []), (920, [])]
    return rows + [rows[10], rows[10], rows[11]]  # repeated rows, one of them a query


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*row, None, "x", 1, "y") for row in vectors], SCHEMA).repartition(5)


def test_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.001, 1e30, -1e30],), ([],), (None,), ([1.0, None],)], "v array<double>")
    assert [row[0] for row in rows.select(whole_numbers("v", 256)).collect()] == [[128, -1, LARGEST, -LARGEST], [], None, None]


def whole(vectors, ids_only=True):
    return [(key, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for key, v in vectors
            if (key is not None or not ids_only) and v is not None and None not in v and np.isfinite(v).all()]


def nearest(rows, k):
    out = []
    for at, (key, vector) in enumerate(rows):
        if key % 10 == 0:
            scores = sorted((-int(vector @ other), name) for j, (name, other) in enumerate(rows) if j != at and len(other) == len(vector))
            out += [(key, rank, name, -score) for rank, (score, name) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1 << 23, 700])
def test_top_products(table, vectors, monkeypatch, at_once):
    monkeypatch.setattr(vector_search, "QUERY_VALUES", at_once)
    asked = table.withColumn("embedding", whole_numbers("embedding", 256))
    found = vector_search.top_products(asked, "vec_id % 10 = 0", k=4, vector="embedding")
    assert sorted(map(tuple, found.collect())) == nearest(whole(vectors), 4)


def test_search_by_coordinates_and_lengths_misses_nothing(vectors):
    rows = [(key, v) for key, v in whole(vectors) if len(v) == 32]
    frame = pd.DataFrame({"row": range(len(rows)), "id": [key for key, _ in rows], "vector": [v.astype(np.int32) for _, v in rows]})
    frame["length"] = [float(np.linalg.norm(v)) for v in frame["vector"]]
    values, least = matrix(frame["vector"]), np.full(len(frame), vector_search.NONE)
    first = vector_search.search_bucket(frame, values, least, vector_search.Bucket(frame, 3), 3)
    again = vector_search.search_bucket(frame, values, least, vector_search.Bucket(frame, 3), 3)  # now with the least scores known
    assert (least > vector_search.NONE).all() and sorted(map(tuple, first.to_numpy())) == sorted(map(tuple, again.to_numpy()))


def test_large_products_are_exact(spark):
    rows = spark.createDataFrame([(k, [LARGEST - k, LARGEST, 1]) for k in range(9)], "vec_id long, vector array<int>")
    found = vector_search.top_products(rows, "vec_id = 8", k=2).select("vec_id", "score").orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(k, (LARGEST - 8) * (LARGEST - k) + LARGEST ** 2 + 1) for k in range(2)]


def test_search_without_rows(table):
    whole_table = table.withColumn("embedding", whole_numbers("embedding", 256))
    assert vector_search.top_products(whole_table.limit(0), "true", vector="embedding").count() == 0
    assert vector_search.top_products(whole_table, "false", vector="embedding").count() == 0
    assert vector_search.top_products(whole_table.withColumn("embedding", F.lit(None).cast("array<int>")), "true", vector="embedding").count() == 0


def learn_codes(rows, parts, entries, rounds):
    """Plain k-means on each part."""
    cut = np.stack([vector for _, vector in rows]).reshape(len(rows), parts, -1)
    first = sorted((at for at, (key, _) in enumerate(rows) if key is not None), key=lambda at: (rows[at][0], rows[at][1].tolist()))[:entries]
    books = cut[first].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if left else ():
            if (mine := code[:, part] == entry).any():
                books[part, entry] = cut[mine, part].sum(axis=0) // mine.sum()
    return books, sorted((key or 0, bytes(c.astype(np.uint8)), int(a)) for (key, _), c, a in zip(rows, code, apart.min(axis=2).sum(axis=1), strict=True))


@pytest.mark.parametrize(("entries", "rounds"), [(24, 6), (3, 2), (1, 1)])
def test_codes(table, vectors, entries, rounds):
    rows = [(key, v) for key, v in whole(vectors, ids_only=False) if len(v) == 32]
    asked = table.withColumns({"embedding": whole_numbers("embedding", 256), "code": F.lit("x")})
    coded, books = vector_codes.encode_vectors(asked, 8, entries, rounds, vector="embedding")
    expected, codes = learn_codes(rows, 8, entries, rounds)
    assert (books == expected).all()
    assert coded.columns == [*table.columns, "code", "error"] and coded.count() == table.count()
    found = coded.where("code is not null").select("vec_id", "code", "error").collect()
    assert sorted((row.vec_id or 0, bytes(row.code), row.error) for row in found) == codes


def test_bounds_spare_most_of_the_search():
    rng = np.random.default_rng(1)
    part, book = rng.integers(-90, 90, (5000, 4)), rng.integers(-90, 90, (64, 4))
    known, apart = vector_codes.nearest_entries(part, book, 8)
    moved = rng.integers(-3, 4, book.shape)
    needed = vector_codes.reassign(part, book + moved, np.sqrt((moved ** 2).sum(axis=1)), known, bounds := apart[:, 1:])
    assert (needed == 0).mean() > 0.3 and (needed == bounds.shape[1]).mean() < 0.05
    assert (known[:, 0] == vector_codes.nearest_entries(part, book + moved, 0)[0][:, 0]).all()


def test_codes_without_rows(table):
    asked = table.withColumn("embedding", whole_numbers("embedding", 256))
    for rows in (asked.limit(0), asked.withColumn("embedding", F.lit(None).cast("array<int>"))):
        coded, books = vector_codes.encode_vectors(rows, vector="embedding")
        assert coded.where("code is not null").count() == 0 and coded.count() == rows.count() and not books.size
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(asked, 7, vector="embedding")
