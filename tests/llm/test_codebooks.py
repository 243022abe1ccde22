"""Codebooks and codes against k-means that compares everything."""

import math

import numpy as np
import pytest

from drivelog.llm.codebooks import encode_vectors


def plain(vectors, parts, entries, rounds):
    x = np.floor(256 * np.array(vectors)).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    distance = lambda: ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        code = distance().argmin(axis=2)
        for part, entry in np.ndindex(books.shape[:2]):
            own = x[code[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return books, distance().argmin(axis=2), distance().min(axis=2).sum(axis=1)


@pytest.mark.parametrize(("rows", "entries", "spread", "rounds"), [(600, 24, 0.3, 4), (600, 24, 0.004, 3), (9, 24, 1.0, 2), (300, 5, 40.0, 3)])
def test_codes_equal_plain_means(spark, rows, entries, spread, rounds):
    # A small spread gives many equal distances.
    rng = np.random.default_rng(rows + entries)
    vectors = (rng.normal(0, spread, (rows, 8)) + rng.integers(0, 4, (rows, 1))).tolist()
    vectors[3] = vectors[4]
    odd = [(-9, None), (-8, [0.5] * 7 + [None]), (-7, [math.nan] * 8), (-6, [math.inf] * 8), (10_000, [1.0] * 4)]
    table = spark.createDataFrame([*odd, *enumerate(vectors)], "vec_id long, embedding array<double>").selectExpr("*", "vec_id as row", "vec_id as code")
    coded = encode_vectors(table.repartition(3), ("vec_id", "row"), parts=4, entries=entries, rounds=rounds)
    found = {r.vec_id: (r.code and list(r.code), r.error) for r in coded.codes.collect()}
    books, code, error = plain(vectors, 4, entries, rounds)
    assert coded.codebooks.tolist() == books.tolist()
    assert found.pop(10_000) == (None, None)
    assert found == {i: (c, e) for i, (c, e) in enumerate(zip(code.tolist(), error.tolist()))}


def test_no_vectors(spark):
    coded = encode_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.codes.count() == 0 and coded.codebooks.size == 0
