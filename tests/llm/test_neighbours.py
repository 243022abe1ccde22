"""Groups of embeddings of several lengths against all pairs compared. All vectors are made up here."""

import numpy as np

from drivelog.llm import neighbours


def test_lengths_are_kept_apart(spark):
    rng = np.random.default_rng(3)
    vectors = []
    for width, centres in ((1, 1), (3, 4), (16, 30), (24, 30)):
        for centre in rng.normal(size=(centres, width)):
            vectors += [(centre * rng.uniform(0.5, 2) + rng.normal(size=width) * 0.01).tolist() for _ in range(4)]
    vectors = [vectors[i] for i in rng.permutation(len(vectors))]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    found = neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string"))
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    near = lambda i, j: i != j and len(vectors[i]) == len(vectors[j]) and cosine(vectors[i], vectors[j]) >= 0.9
    linked = [[j for j in range(len(vectors)) if near(i, j)] for i in range(len(vectors))]
    group, before = list(range(len(vectors))), None
    while group != before:
        before, group = group, [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(group))]
    want = [(i, len(linked[i]), group[i], group[i] == i) for i in range(len(vectors))]
    assert sorted(map(tuple, found.collect())) == want


def test_no_vectors(spark):
    assert neighbours.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
