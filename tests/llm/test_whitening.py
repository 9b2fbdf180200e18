import math

import numpy as np
import pytest

from crmpages.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, weight int"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors, first)], SCHEMA)


def plain(vectors, components):
    """Expected values from the whole matrix at once, with whole numbers of any size."""
    x = [[math.floor(1024 * c) + 100_000 for c in np.float32(v).astype(float)] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    centred = np.array(x) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    return deviation, centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_same_as_one_matrix(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 10)) * np.linspace(0.1, 1, 10)).tolist()
    vectors += [vectors[0]] * 150 + vectors[1:20]  # one vector with a third of all rows
    odd = [None, [None] * 10, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [], [1.0, 2.0], [2.0**21] * 10]
    rows = whitening.whiten(table(spark, vectors + odd).repartition(4), 8).collect()
    assert len(rows) == 8 * len(vectors)
    deviation, whitened, explained = plain(vectors, 8)
    got = np.zeros((len(vectors), 8))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (len(vectors), deviation[r["vec_id"]])
        assert r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.allclose(got * signs, whitened, atol=1e-8)


def test_each_distinct_vector_can_weigh_one(spark):
    vectors = [[0.0, 1.0], [1.0, 0.0], [0.5, 0.25], [0.5, 0.25], [0.5, 0.25]]
    rows = whitening.whiten(table(spark, vectors), 8, by_copies=False).collect()
    assert len(rows) == 10 and {r["n"] for r in rows} == {3}
    shares = [r["explained"] for r in sorted(rows, key=lambda r: r["component"])]
    assert shares == pytest.approx(np.repeat(plain(vectors[:3], 2)[2], 5))


def test_without_variance_and_without_rows(spark):
    rows = whitening.whiten(table(spark, [[1.0, 2.0]] * 3), 8).collect()
    assert [(r["deviation"], r["whitened"], r["explained"]) for r in rows] == [(0, None, None)] * 6
    assert whitening.whiten(table(spark, [None]), 8).count() == 0


def test_deviations_beyond_64_bits():
    x = np.array([[10**9, 0], [0, 0]])
    n, sums = 10**6, [10**9, 0]
    assert whitening.exact_deviation(x, n, sums) == [None, 10**18]
    x = np.array([[10**12 + 3, 7], [5, 7]])
    assert whitening.exact_deviation(x, 2, [10**12 + 8, 14]) == [None, None]
    assert whitening.exact_deviation(x % 10**9, 2, [8, 14]) == [4, 4]
