import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from crmpages.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score int"


def plain(rows, k):
    whole = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            terms = [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, terms), terms)
    out = []
    for q in whole:
        if q % 50 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_same_as_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 3)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 60)
    rows = [(i, [((i * 37 + d * 11) % 17 - 8) / 16 for d in range(6)], 0) for i in range(400)]
    rows += [(i, [0.5, 0.0, 0.25], 0) for i in range(400, 460)]  # many ties, shorter vectors
    rows += [(500, None, 0), (501, [None, 1.0], 0), (502, [float("nan")], 0), (550, [float("inf")], 0), (None, [9.0], 0), (600, [], 0)]
    rows += rows[:5] + [(50, [9.0] * 6, 0)]
    got = top_k.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 5).collect()
    assert sorted(map(tuple, got)) == plain(rows, 5)


def test_few_rows_and_none(spark):
    two = spark.createDataFrame([(0, [1.0], 0), (1, [0.5], 0)], SCHEMA)
    assert [tuple(r) for r in top_k.nearest(two, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 256 * 128)]
    assert top_k.nearest(two.limit(0), F.col("vec_id") == 0, 5).count() == 0


def frame(vectors):
    return pd.DataFrame({"vec_id": range(len(vectors)), "terms": [np.array(v, dtype="int64") for v in vectors]})


def best(vectors, query, k):
    scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query)
    return [(query, i, -s) for s, i in scores[:k]]


def test_lists_that_name_most_rows_need_no_row_numbers():
    lists = top_k.posting_lists(frame([[1, 0, 0], [2, 0, 7], [0, 0], [4], []])["terms"], np.int32)
    assert {t: (None if rows is None else rows.tolist(), weights.tolist()) for t, (rows, weights) in lists.items()} == {
        0: (None, [1, 2, 0, 4, 0]), 2: ([1], [7])}
    assert top_k.posting_lists(frame([[], []])["terms"], np.int32) == {}


def test_equal_scores_and_scores_beyond_32_bits():
    small = [[3, 0, 1], [3, 0, 1], [3], [0, 5, 0], [], [3, 0, 1], [-3, 1, 0], [3, 0, 1]]
    for vectors in (small, [[x * 2**28 for x in v] for v in small]):
        rows = frame(vectors)
        for k in (1, 3, 6, 7, 9):
            found = top_k.best_in_block(rows, rows.sample(frac=1, random_state=k), k)
            assert list(found.itertuples(index=False, name=None)) == [r for q in range(len(vectors)) for r in best(vectors, q, k)]
    assert len(top_k.best_in_block(rows, rows[:0], 3)) == len(top_k.best_in_block(rows[:0], rows, 3)) == 0
