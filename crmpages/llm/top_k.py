"""Exact nearest vectors by inner product, one term at a time.

Components are rounded down to whole multiples of 1/256, so scores are whole
numbers and do not depend on the order of addition.  Vectors are dealt to
blocks, and every block of queries meets every block of candidates.  There each
candidate block is turned into one posting list for each component; each
non-zero component of a query adds its weighted list to an array of scores, the
best scores of the block are selected, and the blocks' winners are merged.

Vectors that are null, or hold null or non-finite components, take no part, nor
do rows without an id.  Of several rows with one id, the smallest vector counts.
Missing components of shorter vectors count as zero.  Scores must fit in 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmpages.llm.tables import read_table, stored

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 8_192
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and whole-number ``terms``, one row for each id."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    df = vectors.where(F.col("vec_id").isNotNull() & usable)
    return df.select(F.col("vec_id").cast("long"), terms.alias("terms")).groupBy("vec_id").agg(F.min("terms").alias("terms"))


def largest(vectors: pd.Series) -> int:
    """The largest size of any component."""
    return max((max(int(v.max()), -int(v.min())) for v in vectors if len(v)), default=0)


def posting_lists(vectors: pd.Series, dtype: type) -> dict[int, tuple[np.ndarray | None, np.ndarray]]:
    """For each component, the rows in which it is not zero and its weights there.

    A list that names at least half of the rows has a weight for every row
    instead, zeros too.  That takes no more space than row numbers would, and such
    a list is added to the scores without looking up each row.
    """
    n, widths = len(vectors), [len(v) for v in vectors]
    if not any(widths):
        return {}
    weights = np.concatenate(list(vectors)).astype(dtype)
    terms = np.concatenate([np.arange(w, dtype=np.int32) for w in widths])
    order = np.flatnonzero(weights)
    order = order[np.argsort(terms[order], kind="stable")]
    ends = np.cumsum(np.bincount(terms[order]))[:-1]
    rows = np.repeat(np.arange(n), widths)[order]
    postings = {}
    for t, (at, weight) in enumerate(zip(np.split(rows, ends), np.split(weights[order], ends), strict=True)):
        if 2 * len(at) >= n:
            every = np.zeros(n, dtype)
            every[at] = weight
            postings[t] = None, every
        elif len(at):
            postings[t] = at, weight
    return postings


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query."""
    candidates = candidates.sort_values("vec_id")
    ids, n = candidates["vec_id"].to_numpy(), len(candidates)
    # Scores take 32 bits where no sum of products can need more.
    highest = largest(queries["terms"]) * largest(candidates["terms"]) * max(map(len, candidates["terms"]), default=0)
    dtype = np.int32 if highest < 2**31 else np.int64
    postings = posting_lists(candidates["terms"], dtype)
    found = []
    for query_id, query in zip(queries["vec_id"], queries["terms"], strict=True):
        query = query.astype(dtype)
        scores = np.zeros(n, dtype)
        for t in np.flatnonzero(query):
            if t in postings:
                at, weight = postings[t]
                if at is None:
                    scores += query[t] * weight
                else:
                    scores[at] += query[t] * weight
        # One more than asked for, as the query itself may be among them.
        least = np.partition(scores, n - k - 1)[n - k - 1] if n > k + 1 else None
        top = np.arange(n) if least is None else np.flatnonzero(scores >= least)
        top = top[np.argsort(-scores[top], kind="stable")]  # ids ascend, so ties go to the smaller
        top = top[ids[top] != query_id][:k]
        found.append((np.full(len(top), query_id), ids[top], scores[top]))
    columns = map(np.concatenate, zip(*found)) if found else [[]] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)), dtype="int64")


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` for rows where ``is_query`` holds."""
    vectors = stored(whole_vectors(vectors), "vectors")
    queries = vectors.where(is_query)
    query_blocks = math.ceil(queries.count() / QUERY_BLOCK) or 1
    candidate_blocks = math.ceil(vectors.count() / CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own kind, beside every block of the other."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own), every.alias(other))

    blocks = ["query_block", "candidate_block"]
    left = dealt(queries, blocks[0], query_blocks, blocks[1], candidate_blocks).groupBy(*blocks)
    right = dealt(vectors, blocks[1], candidate_blocks, blocks[0], query_blocks).groupBy(*blocks)
    found = left.cogroup(right).applyInPandas(lambda q, c: best_in_block(q, c, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners, among all ``embeddings``, of every fiftieth."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
