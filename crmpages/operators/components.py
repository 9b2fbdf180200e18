"""Connected components of a graph too large for one machine.

Links are rewired towards the smallest node within reach: first the larger
neighbours of each node, then the smaller ones, in turn until nothing changes.
Paths of links are halved again and again, so long chains need few rounds.
There is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.session import ensure_checkpoint_dir


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` holds pairs ``a``, ``b`` in any order; repeated pairs and links of
    a node to itself do no harm, and links to null do not count.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a is not null and b is not null")
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().checkpoint()
    pairs = pairs.where("a <> b").distinct().checkpoint()
    before = None
    while (state := _fingerprint(pairs)) != before:
        before = state
        pairs = _smaller_to_root(_larger_to_root(pairs)).distinct().checkpoint()
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _larger_to_root(pairs: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to its smallest neighbour, or itself."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _smaller_to_root(pairs: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("root"))
    moved = pairs.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least)
