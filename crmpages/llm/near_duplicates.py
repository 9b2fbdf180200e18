"""Groups of nearly equal documents, by an inverted join of MinHash signatures.

A text's set of word shingles is summed up by a signature of minima of random
hashes.  Three minima at a time form one coordinate, and every document is
posted under each of its coordinate-value pairs.  Only documents under the same
pair are compared: their agreeing minima are counted, and pairs with too few are
dropped.  Of the others, each posting list gives a spanning forest, so a group
of any size yields no more pairs than it has postings.  These pairs are confirmed
on the full sets, and the confirmed links form groups.  Where a refuted pair tore
a tree of the forest, the tree's documents are compared by full sets, unless
already in one group or met under an earlier coordinate.

Documents with equal sets are represented by one of them.  Posting lists of any
length are compared whole, in blocks, so no candidate is left out.  A link at
exactly the threshold is missed with a probability of about one in 10,000, more
similar ones far more rarely.

Texts without words, and null, have empty sets and stay alone, as do rows whose
id is null.  Different texts with the same id count as linked; each row gets its
own result row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import ROW, packed, read_table, small_batches, stored, unpacked
from crmpages.operators.components import component_roots

WORD = re.compile("[^\x20\x09-\x0d]+")
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# 20 coordinates of 3 minima miss a pair of similarity 0.8 with probability 0.488 ** 20.
COORDINATES = 20
MINIMA_EACH = 3
SIGNATURE = 128
# Standard deviations that the agreement of a pair at the threshold may fall short.
SLACK = 4.0
BLOCK = 4_096
# Rows that one task compares at a time, made up of whole posting lists or blocks.
TASK_ROWS = 20_000
# Shingles of the full sets that one task compares at a time (8 bytes each).
TASK_SHINGLES = 8_000_000
# Ids of documents to confirm are sent to all executors only up to this many.
MAX_SENT_IDS = 1_000_000

_random = np.random.default_rng(20)
MULTIPLY = _random.integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ADD = _random.integers(0, 2**63, SIGNATURE, dtype=np.uint64)


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = WORD.findall((text or "").translate(LETTERS))
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=True)
    size = min(words_each, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a set under each hash."""
    out = np.full(SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        out = np.minimum(out, (MULTIPLY[:, None] * part + ADD[:, None]).min(axis=1))
    return out


def identity_of(shingles: bytes) -> bytes:
    """What tells different sets apart."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def sets_of(docs: DataFrame, words_each: int) -> DataFrame:
    """``identity`` and ``shingles`` (64-bit integers as bytes) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t, words_each).tobytes() for t in batch.column(0).to_pylist()]
            columns = [pa.array([identity_of(s) for s in sets], pa.binary()), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["identity", "shingles"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "identity binary, shingles binary")


def summaries(docs: DataFrame, words_each: int) -> DataFrame:
    """Size, identity, coordinate values and signature of each row's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = COORDINATES * MINIMA_EACH
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words_each)
                minima = signature(shingles)
                values = minima[:used].reshape(COORDINATES, MINIMA_EACH)
                values = (values * MULTIPLY[:MINIMA_EACH]).sum(axis=1) + np.arange(COORDINATES, dtype=np.uint64)
                # What others are compared with: 4 bytes of each value, then one mixed byte of each minimum.
                brief = (values * MULTIPLY[0] >> np.uint64(32)).astype("<u4").tobytes()
                brief += (minima * MULTIPLY[0] >> np.uint64(56)).astype(np.uint8).tobytes()
                rows.append((len(shingles), shingles.tobytes(), values.astype(np.int64), brief))
            sizes, sets, values, briefs = zip(*rows, strict=True)
            identity = [identity_of(s) for s in sets]
            columns = [pa.array(sizes, pa.int64()), pa.array(identity, pa.binary()), pa.array(list(values), pa.list_(pa.int64())), pa.array(briefs, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "size", "identity", "values", "brief"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, size long, identity binary, values array<long>, brief binary")


class Signatures:
    """The documents of one part of a posting list, compared by size and signature."""

    def __init__(self, part: dict[str, np.ndarray], similarity: float):
        self.sizes, self.blocks, self.similarity = part["size"], part["block"], similarity
        self.two_blocks = self.blocks.min() != self.blocks.max()
        briefs = np.frombuffer(b"".join(part["brief"]), dtype=np.uint8).reshape(len(self.sizes), 4 * COORDINATES + SIGNATURE)
        self.values = briefs[:, : 4 * part["coordinate"][0]].copy().view("<u4")
        self.minima = briefs[:, 4 * COORDINATES :]
        self.least = SIGNATURE * similarity - SLACK * np.sqrt(SIGNATURE * similarity * (1 - similarity))

    def agreeing(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many minima ``others`` share with document ``i``; 0 where too few, or where the two meet elsewhere."""
        sizes = self.sizes[others]
        fits = np.minimum(self.sizes[i], sizes) >= self.similarity * np.maximum(self.sizes[i], sizes) - 1e-9
        if self.two_blocks:
            fits &= self.blocks[others] != self.blocks[i]
        out = np.zeros(len(others), dtype=np.int64)
        out[fits] = (self.minima[others[fits]] == self.minima[i]).sum(axis=1)
        out[out < self.least] = 0
        return out

    def met_before(self, i: int, others: np.ndarray) -> np.ndarray:
        """Whether ``others`` meet document ``i`` under an earlier coordinate, too."""
        return (self.values[others] == self.values[i]).any(axis=1)


def forest(part: dict[str, np.ndarray], similarity: float) -> list[tuple[int, int, int, bool]]:
    """Tree, two ends, and whether known to be joined, of the edges of a spanning forest of candidate pairs.

    Trees grow by the pair whose signatures agree best, which most likely is a link.
    """
    ids, roots, signatures = part["node"], part["root"], Signatures(part, similarity)
    best, source = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
    left, i, tree, found = np.arange(1, len(ids)), 0, 0, []
    while len(left):
        agreeing = np.where(roots[left] == roots[i], SIGNATURE + 1, signatures.agreeing(i, left))
        better = agreeing > best[left]
        best[left[better]], source[left[better]] = agreeing[better], i
        i = left[best[left].argmax()]
        if best[i]:
            found.append((ids[tree], ids[source[i]], ids[i], bool(best[i] > SIGNATURE)))
        else:
            tree = i
        left = left[left != i]
    return found


def links_in_tree(part: dict[str, np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links, by full sets, that join all of a tree's documents which links can join."""
    ids, sizes, joined, signatures = part["node"], part["size"], part["root"].copy(), Signatures(part, similarity)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]]
    percent, found = round(100 * similarity), []
    for i in range(len(ids) - 1):
        rest = np.flatnonzero(joined[i + 1 :] != joined[i]) + i + 1
        agreeing = signatures.agreeing(i, rest)
        rest = rest[np.argsort(-agreeing, kind="stable")][: np.count_nonzero(agreeing)]
        rest = rest[~signatures.met_before(i, rest)]
        while len(rest):
            # The best agreeing first, so that they spare the others.
            now, rest = rest[:32], rest[32:]
            values = np.concatenate([sets[j] for j in now])
            places = np.minimum(np.searchsorted(sets[i], values), len(sets[i]) - 1)
            both = np.add.reduceat(sets[i][places] == values, np.cumsum([0, *sizes[now[:-1]]]), dtype=np.int64)
            for j in now[100 * both >= percent * (sizes[i] + sizes[now] - both)]:
                if joined[j] != joined[i]:
                    found.append((ids[i], ids[j]))
                    joined[joined == joined[j]] = joined[i]
            rest = rest[joined[rest] != joined[i]]
    return found


def each_part(rows: pd.DataFrame, keys: list[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """The rows of each combination of ``keys``, by column."""
    rows = rows.sort_values([*keys, "node"], ignore_index=True)
    columns = {c: rows[c].to_numpy() for c in rows.columns}
    new = np.any([np.diff(columns[k]) != 0 for k in keys], axis=0)
    edges = [0, *(np.flatnonzero(new) + 1), len(rows)]
    for start, end in zip(edges, edges[1:], strict=False):
        yield tuple(columns[k][start] for k in keys), {c: v[start:end] for c, v in columns.items()}


def in_blocks(df: DataFrame, n_blocks: Column) -> DataFrame:
    """``df`` with each row in a ``block``, repeated so that every two blocks (``low``, ``high``) meet."""
    df = df.withColumn("n_blocks", n_blocks.cast("int"))
    df = df.withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return df.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("n_blocks", "other")


def postings(nodes: DataFrame) -> DataFrame:
    """``value``, ``coordinate`` and ``node`` of every posting that shares its list, and the list's length ``n``."""
    posted = nodes.select("node", F.posexplode("values").alias("coordinate", "value"))
    lengths = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    return stored(posted.join(lengths, "value"), "duplicate-postings")


def with_roots(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """``nodes`` with the ``root`` of the group that ``links`` put them in."""
    if links is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(component_roots(links), "node", "left").withColumn("root", F.coalesce("root", "node"))


def candidates(parts: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The edges of a spanning forest for each part of a posting list."""
    keys = ["value", "coordinate", "low", "high"]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(*key, *edge) for key, part in each_part(rows, keys) for edge in forest(part, similarity)]
        return pd.DataFrame(found, columns=[*keys, "tree", "a", "b", "known"])

    tasks = parts.count() // TASK_ROWS + 1
    df = parts.join(nodes.select("node", "root", "size", "brief"), "node")
    df = df.withColumn("task", F.pmod(F.xxhash64(*keys), F.lit(tasks)))
    schema = "value long, coordinate int, low int, high int, tree long, a long, b long, known boolean"
    return stored(df.groupBy("task").applyInPandas(run, schema), "duplicate-candidates")


def confirmed(edges: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs among ``edges``, with ``linked``: whether their full sets are similar enough."""
    percent = round(100 * similarity)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            linked = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    pairs = edges.where("not known").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "set_a"}), "a")
    pairs = pairs.join(sets.withColumnsRenamed({"node": "b", "shingles": "set_b"}), "b")
    checked = pairs.select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long, linked boolean")
    return stored(checked, "duplicate-links")


def torn_trees(edges: DataFrame, checked: DataFrame) -> DataFrame:
    """``node`` and tree of the documents in trees that a refuted pair tore, unless it was the whole tree."""
    tree = ["value", "coordinate", "low", "high", "tree"]
    refuted = checked.where("not linked").select("a", "b")
    cut = edges.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")}).where("not known").join(refuted, ["a", "b"])
    cut = cut.select(*tree).distinct()
    whole = edges.join(cut, tree)
    members = whole.select(*tree, F.explode(F.array("a", "b")).alias("node")).distinct()
    large = members.groupBy(*tree).agg(F.count("*").alias("n")).where("n > 2").drop("n")
    members = members.join(large, tree).select(F.xxhash64(*tree).alias("tree"), "coordinate", "node")
    return stored(members, "duplicate-trees")


def links_left(members: DataFrame, nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The links that torn trees still hold between documents of different roots."""
    keys = ["tree", "low", "high"]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, part in each_part(rows, keys) for link in links_in_tree(part, similarity)]
        return pd.DataFrame(found, columns=["a", "b"])

    members = members.join(nodes.select("node", "root", "size", "brief"), "node")
    weights = members.groupBy("tree").agg(F.sum("size").alias("weight"), F.countDistinct("root").alias("n_roots"))
    members = in_blocks(members.join(weights.where("n_roots > 1"), "tree"), F.ceil(F.col("weight") / TASK_SHINGLES))
    members = stored(members.drop("weight", "n_roots"), "duplicate-members")
    tasks = (members.agg(F.sum("size")).first()[0] or 0) // TASK_SHINGLES + 1
    df = members.join(sets, "node").withColumn("task", F.pmod(F.xxhash64(*keys), F.lit(tasks)))
    return stored(df.groupBy("task").applyInPandas(run, "a long, b long"), "duplicate-links")


def distinct_sets(found: DataFrame) -> DataFrame:
    """One ``node`` for all documents with an equal set, and ``first``, the smallest id among them."""
    same = [F.first(c).alias(c) for c in ("size", "values", "brief")]
    nodes = found.groupBy("identity").agg(F.min("doc_id").alias("first"), *same)
    return stored(nodes.withColumn("node", F.monotonically_increasing_id()), "duplicate-nodes")


def full_sets(docs: DataFrame, nodes: DataFrame, words_each: int) -> DataFrame:
    """``node`` and ``shingles`` of ``nodes``, whose texts are read again."""
    ids = nodes.select(F.col("first").alias("doc_id")).distinct()
    ids = F.broadcast(ids) if nodes.count() <= MAX_SENT_IDS else ids
    sets = sets_of(docs.join(ids, "doc_id", "left_semi"), words_each)
    return stored(sets.join(nodes.select("identity", "node"), "identity").select("node", "shingles").dropDuplicates(["node"]), "duplicate-sets")


def grouped(docs: DataFrame, words_each: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group, of every row."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(summaries(docs, words_each), "duplicate-signatures")
    full = found.where("size > 0 and doc_id is not null")
    nodes = distinct_sets(full)
    rows = stored(full.select("doc_id", "size", "identity").join(nodes.select("identity", "node", "first"), "identity").drop("identity"), "duplicate-rows")
    several = rows.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b <> last")
    links = stored(rows.join(several, "doc_id").select(F.col("node").alias("a"), "b").distinct(), "duplicate-links")

    lists = postings(nodes)
    sharing = stored(nodes.join(lists.select("node").distinct(), "node", "left_semi"), "duplicate-sharing")
    sets = full_sets(docs, sharing, words_each)
    # Within blocks first, so that blocks of a long list meet with most of their documents joined.
    parts = in_blocks(lists, F.ceil(F.col("n") / BLOCK)).select("value", "node", "coordinate", "block", "low", "high")
    edges = candidates(parts.where("low = high"), with_roots(sharing, None), similarity)
    checked = confirmed(edges, sets, similarity)
    links = links.union(checked.where("linked").select("a", "b"))
    across = parts.where("low < high")
    if not across.isEmpty():
        more = candidates(across, with_roots(sharing, links), similarity)
        more_checked = confirmed(more, sets, similarity)
        edges, checked = edges.union(more), checked.union(more_checked)
        links = links.union(more_checked.where("linked").select("a", "b"))
    torn = torn_trees(edges, checked)
    if not torn.isEmpty():
        links = links.union(links_left(torn, with_roots(sharing, links), sets, similarity))

    joined = component_roots(links).join(nodes.select("node", "first"), "node")
    least = joined.groupBy("root").agg(F.min("first").alias("least"))
    joined = joined.join(least, "root").select("node", "least")
    alone = found.where("size = 0 or doc_id is null").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    rows = rows.join(joined, "node", "left")
    return rows.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "first").alias("component_id")).union(alone)


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group; rows without words all stay.

    Rows without an id take part, too: those with equal texts count as one document.
    """
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"].cast("string")))
    keyed = packed(docs, key.alias("doc_id"), docs["text"].cast("string").alias("text"))
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    groups = grouped(keyed).where("n_shingles > 0").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.first(F.col("doc_id") != F.col("component_id")).alias("spare")
    )
    groups = stored(groups.where("spare or n > 1"), "duplicate-others")
    groups = F.broadcast(groups) if groups.count() <= MAX_SENT_IDS else groups
    left = keyed.withColumn("wordless", wordless).join(groups, "doc_id", "left")
    left = left.where("wordless or spare is null or not spare")
    repeated = ~F.col("wordless") & F.coalesce(F.col("n") > 1, F.lit(False))
    one = left.where(repeated).groupBy("doc_id").agg(F.min_by(ROW, F.xxhash64("text")).alias(ROW))
    return unpacked(left.where(~repeated).select(ROW).union(one.select(ROW)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``, by shingles of two words."""
    df = grouped(read_table(spark, folder, "documents"), words_each=2)
    return df.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
