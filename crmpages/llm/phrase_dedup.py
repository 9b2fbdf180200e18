"""Removal of passages whose words occur elsewhere, located by phrase automata.

A passage is a run of ``PASSAGE`` words.  It is read as three overlapping phrases,
each a 32-bit code, and two passages count as equal if all three codes are.

1. Documents are written in blocks, compressed.
2. Every passage names its smallest phrase.  These few phrases are compared over
   all blocks; a passage can only recur if its smallest phrase does.
3. The passages left over are compared whole over all blocks, which confirms those that recur.
4. For each block an Aho-Corasick automaton over phrase codes is compiled from the
   confirmed passages that it may hold, and all its documents are streamed through
   it.  The words of every passage found are removed.

Blocks are compared in groups of keys, to which each block sends a key at most once,
so a passage shared by a third of all documents fills no group.  Blocks get back one
bit for each key.

Null text counts as empty.  Rows are treated one by one: repeated rows lose all they
have in common, and each gives its own row, whatever its id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import read_table, stored

# Three phrases of 13 words, 11 apart, make up a passage of 35.
PHRASE, STEP = 13, 11
PASSAGE = PHRASE + 2 * STEP
BLOCK_BYTES = 2_000_000
BLOCK_ROWS = 5_000
WORDS_PER_GROUP = 4_000_000
# Words hashed at a time, which bounds the arrays for very long texts.
HASHED_WORDS = 200_000
FACTOR, LETTER_FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

BLOCK = "block long, words long, doc_ids array<long>, sizes array<long>, texts binary"
KEYS = "block long, bucket long, keys binary, rest binary, twice binary"
ANSWER = "block long, bucket long, recurs binary"


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, from the bytes between its start and end."""
    powers = np.multiply.accumulate(np.full((ends - starts).max(initial=0), LETTER_FACTOR))
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), HASHED_WORDS):
        first, last = starts[at : at + HASHED_WORDS], ends[at : at + HASHED_WORDS]
        sizes = last - first
        begin = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        letters = data[place + np.repeat(first, sizes)].astype(np.uint64) + np.uint64(1)
        out[at : at + HASHED_WORDS] = np.add.reduceat(letters * powers[place], begin)
    out ^= out >> np.uint64(32)
    out *= FACTOR
    return out ^ out >> np.uint64(29)


class Keys(NamedTuple):
    """Distinct 96-bit keys in ascending order, and which of them came more than once."""

    keys: np.ndarray
    rest: np.ndarray
    twice: np.ndarray


def runs_of_equal(keys: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each run of equal ones starts in it."""
    order = np.lexsort((rest, keys)) if rest.any() else np.argsort(keys, kind="stable")
    keys, rest = keys[order], rest[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rest[1:] != rest[:-1])
    return order, np.flatnonzero(new)


def distinct(keys: np.ndarray, rest: np.ndarray) -> Keys:
    order, starts = runs_of_equal(keys, rest)
    first = order[starts]
    return Keys(keys[first], rest[first], np.diff(starts, append=len(keys)) > 1)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = best(values[: len(values) - step], values[step:]), span + step
    return values


def as_letters(codes: np.ndarray) -> str:
    return codes.astype(">u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes().decode("latin-1")


class Block:
    """The words of a block's documents in one row, with the hashes of phrases and passages."""

    def __init__(self, sizes: list[int], texts: bytes):
        self.data = pa.decompress(texts, sum(sizes), "zstd", asbytes=True) if sum(sizes) else b""
        self.bounds = np.cumsum([0, *sizes])
        data = np.frombuffer(self.data, np.uint8)
        space = SPACE[data]
        before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        before[1:], after[:-1] = space, space
        before[self.bounds] = after[self.bounds] = True  # texts end words, too
        starts = np.flatnonzero(~space & before[:-1])
        ends = np.flatnonzero(~space & after[1:]) + 1
        self.ends = np.searchsorted(starts, self.bounds[1:])
        lengths = self.lengths = np.diff(self.ends, prepend=0)
        n = len(starts)
        words = word_hashes(data, starts, ends)
        left = np.repeat(self.ends, lengths) - np.arange(n)
        self.whole = (left >= PASSAGE)[: max(n - PASSAGE + 1, 0)]  # passages within one document
        self.phrases = np.zeros(max(n - PHRASE + 1, 0), np.uint64)
        for i in range(PHRASE):
            self.phrases = self.phrases * FACTOR + words[i : i + len(self.phrases)]
        self.codes = self.phrases >> np.uint64(32)
        if self.whole.any():
            self.smallest = np.where(self.whole, sliding(np.minimum, self.phrases, 2 * STEP + 1), 0)
        else:
            self.smallest = np.zeros(len(self.whole), np.uint64)

    def kept(self, keep: np.ndarray) -> list[str]:
        """The words to keep of each document, joined by one space."""
        out, start = [], 0
        for a, b, end in zip(self.bounds, self.bounds[1:], self.ends, strict=False):
            words, own = self.data[a:b].split(), keep[start:end]  # bytes are split at just the characters of SPACE
            out.append(b" ".join(words if own.all() else compress(words, own.tolist())).decode())
            start = end
        return out

    def chosen_phrases(self) -> Keys:
        """The smallest phrases of all passages, each place once."""
        found = self.phrases[:0]
        if self.whole.any():
            around = np.pad(self.smallest, 2 * STEP)
            greatest = sliding(np.maximum, around, 2 * STEP + 1)
            found = self.phrases[(greatest == self.phrases) & (greatest > 0)]
        return distinct(found, np.zeros(len(found), np.uint32))

    def passages(self, recurring_phrases: np.ndarray) -> Keys:
        """The passages whose smallest phrase is one of those given in ascending order."""
        if not len(recurring_phrases):
            return distinct(self.phrases[:0], np.zeros(0, np.uint32))
        at = np.searchsorted(recurring_phrases, self.smallest).clip(max=len(recurring_phrases) - 1)
        at = np.flatnonzero(self.whole & (recurring_phrases[at] == self.smallest))
        return distinct(
            self.codes[at] << np.uint64(32) | self.codes[at + STEP], self.codes[at + 2 * STEP].astype(np.uint32)
        )

    def covered(self, passages: Keys) -> np.ndarray:
        """For each word whether it lies in one of the passages, by streaming all phrases through their automaton."""
        n = int(self.ends[-1])
        if not len(passages.keys):
            return np.zeros(n, bool)
        # The automaton searches the branches of a node one by one, so they must be few:
        # the leading 24 bits of a code are read as three letters, enough to tell apart the passages of one block.
        codes = np.stack([passages.keys >> np.uint64(32), passages.keys & np.uint64(0xFFFFFFFF), passages.rest], axis=1)
        patterns = as_letters(codes.ravel())
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for at in range(0, len(patterns), 9):
            automaton.add_word(patterns[at : at + 9])
        automaton.make_automaton()
        changes = np.zeros(n + 1, np.int64)
        for offset in range(STEP):
            stream = as_letters(self.codes[offset::STEP])
            ends = np.array([end for end, _ in automaton.iter(stream)], np.int64) + 1
            starts = offset + STEP * (ends[ends % 3 == 0] // 3 - 3)
            starts = starts[self.whole[starts]]
            changes[starts] += 1
            changes[starts + PASSAGE] -= 1
        return np.cumsum(changes[:-1]) > 0


def blocks_of(docs: DataFrame, block_rows: int) -> DataFrame:
    """Documents in blocks of bounded size; a longer document is a block of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        ids, texts, size, words = [], [], 0, 0
        names = ["block", "words", "doc_ids", "sizes", "texts"]

        def row() -> pa.RecordBatch:
            sizes = [*map(len, texts)]
            packed = pa.compress(b"".join(texts), "zstd", asbytes=True) if size else b""
            arrays = [pa.array([v]) for v in (block, words)]
            arrays += [pa.array([v], pa.list_(pa.int64())) for v in (ids, sizes)] + [pa.array([packed], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode()
                if ids and (size + len(data) > BLOCK_BYTES or len(ids) == block_rows):
                    yield row()
                    block, ids, texts, size, words = block + 1, [], [], 0, 0
                ids.append(doc_id)
                texts.append(data)
                size += len(data)
                words += data.count(b" ") + 1
        if ids:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCK)


def posted(block: int, keys: Keys, buckets: int) -> Iterator[pa.RecordBatch]:
    """The keys of a block, dealt to buckets by ranges."""
    bounds = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys.keys, bounds).tolist(), len(keys.keys)]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    columns = [[block] * len(rows), [i for i, _, _ in rows]]
    columns += [[part[a:b].tobytes() for _, a, b in rows] for part in keys]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = ["block", "bucket", "keys", "rest", "twice"]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def recurring(keys: DataFrame, name: str) -> DataFrame:
    """For each block one bit for each key that it posted: whether the key occurs more than once anywhere."""

    def compare(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_pylist() for c in ("keys", "rest", "twice")}
        numbers = np.frombuffer(b"".join(columns["keys"]), np.uint64)
        rest = np.frombuffer(b"".join(columns["rest"]), np.uint32)
        twice = np.frombuffer(b"".join(columns["twice"]), bool)
        order, starts = runs_of_equal(numbers, rest)
        sizes = np.diff(starts, append=len(numbers))
        recurs = np.empty(len(numbers), bool)
        recurs[order] = np.repeat((sizes > 1) | np.logical_or.reduceat(twice[order], starts), sizes)
        ends = np.cumsum([0, *(len(k) // 8 for k in columns["keys"])])
        bits = [np.packbits(recurs[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
        return pa.table([table.column("block"), table.column("bucket"), pa.array(bits, pa.binary())], ["block", "bucket", "recurs"])

    found = stored(keys.groupBy("bucket").applyInArrow(compare, ANSWER), name)
    bits = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "recurs"))).alias(name))
    return bits.hint("merge")  # they grow with the corpus, so they are never broadcast


def answered(keys: Keys, answers: list | None, buckets: int) -> Keys:
    """The keys that recur, by the answers to what ``posted`` sent."""
    bounds = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)
    sizes = np.diff([0, *np.searchsorted(keys.keys, bounds), len(keys.keys)])
    recurs = [np.unpackbits(np.frombuffer(a["recurs"], np.uint8), count=sizes[a["bucket"]]) for a in answers or []]
    recurs = np.concatenate(recurs).astype(bool) if recurs else np.zeros(len(keys.keys), bool)
    return Keys(*(part[recurs] for part in keys))


def without_passages(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words kept, joined by one space."""
    blocks = stored(blocks_of(docs, block_rows), "text-blocks")
    words = blocks.agg(F.sum("words")).first()[0] or 0
    buckets = words // WORDS_PER_GROUP + 1

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield from posted(row["block"], Block(row["sizes"], row["texts"]).chosen_phrases(), buckets)

    def candidates(row: dict) -> tuple[Block, Keys]:
        block = Block(row["sizes"], row["texts"])
        return block, block.passages(answered(block.chosen_phrases(), row["phrases"], buckets).keys)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield from posted(row["block"], candidates(row)[1], buckets)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, keys = candidates(row)
            keep = ~block.covered(answered(keys, row["passages"], buckets))
            texts, n_words = block.kept(keep), block.lengths
            removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[block.ends], prepend=0)
            for at in range(0, len(texts), 500):
                part = slice(at, at + 500)
                arrays = [pa.array(c[part], pa.int64()) for c in (row["doc_ids"], n_words, removed)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(texts[part], pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    blocks = blocks.drop("words")
    blocks = blocks.join(recurring(blocks.mapInArrow(phrases, KEYS), "phrases"), "block", "left")
    blocks = blocks.join(recurring(blocks.mapInArrow(passages, KEYS), "passages"), "block", "left")
    return blocks.mapInArrow(cleaned, "doc_id long, n_words long, n_removed long, text string")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one block is unpacked at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of all ``documents``."""
    df = without_passages(read_table(spark, folder, "documents"))
    return df.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
