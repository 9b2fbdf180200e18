"""Language of texts, told by which languages know their letter groups.

Training counts the three-letter groups in a bounded sample of labelled texts of
each language.  A group belongs to every language in which its share is at
least half its largest share.  All groups go into one bit-sliced Bloom filter:
each slot holds a mask with one bit for each language, so looking up a group
once gives all its languages.  For a new text the set bits are counted by
language, less those expected by chance in a filter so full; the largest count
decides.

Null text, or text without any letter, is ``und``.  Of a text whose groups no
language knows, the most frequent language is predicted with score 0.  Every
label is learned, and the filter grows with the letter groups of the sample.
Rows are judged one by one, so repeated rows and ids each keep their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import read_table, small_batches

UNKNOWN = "und"
# About this many texts of each language are read for training.
SAMPLE_TEXTS = 3_000
# Groups seen less often in the sample are left out of the filter.
MIN_COUNT = 3
HASHES = 3
SLOTS_PER_GROUP = 16

LETTER = regex.compile(r"\p{L}")
SPACE = 32
# Languages that one word of a slot's mask has bits for.
WORD_BITS = 64
# ASCII letters stay, other ASCII characters become spaces.
ASCII = np.array([c if chr(c).isalpha() else SPACE for c in range(128)], dtype=np.uint64)


class LanguageFilter(NamedTuple):
    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def letter_groups(text: str) -> np.ndarray:
    """A number for every three characters in a row, word by word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    codes = np.where(codes < 128, ASCII[np.minimum(codes, 127)], codes)
    codes = np.concatenate([[np.uint64(SPACE)], codes, [np.uint64(SPACE)]])
    codes = codes[1:][(codes[1:] != SPACE) | (codes[:-1] != SPACE)]
    codes = np.concatenate([[np.uint64(SPACE)], codes])
    return codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


def slots_of(groups: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """The slots of each group, one array for each hash; ``n_slots`` is a power of two."""
    mixed = groups * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    for i in range(HASHES):
        yield (mixed >> np.uint64(21 * i) & np.uint64(n_slots - 1)).astype(np.int64)


def has_language(masks: np.ndarray, language: int) -> np.ndarray:
    """Whether each mask has the bit of a language."""
    return masks[:, language // WORD_BITS] >> np.uint64(language % WORD_BITS) & np.uint64(1) != 0


def filter_of(languages: list[str], groups: np.ndarray, own: list[list[int]]) -> LanguageFilter:
    """The filter in which each group has the bits of its ``own`` languages."""
    masks = np.zeros((len(groups), len(languages) // WORD_BITS + 1), dtype=np.uint64)
    for mask, numbers in zip(masks, own, strict=True):
        for i in numbers:
            mask[i // WORD_BITS] |= np.uint64(1 << i % WORD_BITS)
    slots = np.zeros((1 << max(10, (SLOTS_PER_GROUP * len(groups) - 1).bit_length()), masks.shape[1]), dtype=np.uint64)
    for at in slots_of(groups, len(slots)):
        np.bitwise_or.at(slots, at, masks)
    full = np.array([has_language(slots, i).mean() for i in range(len(languages))])
    return LanguageFilter(languages, slots, full**HASHES)


def predicted(text: str | None, known: LanguageFilter) -> tuple[str, float]:
    if not known.languages or not text or not LETTER.search(text):
        return UNKNOWN, 0.0
    groups = letter_groups(text)
    masks = np.bitwise_and.reduce([known.slots[at] for at in slots_of(groups, len(known.slots))])
    hits = np.array([np.count_nonzero(has_language(masks, i)) for i in range(len(known.languages))])
    counts = np.maximum(hits - len(groups) * known.chance, 0) / (1 - known.chance)
    best = int(counts.argmax())  # languages are in order of frequency
    return known.languages[best], float(counts[best] / max(counts.sum(), 1))


def learn(docs: DataFrame) -> LanguageFilter:
    """The filter for the labelled rows of ``docs`` (``text``, ``lang``)."""
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    frequent = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in frequent]
    if not languages:
        return filter_of([], np.zeros(0, np.uint64), [])
    numbered = [(r["lang"], i, r["count"]) for i, r in enumerate(frequent)]
    sizes = docs.sparkSession.createDataFrame(numbered, "lang string, language int, texts long")
    chosen = F.pmod(F.xxhash64("text"), F.col("texts")) < SAMPLE_TEXTS
    sample = docs.join(F.broadcast(sizes), "lang").where(chosen).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            numbers = np.array(batch.column(0).to_pylist())
            texts = batch.column(1).to_pylist()
            for i in np.unique(numbers):
                groups = np.concatenate([letter_groups(texts[j]) for j in np.flatnonzero(numbers == i)])
                groups, n = np.unique(groups, return_counts=True)
                columns = [np.full(len(groups), i, np.int32), groups.astype(np.int64), n]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["language", "letters", "n"])

    counts = sample.mapInArrow(count, "language int, letters long, n long")
    counts = counts.groupBy("language", "letters").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    by_group = counts.join(totals, "language").withColumn("share", F.col("n") / F.col("total")).groupBy("letters")
    known = by_group.agg(F.sum("n").alias("n"), F.collect_list(F.struct("language", "share")).alias("of"), F.max("share").alias("most"))
    own = F.filter("of", lambda x: x["share"] >= F.col("most") / 2)
    known = known.where(F.col("n") >= MIN_COUNT)
    rows = known.select("letters", F.transform(own, lambda x: x["language"]).alias("own")).collect()
    letters = np.array([r["letters"] for r in rows], dtype=np.int64).astype(np.uint64)
    return filter_of(languages, letters, [r["own"] for r in rows])


def with_language(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row."""
    # Bounded by the training sample, whatever the corpus.
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [predicted(t, sent.value) for t in batch.column(1).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents that training never reads."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    known = learn(docs.where(~is_held_out(F.col("doc_id"))).select("text", "lang"))
    df = with_language(docs, known)
    return df.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
