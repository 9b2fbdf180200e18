"""Packing of tokenised texts into training sequences of one length.

Every text becomes its token ids and one closing id.  Whole blocks of the
sequence length form sequences of their own.  The rests are cut into short
pieces and dealt to batches, and each batch is spread over windows by multiway
differencing: every piece starts as a partition of its own, and the two
partitions with the largest imbalance are merged again and again, the fullest
window of one with the emptiest of the other.  The windows end up nearly equal.
If one exceeds the length all the same, the batch is spread over one more.

Null text counts as empty and still has its closing id.  Rows with the same id
are packed as separate texts.
"""

from __future__ import annotations

import heapq
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crmpages.llm.tables import read_table, small_batches, stored, tokenizer_file

SEQUENCE_TOKENS = 2048
CLOSING_ID = 1
# Rests of texts are cut into pieces of at most this many ids, so that windows come out even.
PIECE_TOKENS = 256
# Windows that one batch fills; a batch wastes about one window.
BATCH_WINDOWS = 256
CACHED_WORDS = 1_000_000
# Longer words are rare and not worth remembering.
CACHED_CHARS = 40
# A word of one token, set between others to tell their tokens apart.
BETWEEN = "|"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class WordTokens:
    """Token ids, as little-endian 32-bit integers, of texts whose tokenizer
    ignores case and never joins anything across a space or line feed; words are
    remembered, and new ones are encoded together."""

    def __init__(self, path: str):
        # Spark already runs one worker for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.between = self.ids([BETWEEN])[0][0]
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        apart = [w for w in words if BETWEEN in w]
        together = [w for w in words if BETWEEN not in w]
        for word, ids in zip(apart, self.ids(apart), strict=True):
            self.known[word] = np.array(ids, dtype="<u4").tobytes()
        if together:
            ids = np.array(self.ids([f" {BETWEEN} ".join(together)])[0], dtype="<u4")
            ends = [*np.flatnonzero(ids == self.between).tolist(), len(ids)]
            data, start = ids.tobytes(), 0
            for word, end in zip(together, ends, strict=True):
                self.known[word] = data[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        # Lower case only where it cannot change how marks combine with letters.
        split = [(t.lower() if t.isascii() else t).replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words if w not in self.known})
        self.learn(new)
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]
        return out


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def cut(n: int, length: int, piece: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids: whole sequences, then short pieces."""
    whole = n // length * length
    return [(s, length) for s in range(0, whole, length)] + [(s, min(piece, n - s)) for s in range(whole, n, piece)]


def spread(sizes: list[int], windows: int) -> np.ndarray:
    """A window number for each size, so that the windows' sums are nearly equal."""
    if windows == 1 or not sizes:
        return np.zeros(len(sizes), dtype=np.int64)
    sums = [np.zeros(windows, dtype=np.int64) for _ in sizes]
    for s, size in zip(sums, sizes, strict=True):
        s[0] = size
    heap = [(-size, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        order = np.argsort(-total, kind="stable")
        sums[a] = sums[b] = None
        merged = total[order] - total[order[-1]]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(merged[0]), len(sums)))
        sums.append(merged)
    # From the last merge back: where each partition's windows went.
    place = {len(sums) - 1: np.arange(windows)}
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        into = np.empty(windows, dtype=np.int64)
        into[order] = place.pop(node)
        place[a], place[b] = into, into[::-1]
    return np.array([place[i][0] for i in range(len(sizes))])


def fill(sizes: list[int], length: int) -> np.ndarray:
    """A window number for each size; no window holds more than ``length``."""
    windows = max(1, math.ceil(sum(sizes) / length))
    while True:
        window = spread(sizes, windows)
        if np.bincount(window, weights=sizes, minlength=1).max() <= length:
            return window
        windows += 1


def packed_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece: its text, place and checksum, and where it went."""

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, n = word_tokens(tokenizer_path), TaskContext.get().partitionId(), 0
        closing = np.array([CLOSING_ID], dtype="<u4").tobytes()
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.encode(texts), strict=True):
                ids += closing
                for start, size in cut(len(ids) // 4, length, PIECE_TOKENS):
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + size)])
                    rows.append((doc_id, start, size, crc, len(ids) // 4, task, n := n + 1))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(pieces.mapInArrow(cut_up, f"{PIECES}, task long, n long"), "packing-pieces")
    # Sequences are numbered by their first piece's place, or by batch and window.
    number = F.shiftleft(F.col("task"), 36) + F.col("n")
    whole = pieces.where(F.col("length") == length)
    whole = whole.withColumns({"sequence_id": number * 2, "offset": F.lit(0).cast("long")})

    rest = pieces.where(F.col("length") < length)
    total = rest.agg(F.sum("length")).first()[0] or 0
    batches = math.ceil(total / (length * BATCH_WINDOWS)) or 1
    rest = rest.withColumn("batch", F.pmod(F.xxhash64("task", "n"), F.lit(batches)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["task", "n"], ignore_index=True)
        window = fill(part["length"].tolist(), length)
        part["sequence_id"] = (part["batch"] * (1 << 32) + window) * 2 + 1
        part["offset"] = part.groupby("sequence_id")["length"].cumsum() - part["length"]
        return part.drop(columns=["task", "n", "batch"])

    rest = rest.groupBy("batch").applyInPandas(pack, PACKED)
    return whole.select(*rest.columns).unionByName(rest)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 ids."""
    return packed_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
