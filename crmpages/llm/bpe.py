"""Byte-pair encoding without merge queues, and decoding by an offset table.

The usual encoder repeats the best-ranked merge until none is left.  The result
can be told from its neighbours alone: a row of tokens is the encoding of a text
exactly if every two neighbours, merged on their own, stay those two tokens.  So
the encoder takes the longest vocabulary entry at each place, as found by one
Aho-Corasick pass, checks it against the token before, and steps back where no
entry fits.  Each place is given up at most once, so the time is linear.

Null text counts as empty.  Rows are encoded one by one, so repeated rows and
ids each give their own row.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import read_table, small_batches, tokenizer_file

# How byte-level vocabularies of this kind cut a text before merging.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 1_000_000
# Longer pieces are rare and not worth remembering.
CACHED_CHARS = 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes for the code points from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.vocabulary = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, bytes] = {}

        self.matches = ahocorasick.Automaton()
        for token in self.vocabulary:
            if self.merged(token) == [token]:  # the others never come out of merging
                self.matches.add_word(token.decode("latin-1"), token)
        self.matches.make_automaton()
        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_text = regex.compile(f"({special})") if special else None

        entries = self.vocabulary | {t.encode(): i for t, i in self.special.items()}
        by_id = {i: t for t, i in entries.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.offsets = np.cumsum([0, *map(len, tokens)])
        self.all_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of a few bytes by repeated merging, the best-ranked pair first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(p, len(self.ranks)) for p in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self.ranks):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: bytes, right: bytes) -> bool:
        fit = self.fits.get((left, right))
        if fit is None:
            fit = self.fits[left, right] = self.merged(left + right) == [left, right]
        return fit

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        starting: list[list[bytes]] = [[] for _ in data]
        for last, token in self.matches.iter(data.decode("latin-1")):
            starting[last + 1 - len(token)].append(token)  # the longest comes last
        tokens: list[bytes] = []
        given_up, at = bytearray(len(data) + 1), 0
        while at < len(data):
            while starting[at]:
                token = starting[at].pop()
                if not given_up[at + len(token)] and (not tokens or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    at += len(token)
                    break
            else:
                given_up[at] = True
                at -= len(tokens.pop())
        return np.array([self.vocabulary[t] for t in tokens], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        parts = self.special_text.split(text) if self.special_text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], dtype="<u4").tobytes())
                continue
            pieces = PIECE.findall(part)
            try:
                out.append(b"".join(map(self.known.__getitem__, pieces)))
            except KeyError:
                out.extend(map(self.remembered, pieces))
        return b"".join(out)

    def remembered(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.encode_piece(piece)
            if len(piece) <= CACHED_CHARS:
                if len(self.known) >= CACHED_PIECES:
                    self.known.clear()
                    self.fits.clear()
                self.known[piece] = ids
        return ids

    def decode(self, ids: bytes) -> str:
        """Text of ids, gathered from the bytes of all tokens by their offsets."""
        ids = np.frombuffer(ids, dtype="<u4")
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.all_bytes[index].tobytes().decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def with_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded`` text of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_path)
        for batch in small_batches(batches):
            ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
            decoded = pa.array([bpe.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for all ``documents``."""
    df = with_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return df.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
