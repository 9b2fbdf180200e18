"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes.  Offsets where both end a token cut a text
into groups; every token of one side is linked with every token of the other
side in its group.  Nearly all groups are one token on both sides with the same
bytes, so a table from each id of the first tokenizer to the id with the same
bytes in the second is made beforehand.  Links that follow this table are counted
in vectors as long as the vocabulary.  Only the other pairs are shuffled, once for
each block of documents that holds them.

Neither tokenizer joins anything across the start of a white-space run, so texts
are aligned word by word, and words seen before are looked up.

Texts that are null or empty, or that a tokenizer does not give back byte by byte,
have no tokens.  Rows are treated one by one: repeated rows and repeated ids each
count and each give a row.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crmpages.llm.bpe import byte_letters
from crmpages.llm.tables import read_table, small_batches, stored, tokenizer_file

WORD = re.compile(r"\s+\S*|\S+")
# A word known to be one token on both sides, set before texts so that no text starts with its own white space.
LEAD = " a"
CACHED_WORDS = 400_000
# Longer words are rare and not worth remembering.
CACHED_CHARS = 40

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOCUMENT = (
    "struct<doc_id:long," + ",".join(f"{c}:long" for c in COUNTS) + ",groups_sha256:string,links:binary,times:binary>"
)
BLOCKS = f"block long, documents array<{DOCUMENT}>, pairs array<struct<pair:long,docs:long>>, same array<long>"
RESULT = ["doc_id", *COUNTS[:2], "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Aligner:
    """Tokens, groups and links of texts.  A link of ids ``a`` and ``b`` is the number ``a * size_b + b``."""

    def __init__(self, byte_level_file: str, pieces_file: str):
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=pieces_file)
        letters = byte_letters()
        with open(byte_level_file, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.a_bytes = [b""] * self.size_a
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token if c in letters)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.size_b)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))

        plain = sorted(range(self.size_b), key=lambda i: not self.b.is_byte(i))  # whole pieces last, so they win
        by_bytes = {self.b_bytes[i]: i for i in plain if not self.b.is_control(i) and not self.b.is_unknown(i)}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes])
        self.number = np.min_scalar_type(self.size_a * self.size_b)
        self.known: dict[str, tuple | None] = {}

    def aligned(self, words: list[str]) -> list[tuple | None]:
        """For each word its groups as text, its links, and its token counts; None where bytes are lost."""
        text = LEAD + "".join(words)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:])
        data = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            half = len(words) // 2
            return self.aligned(words[:half]) + self.aligned(words[half:]) if half else [None]
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends)
        a_cuts = (np.searchsorted(a_ends, cuts) + 1).tolist()
        b_cuts = (np.searchsorted(b_ends, cuts) + 1).tolist()
        word_ends = np.cumsum([len(LEAD), *(len(w.encode()) for w in words)])
        groups = (np.searchsorted(cuts, word_ends) + 1).tolist()

        out, size_b = [], self.size_b
        for first, end in zip(groups, groups[1:], strict=False):
            texts, links, i, j = [], [], a_cuts[first - 1], b_cuts[first - 1]
            start = i, j
            for to_i, to_j in zip(a_cuts[first:end], b_cuts[first:end], strict=True):
                if to_i - i == to_j - j == 1:
                    texts.append(f"{a[i]}|{b[j]}")
                    links.append(a[i] * size_b + b[j])
                else:
                    texts.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
                    links += [x * size_b + y for x in a[i:to_i] for y in b[j:to_j]]
                i, j = to_i, to_j
            out.append((";".join(texts), np.array(links, self.number).tobytes(), i - start[0], j - start[1]))
        return out

    def learn(self, texts: list[list[str]]) -> None:
        """Aligns the new words of many texts in one go."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list({w for words in texts for w in words if w not in self.known and len(w) <= CACHED_CHARS and not w.isspace()})
        self.known.update(zip(new, self.aligned(new), strict=True))

    def words(self, text: str) -> list[str]:
        """A text with a leading space as words; one with a carriage return stays whole, as tokens may cross it."""
        return [" " + text] if "\r" in text else WORD.findall(" " + text)

    def document(self, words: list[str]) -> tuple:
        """Counts, digest of the groups, distinct links and how often each occurs."""
        parts = []
        for word in words:
            part = self.known[word] if word in self.known else self.aligned([word])[0]
            if part is None:
                return 0, 0, 0, 0, "", b"", b""
            parts.append(part)
        texts, links, a, b = zip(*parts, strict=True)
        groups = ";".join(texts)
        links = np.frombuffer(b"".join(links), self.number)
        distinct, times = np.unique(links, return_counts=True)
        digest = hashlib.sha256(groups.encode()).hexdigest()
        return sum(a), sum(b), groups.count(";") + 1, len(links), digest, distinct.tobytes(), times.astype("<u4").tobytes()


@lru_cache(maxsize=2)
def aligner(byte_level_file: str, pieces_file: str) -> Aligner:
    return Aligner(byte_level_file, pieces_file)


def _blocks(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Documents in blocks, with the pairs of each block that do not follow the
    table of equal bytes; one more row for each task counts those that do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        al = aligner(*files)
        same, block = np.zeros(al.size_a, np.int64), TaskContext.get().partitionId() << 33
        names = ["doc_id", *COUNTS, "groups_sha256", "links", "times"]

        def row(*values) -> pa.RecordBatch:
            types = [pa.int64(), pa.list_(document_type), pa.list_(pair_type), pa.list_(pa.int64())]
            arrays = [pa.array([v], t) for v, t in zip(values, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["block", "documents", "pairs", "same"])

        kinds = [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary()]
        document_type = pa.struct(list(zip(names, kinds, strict=True)))
        pair_type = pa.struct([("pair", pa.int64()), ("docs", pa.int64())])
        for batch in small_batches(batches):
            texts = [al.words(t) if t else [] for t in batch.column(1).to_pylist()]
            al.learn(texts)
            found = [al.document(words) if words else (0, 0, 0, 0, "", b"", b"") for words in texts]
            rows = [dict(zip(names, (i, *d), strict=True)) for i, d in zip(batch.column(0).to_pylist(), found, strict=True)]
            links, docs = np.unique(np.frombuffer(b"".join(d[5] for d in found), al.number), return_counts=True)
            a, b = np.divmod(links.astype(np.int64), al.size_b)
            known = al.same[a] == b
            same[a[known]] += docs[known]
            others = [{"pair": p, "docs": n} for p, n in zip(links[~known].tolist(), docs[~known].tolist(), strict=True)]
            yield row(block, rows, others, None)
            block += 1
        yield row(None, [], [], same.tolist())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCKS)


def aligned_documents(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """For each document its tokens, groups and links, how many links are the most
    common ones of their first id, and the sum of the links' document counts.

    What reaches the driver is as long as the first vocabulary.
    """
    files = byte_level_file, pieces_file
    al = aligner(*files)
    blocks = stored(_blocks(docs, files), "aligned-blocks")
    same = np.zeros(al.size_a, np.int64)
    for i, n in blocks.select(F.posexplode("same").alias("a", "n")).groupBy("a").agg(F.sum("n")).collect():
        same[i] = n
    pairs = blocks.where("block is not null").select("block", F.explode("pairs").alias("p")).select("block", "p.*")
    counts = stored(pairs.groupBy("pair").agg(F.sum("docs").alias("docs")), "aligned-pairs")
    best = same.copy()
    for i, n in counts.groupBy(F.expr(f"pair div {al.size_b}").alias("a")).agg(F.max("docs")).collect():
        best[i] = max(best[i], n)

    sized = pairs.select("block", "pair").join(counts, "pair").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("pair", "docs"))).alias("counts")
    )
    sized = blocks.where("block is not null").select("block", "documents").join(sized, "block", "left")
    sized = sized.select("documents", F.col("counts.pair").alias("pair"), F.col("counts.docs").alias("docs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        al = aligner(*files)
        for batch in small_batches(batches, 1):
            documents, pair, docs = (column.to_pylist()[0] for column in batch.columns)
            pair, docs = np.array([*(pair or []), -1]), np.array([*(docs or []), 0])
            for d in documents:
                links = np.frombuffer(d.pop("links"), al.number).astype(np.int64)
                times = np.frombuffer(d.pop("times"), "<u4").astype(np.int64)
                a, b = np.divmod(links, al.size_b)
                at = np.searchsorted(pair[:-1], links)
                count = np.where(al.same[a] == b, same[a], docs[at])
                d["n_best"] = int(times[count == best[a]].sum())
                d["count_sum"] = int((times * count).sum())
            columns = [pa.array([d[c] for d in documents], pa.string() if c == "groups_sha256" else pa.int64()) for c in RESULT]
            yield pa.RecordBatch.from_arrays(columns, RESULT)

    return sized.mapInArrow(run, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in RESULT))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-level tokenizer against the piece tokenizer over all ``documents``."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return aligned_documents(read_table(spark, folder, "documents"), *files)
