import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from crmpages.llm import packing
from crmpages.llm.tables import tokenizer_file
from tests.llm.helpers import DOCUMENT_SCHEMA, documents

PATH = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)


def test_every_id_in_one_piece_and_little_padding(spark):
    # Texts made up for the test, some of them deliberately odd.
    texts = [None, "", " \n", "Σ ΑΣ\x85É́ ́x <|endoftext|>", "long words " * 9000]
    texts += [" ".join(f"w{i * k % 89} text" for k in range(i * 3 % 700)) for i in range(400)]
    rows = packing.packed_documents(documents(spark, texts).repartition(3), PATH).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r["length"] for r in rows) / (2048 * len(sequences)) > 0.98


def test_window_count_rises_when_capacity_is_exceeded():
    window = packing.fill([6, 6, 6], 10)
    assert len(set(window)) == 3
    assert packing.fill([], 10).tolist() == []


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["same text"])
    rows = packing.packed_documents(docs.union(docs), PATH).collect()
    assert [r["length"] for r in rows] == [3, 3]
    assert packing.packed_documents(spark.createDataFrame([], DOCUMENT_SCHEMA), PATH).count() == 0
