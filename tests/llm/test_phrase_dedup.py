import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crmpages.llm import phrase_dedup
from tests.llm.helpers import DOCUMENT_SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts):
    """Expected word counts and kept words, from a table of all passages."""
    words = [WORD.findall(t or "") for t in texts]
    passages = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - 34) if passages[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def made_texts():
    """Made-up texts: shared passages around the least length, near copies, periods, odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    some = lambda n: rng.choices(words, k=n)
    shared = [some(n) for n in (33, 34, 35, 36, 50, 200)]
    texts = []
    for _ in range(60):
        parts = [x for s in rng.sample(shared, 3) for x in (*some(rng.randint(0, 9)), *s[rng.randint(0, 2) :])]
        texts.append(rng.choice(" \n\t").join(parts))
    copy = some(400)
    for i in range(40):  # near copies, each with another word here and there
        own = list(copy)
        for j in range(i, 400, 57):
            own[j] = f"x{i}"
        texts.append(" ".join(own))
    odd = [None, "", " \n ", "a", "a " * 34, "a " * 35, "a " * 36, "b c " * 30, "\xa0 " + " ".join(copy[:40]), " ".join(some(9000)), "z" * 5000]
    return texts + odd + texts[:3] + [" ".join(some(35))]


@pytest.mark.parametrize("block_rows", [7, 5000])
def test_same_as_a_table_of_all_passages(spark, monkeypatch, block_rows):
    monkeypatch.setattr(phrase_dedup, "WORDS_PER_GROUP", 9000)
    texts = made_texts()
    docs = documents(spark, texts).repartition(4).withColumn("block", F.lit("x")).withColumn("words", F.lit(None))
    got = phrase_dedup.without_passages(docs, block_rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(plain(texts))]


def test_given_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    got = phrase_dedup.documents_without_passages(spark, sf001).orderBy("doc_id").collect()
    want = plain([r["text"] for r in rows])
    assert [(r["n_words"], r["n_removed"]) for r in got] == [r[:2] for r in want]
    assert sum(r["n_removed"] for r in got) > 0


def test_repeated_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    rows = [(None, text, None, None, None), (None, text + " end", None, None, None)]
    got = phrase_dedup.without_passages(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert sorted((r["n_removed"], r["text"]) for r in got) == [(40, ""), (40, "end")]
    assert phrase_dedup.without_passages(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0
