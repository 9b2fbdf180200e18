import hashlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crmpages.llm import alignment
from crmpages.llm.bpe import byte_letters
from crmpages.llm.tables import tokenizer_file
from tests.llm.helpers import DOCUMENT_SCHEMA, documents

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
A = Tokenizer.from_file(FILES[0])
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=FILES[1])
LETTERS = byte_letters()

# Texts made up for the test, some of them deliberately odd.
ODD = [None, "", " ", "  \n\n a  b", "x\r\ny;\r\r z", "a▁b", "<s>x</s><|endoftext|> <unk>", "\U0001f600é é 　z \x85\xa0\x1c",
       "the Shining tokenizers realign unbelievably", "heedbleeanin " * 3000, "a" * 3000, "\ttab\x00zero ", " lead", "trail  "]


def groups_of(text):
    """Groups of one text, from whole encodings and single steps through its bytes."""
    if not text:
        return []
    data = (" " + text).encode()
    a = [(i, bytes(LETTERS[c] for c in A.id_to_token(i))) for i in A.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode()) for i in B.encode(text)]
    if b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
        return []
    out, left, right, i, j, size_a, size_b = [], [], [], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if size_a <= size_b and i < len(a):
            left.append(a[i][0])
            size_a += len(a[i][1])
            i += 1
        else:
            right.append(b[j][0])
            size_b += len(b[j][1])
            j += 1
        if size_a == size_b:
            out.append((left, right))
            left, right = [], []
    return out


def plain(texts):
    """The expected rows, in the order of the texts."""
    all_groups = [groups_of(t) for t in texts]
    links = [[(x, y) for g, h in groups for x in g for y in h] for groups in all_groups]
    docs, best = defaultdict(int), defaultdict(int)
    for found in links:
        for pair in set(found):
            docs[pair] += 1
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    rows = []
    for groups, found in zip(all_groups, links):
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        rows.append((
            sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(found),
            sum(docs[p] == best[p[0]] for p in found), sum(docs[p] for p in found),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=50) | st.text("ab \n\t'str.e\r;}<|endoftext|>0▁", max_size=60))
def test_same_groups_as_whole_encodings(text):
    al = alignment.aligner(*FILES)
    words = al.words(text) if text else []
    al.learn([words])
    got = al.document(words) if words else (0, 0, 0, 0, "", b"", b"")
    n_a, n_b, n_groups, n_links, _, _, digest = plain([text])[0]
    assert got[:5] == (n_a, n_b, n_groups, n_links, digest)


def test_corpus_counts_against_a_plain_version(spark, sf001):
    own = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    texts = ODD + own + ODD
    docs = documents(spark, texts).repartition(5).withColumn("links", F.lit(1)).withColumn("block", F.lit("x"))
    got = alignment.aligned_documents(docs, *FILES).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(plain(texts))]


def test_repeated_ids_and_empty_table(spark):
    rows = [(None, "one two", None, None, None), (None, "one two", None, None, None)]
    got = alignment.aligned_documents(spark.createDataFrame(rows, DOCUMENT_SCHEMA), *FILES).collect()
    assert [r["count_sum"] for r in got] == [4, 4]
    assert alignment.aligned_documents(spark.createDataFrame([], DOCUMENT_SCHEMA), *FILES).count() == 0
