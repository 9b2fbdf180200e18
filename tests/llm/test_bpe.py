import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmpages.llm import bpe
from crmpages.llm.tables import tokenizer_file
from tests.llm.helpers import DOCUMENT_SCHEMA, documents

PATH = tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)

# Texts made up for the test, some of them deliberately odd.
ODD = [None, "", " ", "  \n\n a  b", "it's they'll DON'T", "a" * 5000, "<|endoftext|>x<|endoftext|>", "漢字 \U0001f600é", "\x85\xa0\x1c x", "word " * 4000]


def check(text):
    ids = bpe.codec(PATH).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert bpe.codec(PATH).decode(ids) == text


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text("ab \n'str.e<|endoftext|>0", max_size=80))
def test_same_ids_as_the_library(text):
    check(text)


def test_odd_texts_and_digests(spark):
    for text in ODD:
        check(text or "")
    rows = bpe.with_tokens(documents(spark, ODD + ODD), PATH).collect()
    assert [r["decoded"] for r in rows] == [t or "" for t in ODD + ODD]


def test_empty_table(spark):
    assert bpe.with_tokens(spark.createDataFrame([], DOCUMENT_SCHEMA), PATH).count() == 0
