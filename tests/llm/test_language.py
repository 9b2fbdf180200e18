import numpy as np

from crmpages.llm import language
from tests.llm.helpers import DOCUMENT_SCHEMA, documents

# Short texts written for the test.
ENGLISH = "the weather was fine and they walked through the old town with their friends"
GERMAN = "das Wetter war schön und sie gingen mit ihren Freunden durch die alte Stadt"


def corpus(spark):
    english = documents(spark, [" ".join(np.roll(ENGLISH.split(), i)) for i in range(20)])
    return english.union(documents(spark, [" ".join(np.roll(GERMAN.split(), i)) for i in range(19)], lang="de"))


def test_texts_get_their_language(spark):
    known = language.learn(corpus(spark).union(documents(spark, [None, ENGLISH], lang=None)))
    assert known.languages == ["en", "de"]
    texts = ["they walked with the friends", "und die Freunde gingen durch", None, "", "123 --- !", "½ ② 123 ²", "漢字", "the town " * 20_000]
    rows = language.with_language(documents(spark, texts).selectExpr("*", "1 as score"), known).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "und", "und", "und", "und", "en", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows) and rows[0]["score"] > 0.6 and rows[6]["score"] == 0


def test_filter_returns_every_language_of_a_group():
    groups = np.arange(1, 2000, dtype=np.uint64) * np.uint64(7919)
    masks = np.where(groups % 2 == 0, 3, 1).astype(np.uint64)[:, None]
    known = language.filter_of(["a", "b"], groups, [[0, 1] if g % 2 == 0 else [0] for g in groups])
    found = np.bitwise_and.reduce([known.slots[at] for at in language.slots_of(groups, len(known.slots))])
    assert ((found & masks) == masks).all() and (found != masks).mean() < 0.05


def test_nothing_to_learn_from(spark):
    known = language.learn(spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert language.with_language(documents(spark, ["text"]), known).first()["lang_pred"] == "und"
    assert language.with_language(spark.createDataFrame([], DOCUMENT_SCHEMA), known).count() == 0


def test_any_number_of_languages(spark):
    # Made-up languages, each with letters of its own.
    texts = [" ".join(chr(0x4E00 + 40 * i + k) * 3 for k in range(30)) for i in range(70)]
    docs = spark.createDataFrame([(t, f"l{i:02}") for i, t in enumerate(texts) for _ in range(3)], "text string, lang string")
    known = language.learn(docs)
    assert [language.predicted(t, known)[0] for t in texts] == [f"l{i:02}" for i in range(70)]
