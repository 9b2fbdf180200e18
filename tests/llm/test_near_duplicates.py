import random
import re

from crmpages.llm import near_duplicates
from tests.llm.helpers import DOCUMENT_SCHEMA, documents


def plain(texts, words_each, percent=80):
    sets = []
    for t in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
        size = min(words_each, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def edited(rng, text, share):
    return " ".join(f"x{rng.randrange(9999)}" if rng.random() < share else w for w in text.split())


def corpus():
    rng = random.Random(4)
    texts = [None, "", "  ", "One", "one", "one two", "ONE two", "two one"]
    for _ in range(30):
        base = " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 300)))
        texts += [base, base, base.upper()] + [edited(rng, base, rng.random() * 0.15) for _ in range(6)]
    base = " ".join(f"v{rng.randrange(400)}" for _ in range(150))
    texts += [edited(rng, base, rng.random() * 0.2) for _ in range(150)]
    rng.shuffle(texts)
    return texts


def test_same_groups_as_comparing_everything(spark, monkeypatch):
    texts = corpus()
    docs = documents(spark, texts).selectExpr("*", "1 as size", "'x' as a")
    # The small block size makes long posting lists meet block by block.
    for words_each, block in ((2, near_duplicates.BLOCK), (5, 20)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        rows = near_duplicates.grouped(docs, words_each).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == plain(texts, words_each)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [text, text + " more", None, None, "other text"])
    left = near_duplicates.deduplicated(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3, 4]
    # Repeated rows and rows without an id count as copies; rows without words all stay.
    without_id = docs.selectExpr("cast(null as long)", "text", "lang", "source", "n_chars")
    left = near_duplicates.deduplicated(docs.union(docs).union(without_id).union(without_id)).collect()
    assert len([r for r in left if r["text"] is None]) == 8
    assert len([r for r in left if r["text"] and r["text"].startswith("w0")]) == 1
    assert len([r for r in left if r["text"] == "other text"]) == 1
    assert near_duplicates.deduplicated(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0


def test_different_texts_with_one_id_link_their_copies(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "vw")
    docs = spark.createDataFrame([(1, one + " x"), (5, one), (5, two), (5, None), (3, two + " x")], "doc_id long, text string")
    rows = {(r["doc_id"], r["n_shingles"] > 0): r["component_id"] for r in near_duplicates.grouped(docs).collect()}
    assert rows == {(1, True): 1, (5, True): 1, (3, True): 1, (5, False): 5}


def test_pairs_to_confirm_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    confirmed, counts = near_duplicates.confirmed, []

    def counted(*arguments):
        pairs = confirmed(*arguments)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    rng = random.Random(7)
    base = " ".join(f"v{i}" for i in range(150))
    texts = [edited(rng, base, rng.random() * 0.12) for _ in range(400)]
    rows = near_duplicates.grouped(documents(spark, texts), 2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == plain(texts, 2)
    assert sum(counts) < 400 * near_duplicates.COORDINATES
