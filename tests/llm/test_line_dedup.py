import random

from crmpages.llm import line_dedup
from crmpages.llm.tables import ROW
from tests.llm.helpers import DOCUMENT_SCHEMA, documents


def line(rng, words=12):
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(words))


def cleaned(docs):
    return {r[ROW]["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.without_repeats(docs).collect()}


def test_shared_passages_stay_once_and_other_lines_stay(spark):
    rng = random.Random(5)
    passage = [line(rng) for _ in range(12)]
    long_line = line(rng, 60)
    own = [[line(rng) for _ in range(6)] for _ in range(12)]
    texts = ["\n".join(o[:3] + passage + o[3:] + [long_line]) for o in own]
    got = cleaned(documents(spark, texts).repartition(3))
    assert got[0] == (texts[0], 0)
    for i in range(1, 12):
        left = got[i][0].split("\n")
        assert [x for x in left if x in own[i]] == own[i]
        assert len(left) <= 8 and long_line not in left  # at most a line at each edge is missed
        assert got[i][1] == len(texts[i].split("\n")) - len(left)


def test_short_passages_go_whole_whatever_stands_around_them(spark):
    rng = random.Random(7)
    texts, want = [], []
    for words in ((27, 35), (6, 44), (48, 2, 3), (20, 1, 30), (15, 15, 15, 15), (2, 3, 2, 45)) * 5:
        passage = [line(rng, n) for n in words]
        for copy in range(2):
            own = [line(rng) for _ in range(4)]
            texts.append("\n".join(own[:2] + passage + own[2:]))
            want.append(("\n".join(own), len(passage)) if copy else (texts[-1], 0))
    assert cleaned(documents(spark, texts).repartition(3)) == dict(enumerate(want))


def test_a_passage_of_equal_lines_keeps_one_copy(spark):
    got = cleaned(documents(spark, ["\n".join(["one two three"] * 100)]))
    assert got[0] == ("\n".join(["one two three"] * 4), 96)


def test_null_ids_lose_their_repeats(spark):
    rng = random.Random(8)
    passage, own = [line(rng, 30) for _ in range(2)], [line(rng) for _ in range(2)]
    docs = documents(spark, ["\n".join([x, *passage]) for x in own]).selectExpr("cast(null as long) as doc_id", "text")
    assert sorted(r["removed_lines"] for r in line_dedup.without_repeats(docs).collect()) == [0, 2]


def test_odd_texts(spark):
    rng = random.Random(6)
    page = "\n".join(line(rng) for _ in range(8))
    texts = [None, "", "\n\n\n", "short\nlines", "short\nlines", page + "\n" + page, "\n".join(line(rng, 3) for _ in range(5000))]
    docs = documents(spark, texts).selectExpr("*", "1 as lines", "'x' as gone")
    got = cleaned(docs.union(docs))
    assert all(got[i] == (texts[i], 0) for i in (0, 1, 2, 3, 4, 6))
    assert got[5][0].startswith(page) and 6 <= got[5][1] <= 8
    assert line_dedup.without_repeats(docs.union(docs)).count() == 14
    assert line_dedup.without_repeats(spark.createDataFrame([], DOCUMENT_SCHEMA)).count() == 0
