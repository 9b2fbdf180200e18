import re
from collections import Counter

from crmpages.llm import quality
from tests.llm.helpers import DOCUMENT_SCHEMA, documents


def plain_counts(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            repeated.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def prose(i, n=60):
    return " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(n))


# Texts made up for the test.
ODD = [None, "", " \t\n ", "a", "é ü 漢字 \U0001f600 x", "a b c d e f g h " * 3, "x\n\nx\n x\nx", "#" * 50, "one two " * 3000]


def test_counts_match_a_plain_version(spark):
    texts = ODD + [prose(i) for i in range(5)] + [prose(1) + " " + prose(1)]
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality.scored(documents(spark, texts)).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    clean = [prose(i) for i in range(300)]
    noisy = [w + " ### ***" for w in prose(1).split()]
    plain = documents(spark, clean + [" ".join(noisy)])
    got = {r["doc_id"]: r["kept"] for r in quality.scored(plain).collect()}
    assert not got[300] and all(got[i] for i in range(300))
    # Where every text of a source is written so, the same text is usual.
    tables = documents(spark, [" ".join(w + " ### ***" for w in t.split()) for t in clean], source="b")
    assert quality.scored(plain.union(tables)).where("kept and doc_id < 300").count() == 600


def test_limits_change_gradually_with_the_size_of_a_group(spark):
    clean = documents(spark, [prose(i) for i in range(300)])

    def limit(n):
        """The limit on symbols in a source of ``n`` texts that all hold many."""
        tables = documents(spark, [" ".join(w + " ###" for w in prose(i).split()) for i in range(n)], source="b")
        counts = quality.with_counts(clean.union(tables)).selectExpr("*", "_row.lang", "_row.source")
        return quality.group_limits(counts).where("source = 'b'").first()["max_symbol_share"]

    few, almost, full = limit(20), limit(199), limit(200)
    assert few < almost < full and full - almost < 0.01


def test_much_junk_does_not_lift_its_own_limit(spark):
    clean = [prose(i) for i in range(300)]
    junk = [" ".join(w + " ###" for w in prose(i).split()) for i in range(180)]
    kept = quality.scored(documents(spark, clean + junk)).where("kept")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(300))


def test_filter_keeps_input_rows_and_columns(spark):
    docs = documents(spark, [prose(i) for i in range(40)] + ["too short", None]).selectExpr("*", "1 as n_words", "'x' as kept")
    kept = quality.filtered(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == 80


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert quality.scored(empty).count() == 0
    assert quality.filtered(empty).count() == 0
