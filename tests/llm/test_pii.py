import re

from hypothesis import given, settings
from hypothesis import strategies as st

from crmpages.llm import pii
from tests.llm.helpers import DOCUMENT_SCHEMA, documents

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def valid(label, match):
    digits = re.sub("[^0-9]", "", match)
    if label == 1:
        return all(int(p) <= 255 for p in match.split("."))
    if label == 2:
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return label == 0 or 9 <= len(digits) <= 15


def plain(text):
    return sorted(
        (m.start(), label, m.end())
        for label, p in enumerate(PATTERNS)
        for m in re.finditer(p, text)
        if valid(label, m[0])
    )


@settings(max_examples=1500, deadline=None)
@given(st.text("a.@-+0123 ", max_size=60) | st.text("4 -0", min_size=12, max_size=40))
def test_patterns_match_a_plain_search(text):
    assert pii.found_by_pattern(text) == plain(text)


# Personal data made up for the test.
NOTE = "Write to jane.roe@example.org or call +49 30 1234567. " + "filler words " * 50 + "Again: jane.roe, (030) 1234567, not 7654321 00."


def test_repeated_forms_take_the_label_of_the_found_one(spark):
    docs = documents(spark, [NOTE] * 3 + [None, "", "x" * 100_000, "1234567 " * 3000]).selectExpr("*", "'x' as spans")
    rows = {r["doc_id"]: r for r in pii.with_personal_data(docs).collect()}
    assert [NOTE[s["start"] : s["end"]] for s in rows[0]["base"]] == ["jane.roe@example.org", "+49 30 1234567"]
    assert [(s["kind"], NOTE[s["start"] : s["end"]]) for s in rows[0]["spans"]][2:] == [
        ("email", "jane.roe"),
        ("phone", "030) 1234567"),
    ]
    assert all(not rows[i]["spans"] for i in (3, 4, 5, 6))


def test_masking_keeps_other_text_and_columns(spark):
    docs = documents(spark, [NOTE, None, "clean"])
    out = pii.masked(docs)
    assert out.columns == docs.columns
    texts = [r["text"] for r in out.orderBy("doc_id").collect()]
    assert texts[0].startswith("Write to [email] or call [phone]. filler") and "roe" not in texts[0]
    assert texts[1:] == [None, "clean"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert pii.with_personal_data(empty).count() == 0
    assert pii.masked(empty).count() == 0
