import math

import pytest

from crmpages.functions.text import scrub_email_body, strip_braces, strip_entities, strip_tags, strip_tokens
from crmpages.plans import activities as a
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck

CASES = [
    (a.email_body_scrub, a.EMAIL_BODY_SCRUB_SQL),
    (a.strip_markup_tags, a.STRIP_MARKUP_TAGS_SQL),
    (a.strip_style_tokens, a.STRIP_STYLE_TOKENS_SQL),
    (a.strip_brace_blocks, a.STRIP_BRACE_BLOCKS_SQL),
    (a.strip_html_entities, a.STRIP_HTML_ENTITIES_SQL),
    (a.activity_code_labels, a.ACTIVITY_CODE_LABELS_SQL),
    (a.activity_author_filter, a.ACTIVITY_AUTHOR_FILTER_SQL),
    (a.activity_regarding_resolution, a.ACTIVITY_REGARDING_RESOLUTION_SQL),
    (a.regarding_name_drift, a.REGARDING_NAME_DRIFT_SQL),
    (a.owner_monthly_activity, a.OWNER_MONTHLY_ACTIVITY_SQL),
    (a.activity_hourly_profile, a.ACTIVITY_HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, folder, fn, sql, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(fn(CrmSources(spark, base)), duck(base), sql)


SCRUB_CASES = [
    ("<style>v\\:* {a:b} o\\:* {a:b} .shape {a:b}</style><p>Hi&nbsp;there</p>", "     Hithere"),
    ("a < b", "a < b"),
    ("a < b and c > d", "a  d"),
    ("x{a{b}c}y", "xc}y"),
    ("<p\nclass=x>ok</p>", "ok"),
    ("&lt;b&gt;x", "bx"),
    ("R&D &#39;q&#x27;", "R&D q"),
    ("map.SHAPEfile", "mapfile"),
    ("v<i>\\:*z", "z"),
]


def test_scrub_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SCRUB_CASES)], "i int, t string")
    got = {r["i"]: r["s"] for r in df.select("i", scrub_email_body("t").alias("s")).collect()}
    assert [got[i] for i in range(len(SCRUB_CASES))] == [want for _, want in SCRUB_CASES]


def test_single_steps(spark):
    df = spark.createDataFrame([("<b>a</b> {x} &amp; v\\:*.Shape <",)], "t string")
    r = df.select(strip_tags("t"), strip_braces("t"), strip_entities("t"), strip_tokens("t")).first()
    assert r[0] == "a {x} &amp; v\\:*.Shape <"
    assert r[1] == "<b>a</b>  &amp; v\\:*.Shape <"
    assert r[2] == "<b>a</b> {x}  v\\:*.Shape <"
    assert r[3] == "<b>a</b> {x} &amp;  <"


def test_sample_is_reproducible_and_within_bounds(spark, sf01):
    src = CrmSources(spark, sf01)
    s1 = a.activity_sample_by_type(src)
    s2 = a.activity_sample_by_type(src)
    rows = s1.collect()
    assert sorted(rows) == sorted(s2.collect())
    assert len({r.activity_id for r in rows}) == len(rows)
    counts = {r.type_code: r["count"] for r in src.activities.dropDuplicates(["activity_id"]).groupBy("type_code").count().collect()}
    kept = {}
    for r in rows:
        kept[r.type_code] = kept.get(r.type_code, 0) + 1
    for code, m in counts.items():
        k = kept.get(code, 0)
        assert abs(k - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 2


def test_top_terms_laws(spark, sf01):
    src = CrmSources(spark, sf01)
    con = duck(sf01)
    exact = dict(con.execute(
        r"""SELECT term, count(*) FROM (SELECT unnest(regexp_split_to_array(lower(subject), '[^\p{L}\p{Nd}]+')) AS term
            FROM (SELECT DISTINCT activity_id, subject FROM crm_activities) WHERE subject IS NOT NULL)
            WHERE term <> '' GROUP BY term""").fetchall())
    total = sum(exact.values())
    got = {r.term: r.approx_count for r in a.approx_top_subject_terms(src).collect()}
    assert len(got) <= 100
    top200 = set(sorted(exact, key=lambda t: (-exact[t], t))[:200])
    for term, c in exact.items():
        if c > 0.01 * total:
            assert term in got
    for term, c in got.items():
        assert term in top200
        assert exact[term] <= c <= exact[term] + 0.001 * total


def test_authors_per_month_within_5pct(spark, sf01):
    src = CrmSources(spark, sf01)
    exact = dict(duck(sf01).execute(
        "SELECT CAST(date_trunc('month', created_on) AS DATE), count(DISTINCT upper(owner_id)) FROM crm_activities "
        "WHERE created_on IS NOT NULL AND owner_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.approx_authors for r in a.approx_authors_per_month(src).collect()}
    assert set(got) == set(exact)
    for m, v in got.items():
        assert abs(v - exact[m]) <= 0.05 * exact[m]
