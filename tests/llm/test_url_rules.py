import random
import re

from crmpages.llm import url_rules
from crmpages.llm.tables import ROW

SCHEMA = "page_id long, url string, host int, verdict int"


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = m.groups() if m else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fit = [
        (len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fit, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


# Addresses made up for the test, some of them deliberately broken.
ODD = [
    None, "", "no address", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com", "http://badexample.com/en/",
    "a://b://c/d", "http://com/", "http://.com/en/", "http://x.net?/es/", "http://ÄB.net/es/1", "http://" + "a." * 5000 + "net/fr/",
]


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, 0, 0) for i, u in enumerate(urls)], SCHEMA)
    rows = url_rules.judged(pages, spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r)[1:] == plain(urls[r[ROW]["page_id"]], rules)


def test_default_rules(spark):
    check(spark, ODD * 2, url_rules.RULES)


def test_many_nested_rules(spark):
    rng = random.Random(1)
    host = lambda: ".".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, 5)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(150))}.values())
    check(spark, [f"http://{host()}{path()}" for _ in range(1500)], rules)


def test_empty_tables(spark):
    rules = spark.createDataFrame([], url_rules.RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://a.com/", 0, 0)], SCHEMA)
    assert url_rules.judged(pages, rules).first()["verdict"] == "allow"
    assert url_rules.judged(pages.limit(0), rules).count() == 0
