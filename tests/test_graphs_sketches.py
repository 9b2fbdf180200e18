import time

import numpy as np
from pyspark.sql import functions as F

from crmpages.plans import graphs, sketches
from crmpages.plans.feeds import contact_feed_internal, opportunity_feed_internal
from crmpages.sources import CrmSources


def test_components_equal_union_find(spark, odd):
    src = CrmSources(spark, odd)
    nodes, edges = graphs.contact_account_graph(src)
    node_ids = [r.node_id for r in nodes.collect()]
    parent = {n: n for n in node_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges.collect():
        ra, rb = find(e.a), find(e.b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in node_ids:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.node_id: (r.component_id, r.component_size) for r in graphs.contact_account_components(src).collect()}
    assert got == want
    assert max(s for _, s in want.values()) > 1


def test_pagerank_equals_power_iteration(spark, sf001):
    src = CrmSources(spark, sf001)
    edges = graphs.author_owner_edges(src).collect()
    names = sorted({e.src for e in edges} | {e.dst for e in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e.dst], idx[e.src]] += e.w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    t = time.time()
    got = {x.name: x.rank for x in graphs.author_owner_pagerank(src).collect()}
    assert time.time() - t < 300
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-10


def test_quantiles_within_rank_error(spark, sf01):
    src = CrmSources(spark, sf01)
    rows = sketches.approx_history_quantiles(src).collect()
    for kind, feed in (("contact", contact_feed_internal(src)), ("opportunity", opportunity_feed_internal(src))):
        sizes = sorted(r["count"] for r in feed.df.groupBy("_key").count().collect())
        n = len(sizes)
        mine = {r.q: r for r in rows if r.entity_kind == kind}
        assert set(mine) == {0.5, 0.9, 0.99, 1.0}
        assert mine[1.0].value == sizes[-1]
        for q, r in mine.items():
            assert r.entities == n
            lo = sizes.index(r.value) + 1
            hi = n - sizes[::-1].index(r.value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_entities_per_author_within_5pct(spark, sf01):
    src = CrmSources(spark, sf01)
    c = contact_feed_internal(src).df.select("author", "_key")
    o = opportunity_feed_internal(src).df.select("author", "_key")
    exact = {r.author: r.n for r in c.unionByName(o).groupBy("author").agg(F.count_distinct("_key").alias("n")).collect()}
    got = {r.created_by: r.approx_entities for r in sketches.approx_entities_per_author(src).collect()}
    assert set(got) == set(exact)
    errs = sorted(abs(got[a] - exact[a]) / exact[a] for a in exact)
    assert errs[-1] <= 0.10
    assert errs[int(0.95 * (len(errs) - 1))] <= 0.05


def test_components_match_sql(spark, sf001):
    from tests.helpers import assert_same_rows, duck

    assert_same_rows(graphs.contact_account_components(CrmSources(spark, sf001)), duck(sf001),
                     graphs.CONTACT_ACCOUNT_COMPONENTS_SQL)
