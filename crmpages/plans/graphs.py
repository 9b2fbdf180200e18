"""Graph jobs as iterated DataFrame joins and aggregations.

* Connected components of contacts and accounts, without a limit on rounds.
* PageRank of owners over "author works on an owner's record" edges, with
  dangling mass spread evenly, iterated to a fixed tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import blank_if_null, id_key
from crmpages.operators.components import component_roots
from crmpages.plans.feeds import contact_feed_internal, opportunity_feed_internal
from crmpages.session import ensure_checkpoint_dir
from crmpages.sources.readers import CrmSources

# ---------------------------------------------------------------- components


def contact_account_graph(src: CrmSources) -> tuple[DataFrame, DataFrame]:
    """(nodes, undirected edges) of the contact-account graph."""
    nodes = src.contacts.select(id_key("contact_id").alias("node_id"), F.lit("contact").alias("node_kind")).unionByName(
        src.accounts.select(id_key("account_id").alias("node_id"), F.lit("account").alias("node_kind"))
    ).dropDuplicates(["node_id"])
    member = src.contacts.where(F.col("account_id").isNotNull()).select(
        id_key("contact_id").alias("a"), id_key("account_id").alias("b")
    )
    ext = src.opportunity_ext
    roles = ("primary_contact_id", "partner_id", "end_user_id")
    pairs = None
    for i, x in enumerate(roles):
        for y in roles[i + 1:]:
            p = ext.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(id_key(x).alias("a"), id_key(y).alias("b"))
            pairs = p if pairs is None else pairs.unionByName(p)
    edges = member.unionByName(pairs)
    ids = nodes.select("node_id")
    edges = (
        edges.join(ids.withColumnRenamed("node_id", "a"), "a", "left_semi")
        .join(ids.withColumnRenamed("node_id", "b"), "b", "left_semi")
        .where(F.col("a") != F.col("b"))
    )
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return nodes, both.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node_id, component_id) with component_id the smallest node id of the node's component."""
    roots = component_roots(edges).withColumnsRenamed({"node": "node_id", "root": "component_id"})
    return nodes.select("node_id").join(roots, "node_id", "left").select(
        "node_id", F.coalesce("component_id", "node_id").alias("component_id")
    )


def contact_account_components(src: CrmSources) -> DataFrame:
    """Connected groups of contacts and accounts with their sizes."""
    nodes, edges = contact_account_graph(src)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(comps, "node_id").join(sizes, "component_id").select(
        "node_id", "node_kind", "component_id", "component_size"
    )


# ---------------------------------------------------------------- pagerank


def author_owner_edges(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weighted edges Created By -> Owner from both feeds (names differ, both set)."""
    def pairs(feed):
        return feed.named.select(F.col("author").alias("src"), blank_if_null("owner_name").alias("dst"))

    rows = pairs(contact_feed_internal(src, settings)).unionByName(pairs(opportunity_feed_internal(src, settings)))
    rows = rows.where((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
    return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 1000,
             chunk: int = 8) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, w).

    With the mass of dangling nodes spread evenly (like the teleport), the
    rank vector is proportional to the solution of x = 1/N + d * M x, where M
    holds the out-weight-normalised edges and dangling nodes have no column.
    Iterating that system needs no per-iteration scalar, so ``chunk``
    iterations run as one job between checkpoints; the vector is normalised
    to sum 1 at the end.  AQE picks the join strategy from the measured
    size of the rank vector (one row per node) at every iteration.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()  # read many times below
    nodes = edges.select(F.col("src").alias("name")).unionByName(edges.select(F.col("dst").alias("name"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "name string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    # A zero-weight self-loop per node makes every node a destination, so one
    # join and one aggregation per iteration yield the whole next vector.
    loops = nodes.select(F.col("name").alias("src"), F.col("name").alias("dst"), F.lit(0.0).alias("p"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    norm = norm.unionByName(loops).checkpoint().cache()
    x = nodes.select("name", F.lit(1.0 / n).alias("x"))
    for _ in range(0, max_iter, chunk):
        cur = x
        for _ in range(chunk):
            cur = norm.join(cur.select(F.col("name").alias("src"), "x"), "src").groupBy(
                F.col("dst").alias("name")).agg(
                (F.lit(1.0 / n) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x"))
        cur = cur.checkpoint()
        delta = cur.join(x.withColumnRenamed("x", "_old"), "name").agg(
            F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0]
        x = cur
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {delta} after {max_iter} iterations")
    total = x.agg(F.sum("x")).first()[0]
    norm.unpersist()
    return x.select("name", (F.col("x") / F.lit(total)).alias("rank"))


def author_owner_pagerank(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Owners ranked by influence in the graph of who works on whose records."""
    return pagerank(author_owner_edges(src, settings))


# Reference SQL: components by recursive reachability (quadratic in component
# size, so meant for small checks, not for production).
CONTACT_ACCOUNT_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT upper(contact_id) AS node_id, 'contact' AS node_kind FROM crm_contacts
  UNION ALL SELECT DISTINCT upper(account_id), 'account' FROM crm_accounts
),
raw AS (
  SELECT upper(contact_id) AS a, upper(account_id) AS b FROM crm_contacts WHERE account_id IS NOT NULL
  UNION ALL SELECT upper(primary_contact_id), upper(partner_id) FROM crm_opportunity_ext
    WHERE primary_contact_id IS NOT NULL AND partner_id IS NOT NULL
  UNION ALL SELECT upper(primary_contact_id), upper(end_user_id) FROM crm_opportunity_ext
    WHERE primary_contact_id IS NOT NULL AND end_user_id IS NOT NULL
  UNION ALL SELECT upper(partner_id), upper(end_user_id) FROM crm_opportunity_ext
    WHERE partner_id IS NOT NULL AND end_user_id IS NOT NULL
),
edges AS (
  SELECT a, b FROM raw WHERE a IN (SELECT node_id FROM nodes) AND b IN (SELECT node_id FROM nodes) AND a <> b
  UNION SELECT b, a FROM raw WHERE a IN (SELECT node_id FROM nodes) AND b IN (SELECT node_id FROM nodes) AND a <> b
),
reach(a, b) AS (
  SELECT node_id, node_id FROM nodes
  UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
),
comp AS (SELECT a AS node_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT n.node_id, n.node_kind, c.component_id, count(*) OVER (PARTITION BY c.component_id) AS component_size
FROM nodes n JOIN comp c USING (node_id)
"""
