"""Allow and block rules for page addresses, matched in one sorted sweep.

A rule names a host, which stands for its subdomains too, and the start of a
path; the longest rule that fits an address decides.  With the host's labels
reversed, ``example.com/en/`` becomes the key ``com.example?/en/``, and the
addresses that it covers are exactly the keys that start so: one interval of the
sorted keys.  Intervals either nest or lie apart.  So rules and addresses are
sorted together, and the last rule before an address, with the rules around it,
is the stack of rules that may still be open there.

An address without ``://``, or null, has an empty host and path, which only
rules with an empty host fit.  Every page gets one row, repeated rows and ids included.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmpages.llm.tables import ROW, packed, read_table, stored

RULE_SCHEMA = "host string, path string, verdict string"
# Hosts, starts of paths and verdicts that apply when a job names no others.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UNLISTED = "allow"
# Stands between host and path; neither can hold it.
MARK = "?"


def part_of(url: Column, group: int) -> Column:
    """The host (1) or path (2) of an address."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(part_of(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def key_of(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit(MARK), path)


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def stacked(rules: DataFrame) -> DataFrame:
    """``key`` and ``stack`` of each rule: itself and the rules around it, the longest first.

    Of rules that contradict each other, ``block`` wins.
    """
    df = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    size = F.length("host") + F.length("path")
    rule = F.struct(size.alias("size"), F.length("host").alias("host_size"), "key", F.concat("host", "path").alias("rule"), "verdict")
    df = df.withColumn("key", key_of(reversed_labels(F.col("host")), F.col("path"))).select("key", rule.alias("around"))
    starts = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))
    inner = df.select(F.col("key").alias("inner"), F.explode(starts).alias("key"))
    stack = F.sort_array(F.collect_list("around"), asc=False).alias("stack")
    return inner.join(df, "key").groupBy(F.col("inner").alias("key")).agg(stack)


def swept(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """``targets`` (with a ``key``) and the longest ``rule`` whose key theirs starts with."""
    rows = targets.withColumn("stack", F.lit(None)).unionByName(stacked(rules), allowMissingColumns=True)
    # Ranges of the sorted keys; stored, since their numbers must not change any more.
    rows = stored(rows.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "url-sweep")
    # The last rule of earlier ranges; one row for each range.
    last = rows.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select("range", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    # A rule comes before the addresses with its own key.
    so_far = Window.partitionBy("range").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("open", F.last("stack", ignorenulls=True).over(so_far)).where(F.col("stack").isNull())
    rows = rows.join(F.broadcast(before), "range").withColumn("open", F.coalesce("open", "before"))
    fitting = F.filter("open", lambda r: F.col("key").startswith(r["key"]))
    return rows.select(*targets.columns, F.get(fitting, F.lit(0)).alias("rule"))


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The input rows, packed, with ``host``, ``path``, ``rule`` and ``verdict``."""
    pages = packed(pages, host_of(pages["url"]).alias("host"), part_of(pages["url"], 2).alias("path"))
    # Parent hosts with more labels than any rule's fit none.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.slice(reversed_labels(F.col("host")), 1, deepest)
    parents = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.slice("labels", F.lit(1), n))
    addresses = pages.select("host", "path").distinct().withColumn("labels", labels)
    addresses = addresses.where(F.size("labels") > 0).select("host", "path", F.explode(parents).alias("parent"))
    targets = addresses.select("host", "path", key_of(F.col("parent"), F.col("path")).alias("key"))
    best = swept(targets, rules).groupBy("host", "path").agg(F.max("rule").alias("rule"))
    df = pages.join(best, ["host", "path"], "left")
    verdict = F.coalesce(F.col("rule.verdict"), F.lit(UNLISTED))
    return df.select(ROW, "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the address of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    df = judged(pages, spark.createDataFrame(RULES, RULE_SCHEMA))
    return df.select(F.col(ROW)["page_id"].alias("page_id"), "host", "path", "rule", "verdict")
