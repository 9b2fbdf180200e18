"""Incremental search for secrets in every version of every document.

A text is known by its hash, wherever and however often it occurs.  The ledger,
a Parquet folder, holds one row for each text and rule version ever scanned,
with what was found.  A run scans only the texts that the ledger lacks for the
present rules, adds them to it, and joins the findings back to all rows.  New
rules have a new version, so all texts are scanned again.

Null text counts as empty.  Every input row gets one result row, repeated rows
and ids included.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmpages.llm.spans import SPAN, count_of, spans_text
from crmpages.llm.tables import ROW, packed, read_table
from crmpages.session import checkpoint_root

LEDGER = f"blob_id string, rules string, spans array<{SPAN}>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


RULES = (
    Rule(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=12,
    ),
    # The shortest lengths stand in the patterns: what they leave out would be dropped anyway.
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


def version_of(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def scanned(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (``blob_id``, ``text``; one row for each id)."""
    df = blobs.withColumns({f"m{i}": F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)) for i, r in enumerate(rules)})
    # What lies between the matches gives their places.
    df = df.withColumns(
        {f"g{i}": F.when(F.size(f"m{i}") > 0, F.split("text", r.pattern)) for i, r in enumerate(rules)}
    )

    def placed(i: int) -> Column:
        def place(match: Column, nr: Column) -> Column:
            gap = F.length(F.get(f"g{i}", nr))
            size = F.length(match)
            return F.struct(
                F.lit(i).alias("rank"), gap.alias("gap"), size.alias("size"), match.alias("match"), nr.alias("nr")
            )

        return F.transform(f"m{i}", place)

    # One row for each match, or one empty row; the texts stay behind.
    df = df.select("blob_id", F.inline_outer(F.concat(*map(placed, range(len(rules))))))
    so_far = Window.partitionBy("blob_id", "rank").orderBy("nr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))

    valid, kind = F.lit(False), F.lit(None)
    for i, r in enumerate(rules):
        own = F.col("rank") == i
        long_enough = F.length(F.regexp_extract("match", r.pattern, r.group)) >= r.min_chars if r.min_chars else F.lit(True)
        valid, kind = F.when(own, long_enough).otherwise(valid), F.when(own, F.lit(r.kind)).otherwise(kind)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end", kind.alias("kind"))
    df = df.groupBy("blob_id").agg(F.sort_array(F.collect_list(F.when(valid, span))).alias("spans"))
    return df.select("blob_id", F.lit(version_of(rules)).alias("rules"), F.col("spans").cast(f"array<{SPAN}>"))


def read_ledger(spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each text scanned under ``rules``; none if there is no ledger yet."""
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)
    # Two runs at once may both have scanned a text.
    return ledger.where(F.col("rules") == version_of(rules)).dropDuplicates(["blob_id"])


def with_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input rows, packed, with ``blob_id`` and ``spans``; adds to the ledger what it lacked."""
    spark = docs.sparkSession

    def blob_id() -> Column:
        return F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("blob_id")

    blobs = docs.select(blob_id(), F.coalesce(docs["text"], F.lit("")).alias("text")).dropDuplicates(["blob_id"])
    known = read_ledger(spark, ledger, rules).select("blob_id")
    scanned(blobs.join(known, "blob_id", "left_anti"), rules).write.mode("append").parquet(ledger)
    return packed(docs, blob_id()).join(read_ledger(spark, ledger, rules).drop("rules"), "blob_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``, with a ledger of this run's own."""
    ledger = f"{checkpoint_root(spark)}/llm/secret-ledger-{uuid.uuid4().hex}"
    df = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), ledger)
    return df.select(
        F.col(ROW)["doc_id"].alias("doc_id"),
        *[count_of(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(spans_text(F.col("spans")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        "blob_id",
    )
