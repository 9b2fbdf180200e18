"""Removal of passages that occur again elsewhere, found as short runs of lines.

A passage is two or more whole lines with at least ten words, or a single line
of at least 50.  From every line, the shortest run that is a passage is taken
forwards and backwards.  These runs do not depend on the lines around them, and
those within a passage cover all of it, so a repeated passage is found whole
wherever it stands.  A run has at most ten lines, so their number and size grow
with the text only.

Runs that occur more than once are found by the hashes of their lines, and their
texts are compared.  The copy in the document with the smallest id stays; the
others are removed.  Shorter passages stay everywhere.  Blank lines neither
count nor tell passages apart.

Null text stays null.  Rows that agree in id and text count as one and share its
result; null ids are ids like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import ROW, packed, read_table, stored

LONG_LINE = 50
MIN_WORDS = 10
WORD = r"[^\x20\x09-\x0D]+"

# One struct, so that null ids join as well.
DOCUMENT = "document"


def identity(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")).alias(DOCUMENT)


def shortest_run(line: Column, step: int) -> Column:
    """How many lines from ``line`` on (back for a step of -1) make a passage; null if the text ends before."""
    words, sizes = F.get("words", line), []
    for n in range(2, MIN_WORDS + 1):
        words = words + F.get("words", line + step * (n - 1))
        sizes.append(F.when(words >= MIN_WORDS, F.lit(n)))
    return F.coalesce(*sizes)


def chunks(docs: DataFrame) -> DataFrame:
    """Every run of every text: where it is, its size, and ``chunk``, its hash."""
    lines = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words")),
    )
    df = docs.select(identity(docs), F.filter(lines, lambda x: x["words"] > 0).alias("found"))
    df = df.select(DOCUMENT, *[F.col("found")[c].alias(c) for c in ("line", "hash", "words")])
    df = df.withColumn("ahead", F.transform("words", lambda w, i: shortest_run(i, 1)))

    def run(at: Column, n: Column) -> Column:
        start, hashes = F.get("line", at), F.slice("hash", at + 1, n)
        lines = F.get("line", at + n - 1) - start + 1
        return F.struct(start.alias("start"), lines.alias("lines"), F.xxhash64(hashes).alias("chunk"))

    def back(i: Column) -> Column:
        n = shortest_run(i, -1)
        # Often the same run as the one forwards from its first line.
        return F.when(~F.get("ahead", i - n + 1).eqNullSafe(n), run(i - n + 1, n))

    runs = F.concat(
        F.transform("ahead", lambda n, i: F.when(n.isNotNull(), run(i, n))),
        F.transform("words", lambda w, i: back(i)),
        F.transform("words", lambda w, i: F.when(w >= LONG_LINE, run(i, F.lit(1)))),
    )
    return df.select(DOCUMENT, F.explode(runs).alias("run")).where("run is not null").select(DOCUMENT, "run.*")


def repeats(docs: DataFrame) -> DataFrame:
    """For each text, the runs (``start``, ``lines``) that occur elsewhere before."""
    found = stored(chunks(docs), "line-chunks")
    place = F.struct(DOCUMENT, "start", "lines")
    twice = found.groupBy("chunk").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    # A run that overlaps its own first copy is no repeat of it.
    first = F.col("first")
    apart = (F.col(DOCUMENT) != first[DOCUMENT]) | (F.col("start") >= first["start"] + first["lines"])
    again = found.join(twice.drop("n"), "chunk").withColumn("is_first", place == first)
    again = again.withColumn("apart", apart).where("is_first or apart").drop("first", "apart").distinct()
    again = stored(again, "line-repeats")

    # The same hash, but also the same text?
    marks = again.groupBy(DOCUMENT).agg(F.collect_list(F.struct("start", "lines", "chunk")).alias("marks"))
    texts = docs.select(identity(docs), F.split("text", "\n").alias("content")).join(marks, DOCUMENT)
    texts = texts.select("content", F.explode("marks").alias("mark"))
    content = F.slice("content", F.col("mark.start") + 1, F.col("mark.lines"))
    content = F.array_join(F.filter(content, lambda x: x.rlike(WORD)), "\n")
    texts = texts.select(F.col("mark.chunk").alias("chunk"), F.sha2(content, 256).alias("content"))
    same = texts.groupBy("chunk").agg((F.min("content") == F.max("content")).alias("same")).where("same")
    return again.where(~F.col("is_first")).join(same, "chunk", "left_semi").select(DOCUMENT, "start", "lines")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The input rows, packed, with ``text`` as it is without repeated passages and ``removed_lines``."""
    span = F.struct("start", (F.col("start") + F.col("lines")).alias("end"))
    gone = repeats(docs).groupBy(DOCUMENT).agg(F.sort_array(F.collect_list(span)).alias("gone"))
    df = packed(docs, identity(docs), F.split("text", "\n").alias("lines")).join(gone, DOCUMENT, "left")

    # What lies between the removed spans, in order; a span may begin within the one before.
    def step(state: Column, span: Column) -> Column:
        free = F.slice("lines", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        kept = F.concat(state["kept"], free)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    last = F.struct(F.size("lines").alias("start"), F.size("lines").alias("end"))
    kept = F.aggregate(F.concat("gone", F.array(last)), begin, step)["kept"]
    df = df.withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
    return df.select(
        ROW,
        F.when(F.col("gone").isNull(), F.col(ROW)["text"]).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("removed_lines"),
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the passages that occur in others before them."""
    df = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return df.select(F.col(ROW)["doc_id"].alias("doc_id"), "text", "removed_lines")
