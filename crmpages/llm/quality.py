"""Quality rules with limits that follow the data.

Every text gets a few counts: words, symbols, repeated lines and repeated
eight-word windows.  Two fixed rules reject texts that are too short or mostly
repeat themselves.  All other limits are learned: the shares of symbols,
repeated lines and repeated words, and the mean word length, are summarised by
mergeable quantile sketches for each language and source; a text far outside
the usual range of its own group is rejected.  The fewer texts a group has, the more its
limits lean on those of its language, and a small language's on those of the
whole corpus, whose sketches are merged from the groups' sketches.  The share
grows evenly with the size, so one more text never changes the limits abruptly.

Null text counts as a text without words.  Null languages and sources are
groups like any other.  Rows are judged one by one, so repeated rows and ids
each keep their own verdict.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.tables import ROW, packed, read_table, stored, unpacked, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# What is compared with the group's usual range, and the least distance from the
# median that ever counts as unusual.
MEASURES: dict[str, float] = {
    "symbol_share": 0.05,
    "dup_line_share": 0.2,
    "repeat_share": 0.25,
    "echo_share": 0.2,
    "long_words": 3.0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Words equal to the word before them; counted beside the others for the learned limits.
ECHOES = "n_echo_words"
# A limit lies this many interquartile ranges above the upper quartile, which
# counts as no farther from the median than the lower one: junk lies above, and
# may be more than a quarter of its group.
FENCE = 3.0
# A group of this many texts or more stands on its own limits alone.
FULL_GROUP = 200
SKETCH_SIZE = 800
# The limits are sent to all executors only while they are at most this many rows.
MAX_SENT_GROUPS = 50_000


def with_counts(docs: DataFrame) -> DataFrame:
    """Each row packed away, with its text's counts beside it."""
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = packed(
        docs,
        words_of(docs["text"]).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    df = df.select(
        ROW,
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    echoes = F.filter("hashes", lambda h, i: F.coalesce(F.get("hashes", i - 1) == h, F.lit(False)))
    df = _with_repeats(df).withColumn(ECHOES, F.size(echoes).cast("long"))
    # A one-row generator: a filter on the verdict stays above it, instead of
    # being pushed down with every count written out in it again.
    return df.select(ROW, F.inline(F.array(F.struct(*COUNTS, ECHOES))))


def _with_repeats(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in eight-word windows that the text holds twice or more."""
    def joined(hashes: str, step: int) -> Column:
        after = F.slice(hashes, F.lit(step + 1), F.size(hashes))
        return F.zip_with(hashes, after, lambda a, b: F.xxhash64(a, b))

    # Hashes of 2, 4 and then 8 words in a row; the last seven reach past the end.
    df = df.withColumn("twos", joined("hashes", 1)).withColumn("fours", joined("twos", 2))
    df = df.withColumn("eights", joined("fours", 4))
    full = F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))
    df = df.withColumn("windows", F.slice("eights", F.lit(1), full)).drop("twos", "fours", "eights")
    # Most texts repeat no window and need no sorting.
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    df = df.withColumn("placed", placed)

    def same(e: Column, j: Column) -> Column:
        return F.coalesce(F.get("placed", j)["h"] == e["h"], F.lit(False))

    twice = F.filter("placed", lambda e, j: same(e, j - 1) | same(e, j + 1))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda e: e["i"])))
    reach = F.transform(
        "starts", lambda s, j: F.least(F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))
    )
    total = F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", total)


def base_failed() -> Column:
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def measures() -> dict[str, Column]:
    chars = F.greatest("word_chars", F.lit(1)).cast("double")
    words = F.greatest("n_words", F.lit(1)).cast("double")
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "echo_share": F.col(ECHOES) / words,
        "long_words": F.col("word_chars") / words,
    }


def group_limits(counts: DataFrame) -> DataFrame:
    """Upper limits of the measures for each ``lang`` and ``source``.

    ``counts`` holds ``lang``, ``source`` and the text counts.  Only texts that
    pass the fixed rules shape the limits.
    """
    usual = counts.where(~base_failed()).select("lang", "source", *[c.alias(m) for m, c in measures().items()])
    sketches = usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]
    )
    # Stored so that every reader of the limits sees the same sketches.
    sketches = stored(sketches, "quality-sketches")

    def limit(sketch: Column, measure: str) -> Column:
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        high = F.least(high, 2 * mid - low)
        return F.greatest(high + FENCE * (high - low), mid + MEASURES[measure])

    merged = [F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES]
    by_lang = sketches.groupBy(F.col("lang").alias("lang_lang")).agg(F.sum("n").alias("lang_n"), *merged)
    whole = sketches.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    whole = whole.where("n > 0").select(*[limit(F.col(m), m).alias(m) for m in MEASURES]).first()
    df = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_lang")))

    def blend(own: Column, n: str, wider: Column) -> Column:
        share = F.least(F.col(n) / FULL_GROUP, F.lit(1.0))
        return share * own + (1 - share) * wider

    def of_group(m: str) -> Column:
        corpus = F.lit(whole[m] if whole else None).cast("double")
        return blend(limit(F.col(m), m), "n", blend(limit(F.col(f"lang_{m}"), m), "lang_n", corpus))

    return df.select("lang", "source", *[of_group(m).alias(f"max_{m}") for m in MEASURES])


def judged(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed`` and ``kept``."""
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    limits = stored(limits, "quality-limits")
    if limits.count() <= MAX_SENT_GROUPS:
        limits = F.broadcast(limits)
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    df = counts.join(limits, same, "left")
    over = reduce(
        Column.__or__, [F.coalesce(c > F.col(f"max_{m}"), F.lit(False)) for m, c in measures().items()]
    )
    return df.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~over)


def scored(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of every row."""
    counts = with_counts(docs).select(
        *[F.col(ROW)[c].alias(c) for c in ("doc_id", "lang", "source")], *COUNTS, ECHOES
    )
    counts = stored(counts, "quality-counts")
    return judged(counts, group_limits(counts)).select("doc_id", *COUNTS, "base_failed", "kept", ECHOES)


def filtered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their own columns."""
    # Stored with the rows, as counting costs far more than reading them again.
    counted = stored(with_counts(docs), "quality-counts").withColumns({c: F.col(ROW)[c] for c in ("lang", "source")})
    limits = group_limits(counted.drop(ROW))
    return unpacked(judged(counted, limits).where("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every text of ``documents``."""
    return scored(read_table(spark, folder, "documents"))
