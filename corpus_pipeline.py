"""From raw documents to training sequences, in five stages.

Each stage is a function of the session, the rows that the stage before left,
and the folder of tables.  All but the last return rows with the columns of
``documents``; ``run`` writes each stage's rows to the shared checkpoint folder
and hands the written rows to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm import line_dedup, near_duplicates, packing, pii, quality
from crmpages.llm.tables import ROW, read_table, stored, tokenizer_file


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with their text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.filtered(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeated passages go; a text of which nothing is left goes too."""
    cleaned = line_dedup.without_repeats(docs)
    cleaned = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return with_length(cleaned.select(F.col(ROW).withField("text", F.col("text")).alias(ROW)).select(f"{ROW}.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.deduplicated(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return with_length(pii.masked(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; the result is one row for each packed piece."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
