"""Small document tables for the tests."""

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="a"):
    """A ``documents`` table of the given texts, numbered from 0."""
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
