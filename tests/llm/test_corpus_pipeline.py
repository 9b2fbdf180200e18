import corpus_pipeline
from crmpages.llm.tables import read_table


def test_stages_keep_columns_and_act(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("doc_id < 120").cache()
    rows = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.where("n_chars <> length(text)").count() == 0
        rows.append(docs.count())
    assert rows == sorted(rows, reverse=True) and 0 < rows[-1] < rows[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == rows[-1]


def test_run_packs_the_whole_table(spark, sf001):
    assert corpus_pipeline.run(spark, sf001).where("length > 2048").count() == 0
