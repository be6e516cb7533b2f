"""The stages one after another over real tables and over odd rows."""

import corpus_pipeline
from rowsmith.llm.documents import stored


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir))
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[-1] > counts[0] / 2 and counts[-1] == counts[-2]
    assert docs.where("size(ids) = 0").count() == 0


def test_documents_without_any_language_stay(spark, small_dir):
    # Made-up rows.
    rows = [(i, text, None) for i, text in enumerate(["one two three", "vier fünf", "12 ?", "", None, "six"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, small_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5]


def test_odd_rows_and_no_rows(spark, small_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int"
    # Made-up rows: no text, no letters, no id, repeated rows.
    rows = [(1, None, None, None, None, 1), (2, "12 ?", "en", "s", 4, 1), (None, "one two three four five", "en", "s", 1, 1), (3, "six seven", "en", None, 2, 1), (3, "six seven", "en", None, 2, 1)]
    docs = spark.createDataFrame(rows, schema)
    for start, want in ((docs, [None, 3]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES:
            start = stored(stage(spark, start, small_dir))
        assert sorted((r.doc_id for r in start.collect()), key=lambda x: x or 0) == want
