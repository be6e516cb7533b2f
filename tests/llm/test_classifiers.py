"""Held-out accuracy of the two text classifiers, and odd rows."""

import numpy as np

from rowsmith.llm import language_id, quality


def test_languages_are_told_apart(spark, sf_dir):
    rows = language_id.language_report(spark, sf_dir).collect()
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    assert len(rows) == len(langs)
    held = [r for r in rows if r.held_out and langs[r.doc_id]]
    assert len(held) > 100
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score int"
    # Made-up sentences in two languages.
    rows = [(i, ("the cat sat on the mat " if i % 2 else "der hund lag auf dem tisch ") * (1 + i % 3), "en" if i % 2 else "de", 1) for i in range(60)]
    rows += [(60, None, "en", 1), (61, "123 !?", "de", 1), (62, "", None, 1), (None, "the mat", None, 1), (63, "a", "en", 1)]
    docs = spark.createDataFrame(rows, schema)
    model = language_id.train_on_documents(docs)
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs.select("text", "doc_id"), model).collect()}
    assert got[60] == got[61] == got[62] == "und" and got[None] == "en"
    assert all(got[i] == ("en" if i % 2 else "de") for i in range(60))
    again = language_id.identify(docs.selectExpr("text", "doc_id", "score", "lang lang_pred"), model)
    assert again.columns == ["doc_id", "lang_pred", "score"] and {r.lang_pred for r in again.collect()} == {"de", "en", "und"}
    empty = docs.limit(0)
    assert language_id.identify(empty.select("text", "doc_id"), language_id.train_on_documents(empty)).count() == 0


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAIN_DOCS", 100)
    # Made-up sentences; one in 200 is in the second language.
    rows = [(i, "der hund lag auf dem tisch" if i % 200 == 0 else f"the cat {i} sat on the mat", "de" if i % 200 == 0 else "en") for i in range(6000)]
    model = language_id.train(spark.createDataFrame(rows, "doc long, text string, lang string"))
    assert model.languages == ["de", "en"] and model.predict("der hund auf dem tisch")[0] == "de"


def test_quality_ranks_held_out_labels(spark, sf_dir):
    rows = {r.doc_id: r for r in quality.quality_report(spark, sf_dir).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    held = [(rows[i].score, q, rows[i].predicted) for i, q in labels.items() if rows[i].held_out]
    good, bad = [s for s, q, _ in held if q == 1], [s for s, q, _ in held if q == 0]
    auc = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert auc > 0.97, auc
    assert np.mean([p == q for _, q, p in held]) > 0.93


def test_few_trusted_texts_among_many_still_teach(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAIN_DOCS", 40)
    # Made-up texts: sentences, and rows of marks.
    rows = [(i, f"The {i} cats sat on the mat, and slept." if i % 2 else f"$$ {i} ## {i} !! %% ^^ {i}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc long, text string")
    labels = spark.createDataFrame([(i, 1) for i in (1, 3, 5)] + [(i, 0) for i in (0, 2, 4)], "doc long, quality int")
    model = quality.train(docs, labels)
    assert model is not None
    score = {r.doc: r.score for r in quality.score_documents(docs.where("doc > 3900").select("text", "doc"), model).collect()}
    assert min(s for i, s in score.items() if i % 2) > max(s for i, s in score.items() if i % 2 == 0)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word"), (3, "word")], "doc long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0)], "doc long, quality int")
    assert quality.train(docs.limit(0), labels.limit(0)) is None
    model = quality.train(docs.fillna(""), labels)
    scores = quality.score_documents(docs.select("text", "doc"), model).collect()
    assert len(scores) == 4 and scores[0].score == scores[1].score == 0 and 0 <= scores[2].score <= 1
    again = quality.score_documents(docs.selectExpr("text", "'old' score", "doc"), model)
    assert again.columns == ["doc", "score"] and [r.score for r in again.collect()] == [r.score for r in scores]
