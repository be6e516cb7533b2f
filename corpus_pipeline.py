"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept. ``run`` stores
every stage's result in the session's shared folder and reads it back, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontamination import find_test_passages, with_verdict
from rowsmith.llm.documents import stored, table
from rowsmith.llm.jaccard_forest import near_duplicates
from rowsmith.llm.language_id import UNKNOWN, any_language, identify, train_on_documents
from rowsmith.llm.line_windows import remove_repeated_windows
from rowsmith.llm.merge_automaton import encode_documents


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids`` (one column); null matches null."""
    ids = ids.toDF("kept_id")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter. Where no document
    names its language, none can be learned, and all others stay."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    model = train_on_documents(docs)
    found = identify(rows, model if model.languages else any_language())
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and documents of nothing else."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cut = remove_repeated_windows(rows, carry="row").where(F.size("removed") < F.col("n_lines"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(changed.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    found = near_duplicates(docs)
    return _only(docs, found.where(F.col("doc").eqNullSafe(F.col("class"))).select("doc"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    found = with_verdict(find_test_passages(docs, table(spark, sf_dir, "benchmark")))
    return _only(docs, found.where(~F.col("contaminated")).select("doc"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left: ``doc_id`` and ``ids``."""
    encoded = encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return encoded.select(F.col("doc").alias("doc_id"), "ids")


STAGES = [
    ("language", known_language),
    ("repeated lines", first_passages),
    ("near-duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
