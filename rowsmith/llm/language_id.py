"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams of one to three letters, weighted by
TF-IDF and scaled to length one. Weights are fitted with the
follow-the-regularised-leader method, whose elastic-net penalty keeps most of
them at zero, and a temperature fitted on documents set aside turns the scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.characters import code_points, letters
from rowsmith.llm.documents import keyed_text, table

UNKNOWN = "und"
FEATURE_BITS = 15
#: The model is fitted on about this many labelled documents, chosen by a hash
#: of their ids; document frequencies come from all of them. Of a language too
#: rare for this there are about RARE_DOCS more, or all that it has.
TRAIN_DOCS, RARE_DOCS = 3000, 100
EPOCHS, RATE, SMOOTHING, L1, L2 = 3, 0.5, 1.0, 0.01, 0.01


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the whole text, or None without
    letters. Whatever stands between letters counts as a space."""
    codes = letters()[code_points(text)].astype(np.uint64)
    if not (codes != 32).any():
        return None
    codes = codes[(codes != 32) | np.concatenate(([True], codes[:-1] != 32))]
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    key = np.zeros(len(codes), np.uint64)
    for n in range(3):
        key = key[: len(codes) - n] * np.uint64(0x110000) + codes[n:]
        if len(key):
            slot = (key + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
            counts += np.bincount(slot.astype(np.int64), minlength=len(counts))
        key = key[:-1]
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        found = np.flatnonzero(counts)
        p = softmax(scaled(counts[found], self.idf[found]) @ self.weights[found] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def any_language() -> LanguageModel:
    """A model that only tells texts with letters (``mul``) from those without."""
    return LanguageModel(["mul"], np.ones(1 << FEATURE_BITS), np.zeros((1 << FEATURE_BITS, 1), np.float32))


def scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = counts * idf
    return x / max(np.linalg.norm(x), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], features: int, classes: int) -> np.ndarray:
    """Fit weights to ``rows`` of feature numbers, values and class."""
    z, n = np.zeros((features, classes)), np.zeros((features, classes))
    weights = lambda z, n: -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)
    for _ in range(EPOCHS):
        for at, x, label in rows:
            w = weights(z[at], n[at])
            miss = softmax(x @ w)
            miss[label] -= 1
            g = np.outer(x, miss)
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / RATE * w
            n[at] = more
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which the labels are likeliest."""
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``labelled`` (``doc``, ``text``, ``lang``). Rows without
    a language or without letters teach nothing."""
    rows = labelled.where("lang is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                if (counts := ngram_counts(text.as_py())) is not None:
                    seen += counts > 0
                    docs += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"feature": np.append(found, -1), "n": np.append(seen[found], docs)})

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                if (counts := ngram_counts(text.as_py())) is not None:
                    at = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "at": [at.astype("i4").tobytes()], "n": [counts[at].astype("i4").tobytes()]})

    summed = rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    seen = np.zeros((1 << FEATURE_BITS) + 1)
    for feature, n in summed:
        seen[feature] = n
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))  # a model is no smaller than this
    step = max(1, -(-sum(sizes.values()) // TRAIN_DOCS))
    rare = [F.when(F.col("lang") == lang, -(-n // RARE_DOCS)) for lang, n in sizes.items() if n < RARE_DOCS * step]
    sample = rows.where(F.pmod(F.xxhash64("doc"), F.coalesce(*rare, F.lit(step))) == 0).select("text", "lang")
    found = sorted(map(tuple, sample.mapInArrow(examples, "lang string, at binary, n binary").collect()))
    languages = sorted({lang for lang, _, _ in found})
    made = []
    for lang, at, n in found:
        at = np.frombuffer(at, "i4")
        made.append((at, scaled(np.frombuffer(n, "i4"), idf[at]), languages.index(lang)))
    order = np.random.default_rng(0).permutation(len(made))
    aside, fitted = [made[i] for i in order[::5]], [made[i] for k, i in enumerate(order) if k % 5]
    weights = follow_leader(fitted, len(idf), len(languages)).astype(np.float32)
    model = LanguageModel(languages, idf, weights)
    if aside:
        scores = np.array([x @ weights[at] for at, x, _ in aside])
        model.temperature = fit_temperature(scores, np.array([label for _, _, label in aside]))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has the text first; its other columns are passed on. Adds
    ``lang_pred`` (``und`` for a text that is null or has no letter) and
    ``score``, the probability of the language, 0 for ``und``. They replace
    columns of these names. Of equally likely languages the first by name wins.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py() or "") for text in batch.column(0)]
            columns = [*batch.columns[1:], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "lang_pred", "score"])

    return docs.mapInArrow(run, f"{kinds}, lang_pred string, score double")


def id_remainder(doc: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a split that never moves."""
    return F.crc32(F.coalesce(F.col(doc).cast("string"), F.lit("")).cast("binary")) % parts


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """A model from four fifths of ``docs``; the rest is for measuring it."""
    rows = docs.select(F.col("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), "lang")
    return train(rows.where(id_remainder("doc", 5) != 0))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, data_dir, "documents")
    rows = keyed_text(docs).select("text", F.col("doc").alias("doc_id"), (id_remainder("doc", 5) == 0).alias("held_out"))
    return identify(rows, train_on_documents(docs))
