"""Text quality by learning from positive and unlabelled documents.

Few texts are known to be good, and none is trusted to be bad. The classifier
minimises the non-negative unbiased risk: what the unlabelled texts cost as
negatives, less the share of good ones among them, which never counts as less
than nothing. That share, the class prior, is estimated from the labels.
"""

from __future__ import annotations

import functools
import operator
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.characters import code_points
from rowsmith.llm.documents import keyed_text, table
from rowsmith.llm.language_id import id_remainder

#: The model is fitted on about this many documents of any kind and, chosen
#: apart from them, this many trusted ones, or all if there are fewer. Both are
#: chosen by a hash of their ids.
TRAIN_DOCS, TRUSTED_DOCS = 6000, 2000
STEPS, RATE, L2 = 600, 0.02, 1e-3
#: Used where labels can't tell the share of good texts: all are positive.
DEFAULT_PRIOR = 0.7
KINDS = 40


@functools.cache
def kinds() -> np.ndarray:
    """For each code point its kind: lower-case and other letters, upper-case
    letters, digits, spaces, line ends, each ASCII mark, and all the rest."""
    table = np.full(sys.maxunicode + 1, KINDS - 1, np.int64)
    marks = [c for c in map(chr, range(33, 127)) if not c.isalnum()]
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            table[i] = 1 if c.isupper() else 0
        elif c.isdigit():
            table[i] = 2
        elif c.isspace():
            table[i] = 4 if c in "\r\n" else 3
    for k, c in enumerate(marks):
        table[ord(c)] = 5 + k
    return table


def features(text: str) -> np.ndarray:
    """How a whole text is written, whatever its language and length: shares
    of neighbouring character kinds, and how words repeat."""
    codes = kinds()[code_points(text)]
    pairs = np.bincount(codes[:-1] * KINDS + codes[1:], minlength=KINDS * KINDS) if len(codes) else np.zeros(KINDS * KINDS)
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(operator.eq, words, words[1:])) / n
    extra = [repeats, np.sqrt(repeats), len(set(words)) / np.sqrt(n) / 10, min(len(text) / n, 50) / 10, not words, np.log1p(len(words)) / 10]
    return np.concatenate((np.sqrt(pairs / max(1, len(codes) - 1)), extra)).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Likelihood, from 0 to 1, that texts with these features are good."""
        return sigmoid((rows - self.mean) / self.scale @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, any_: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with a linear score and sigmoid loss.

    ``good`` are features of trusted positives, ``any_`` of unlabelled texts,
    of which the share ``prior`` is positive.
    """
    mean = any_.mean(axis=0)
    scale = any_.std(axis=0) + 0.05
    good, any_ = (good - mean) / scale, (any_ - mean) / scale
    width = good.shape[1]
    w, first, second = np.zeros((3, width + 1), np.float32)
    good, any_ = (np.column_stack((x, np.ones(len(x), x.dtype))) for x in (good, any_))
    for step in range(1, STEPS + 1):
        p, u = sigmoid(good @ w), sigmoid(any_ @ w)
        # Loss as a positive is 1 - p, as a negative p; both have slope p (1 - p).
        up_good, up_any = good.T @ (p * (1 - p)) / len(p), any_.T @ (u * (1 - u)) / len(u)
        negative_risk = u.mean() - prior * p.mean()
        g = -prior * up_good + (up_any - prior * up_good) if negative_risk >= 0 else prior * up_good - up_any
        g = g + L2 * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit a model to ``docs`` (``doc``, ``text``) and ``labels`` (``doc``,
    ``quality``: 1 for a trusted text). Labels other than 1 only help to
    estimate the class prior. None if no text is trusted or there is none."""
    counts = labels.agg(F.count("quality"), F.sum(F.col("quality").cast("long"))).first()
    prior = min(0.99, counts[1] / counts[0]) if counts[0] and 0 < counts[1] < counts[0] else DEFAULT_PRIOR
    one_in = lambda n, bound: F.pmod(F.xxhash64("doc"), F.lit(max(1, -(-n // bound)))) == 0
    trusted = docs.select("doc").join(labels.where("quality = 1").select("doc"), "doc", "left_semi")
    chosen = trusted.where(one_in(trusted.count(), TRUSTED_DOCS)).distinct().select(F.col("doc").alias("trusted"))
    sample = docs.withColumn("any", F.coalesce(one_in(docs.count(), TRAIN_DOCS), F.lit(False)))
    sample = sample.join(F.broadcast(chosen), F.col("doc") == F.col("trusted"), "left").where("any or trusted is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], ["good", "any", "x"])

    found = sample.select(F.col("trusted").isNotNull().alias("good"), "any", "text").mapInArrow(run, "good boolean, any boolean, x binary").collect()
    found = sorted((bytes(x), good, any_) for good, any_, x in found)
    good, any_ = ([np.frombuffer(row[0], np.float32) for row in found if row[k]] for k in (1, 2))
    return fit_positive_unlabelled(np.array(good), np.array(any_), prior) if good and any_ else None


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole text: ``docs`` has the text first, its other columns
    are passed on, and ``score`` (0 to 1, higher is better) is added; it
    replaces a column of this name. Empty and null texts score 0; without a
    model all others score 0.5."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = []
            for text in batch.column(0):
                text = text.as_py() or ""
                blank = not text or text.isspace()
                scores.append(0.0 if blank else 0.5 if model is None else float(model.score(features(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], [*batch.schema.names[1:], "score"])

    return docs.mapInArrow(run, f"{columns}, score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; labels of a third are set aside."""
    rows = keyed_text(table(spark, data_dir, "documents"))
    labels = table(spark, data_dir, "labels").select(F.col("doc_id").alias("doc"), "quality")
    model = train(*(x.where(id_remainder("doc", 3) != 1) for x in (rows, labels)))
    scored = score_documents(rows.select("text", F.col("doc").alias("doc_id"), (id_remainder("doc", 3) == 1).alias("held_out")), model)
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
