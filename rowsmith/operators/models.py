"""Binary classifiers on ``label double, features array<double>`` tables:
seeded splits, label indexing, tree ensembles, scoring and grid search.

Training uses ``pyspark.ml`` (distributed tree induction over binned
features). The feature array becomes an ML vector with the built-in
``array_to_vector``; no Python runs per row.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.deep_forest import binned, numbered, predict_deep
from rowsmith.operators.metrics import quality
from rowsmith.session import stored

VEC = "_fv"
#: Forests deeper than this, on more rows than that, don't fit in the driver.
DRIVER_DEPTH, DRIVER_ROWS = 10, 10_000


def split_unit(key_cols: list[str], seed: int = 42) -> Column:
    """A uniform number in [0, 1) that depends only on the key and seed:
    the first 52 bits of the MD5 of ``seed:key...``, so the same rows land
    in the same split under any partitioning or rerun."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(float(1 << 52))


def seeded_split(df: DataFrame, key_cols: list[str], seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Adds ``split``: 'train' with probability ``train_share``, else 'test'."""
    return df.withColumn(
        "split", F.when(split_unit(key_cols, seed) < F.lit(train_share), "train").otherwise("test")
    )


def label_indexer(label: str, out: str) -> StringIndexer:
    """Numbers the distinct label texts in ascending order."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="alphabetAsc", handleInvalid="keep")


def label_index(df: DataFrame, label: str = "label", out: str = "label_index") -> DataFrame:
    """Index the label as a category: its position among the distinct label
    texts sorted ascending (the label set is gathered with one aggregate)."""
    return label_indexer(label, out).fit(df).transform(df)


def with_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(VEC, array_to_vector(F.col(features)))


def tree(impurity: str = "gini", depth: int = 5, bins: int = 10, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VEC, labelCol="label", impurity=impurity, maxDepth=depth, maxBins=bins, seed=seed
    )


def forest(
    trees: int = 10, subset: str = "auto", impurity: str = "gini", depth: int = 5, bins: int = 10, seed: int = 42
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VEC,
        labelCol="label",
        numTrees=trees,
        featureSubsetStrategy=subset,
        impurity=impurity,
        maxDepth=depth,
        maxBins=bins,
        seed=seed,
    )


def boosted(rounds: int = 10, rate: float = 0.1, depth: int = 10, bins: int = 32, seed: int = 42) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=VEC,
        labelCol="label",
        lossType="logistic",
        maxIter=rounds,
        stepSize=rate,
        maxDepth=depth,
        maxBins=bins,
        seed=seed,
    )


def fit(estimator, train: DataFrame):
    """Fit on ``train`` held in memory (spilling to disk) for the fit only."""
    data = with_vectors(train).select("label", VEC).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def predict(model, df: DataFrame) -> DataFrame:
    """Adds a hard ``prediction`` (0.0 or 1.0), keeping the input columns."""
    return model.transform(with_vectors(df)).drop(VEC, "rawPrediction", "probability")


def describe_tree(model) -> list[str]:
    """The fitted tree as text, one line per split or leaf."""
    return [line for line in model.toDebugString.splitlines() if line.strip()]


def grid_search(
    make_estimator,
    grid: dict[str, list],
    train: DataFrame,
    test: DataFrame,
    parallelism: int = 4,
    driver_rows: int = DRIVER_ROWS,
) -> list[dict]:
    """Fit one model per grid combination (last parameter varying fastest)
    and score each on ``test`` by hard-label AUC and error.

    Fits run concurrently from a small thread pool, sharing one persisted
    copy of the training rows; each score is one aggregate over ``test``.
    Deep forests on more than ``driver_rows`` rows grow on the executors.
    The winner is chosen on the same rows it is scored on, so its score is
    optimistic.
    """
    names = list(grid)
    combos = [dict(zip(names, values)) for values in itertools.product(*grid.values())]
    data = with_vectors(train).select("label", VEC).persist(StorageLevel.MEMORY_AND_DISK)
    scored_test = with_vectors(test).select("label", VEC).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimators = [make_estimator(**params) for params in combos]
        deep = [isinstance(e, RandomForestClassifier) and e.getMaxDepth() > DRIVER_DEPTH for e in estimators]
        by_bins = {}
        if any(deep) and data.count() > driver_rows:
            rows = numbered(data, scored_test)
            for bins in {e.getMaxBins() for e, d in zip(estimators, deep) if d}:
                by_bins[bins] = stored(binned(rows, VEC, bins), "forest_bins")

        def run(idx):
            estimator = estimators[idx]
            if deep[idx] and by_bins:
                scored = predict_deep(estimator, by_bins[estimator.getMaxBins()], VEC)
            else:
                scored = estimator.fit(data).transform(scored_test)
            q = quality(scored).collect()[0]
            return {"grid_idx": idx, **combos[idx], "auc": q["auc"], "error": q["error"]}

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, range(len(combos))))
    finally:
        data.unpersist()
        scored_test.unpersist()
    return sorted(results, key=lambda r: r["grid_idx"])
