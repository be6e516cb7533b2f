"""Models and grids learn a signal that is planted in made-up events."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from rowsmith.operators import models, network
from rowsmith.operators.ordering import top_rows
from rowsmith.plans import collision, loans
from rowsmith.plans.common import JobOutput

ROWS, BAD_LINES = 10_400, 3


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Events whose label is the sign of the fourth feature, one in ten wrong."""
    folder = str(tmp_path_factory.mktemp("planted"))
    values = [F.round(F.rand(seed=i) * 2 - 1, 4) for i in range(28)]
    rows = spark.range(0, ROWS, 1, 6).select("id", F.array(*values).alias("x"), (F.rand(seed=99) < 0.1).alias("wrong"))
    label = ((F.col("x")[3] > 0) != F.col("wrong")).cast("int").cast("string")
    lines = rows.select(F.lit("made-up.csv").alias("file_name"), "id", F.concat_ws(",", label, F.col("x").cast("array<string>")).alias("value"))
    bad = spark.range(ROWS, ROWS + BAD_LINES).select(F.lit("made-up.csv"), "id", F.lit("1,2"))
    lines.union(bad).withColumnRenamed("id", "line_no").write.parquet(f"{folder}/collision_lines.parquet")
    return folder


@pytest.mark.parametrize("fit", [collision.decision_tree_fit, collision.random_forest_fit, collision.boosted_trees_fit, collision.network_fit])
def test_fits_learn(spark, planted, fit):
    r = fit(spark, planted).first()
    assert r.n_train + r.n_test == ROWS and 0.19 < r.n_test / ROWS < 0.21
    assert r.test_auc > 0.65 and r.test_error < 0.35


def test_tree_job_tables(spark, planted):
    out = JobOutput(spark, "tree")
    report = {r.actual: r for r in collision.collision_tree_evaluation(spark, planted, out).collect()}
    assert out.read("quarantine").count() == BAD_LINES
    quality = out.read("test_quality").first()
    assert quality.error == pytest.approx(report["total"].error) and quality.error < 0.2 and quality.auc > 0.8
    assert report["total"].total == quality.n == out.read("scored_test_rows").count()
    text = [r.text for r in out.read("tree_description").orderBy("line_no").collect()]
    assert any("feature 3 <=" in line for line in text)
    assert [r.text for r in collision.decision_tree_description(spark, planted).orderBy("line_no").collect()][1:] == text[1:]


def test_network_job_tables(spark, planted):
    out = JobOutput(spark, "network")
    got = {r.split: r for r in collision.collision_network_training(spark, planted, out).collect()}
    assert got["train"].n_rows + got["test"].n_rows == ROWS and got["test"].auc > 0.65
    layers = [(0, 28, "input"), *((i, 500, "rectifier with dropout") for i in (1, 2, 3)), (4, 2, "softmax")]
    assert sorted(map(tuple, out.read("network_layers").collect())) == layers
    assert out.read("quarantine").count() == BAD_LINES


def test_network_scores_few_rows_at_a_time(monkeypatch):
    sizes, forward = [], network._forward

    def counted(x, *rest):
        sizes.append(len(x))
        return forward(x, *rest)

    weights, biases = network._init([4, 8, 2], seed=1)
    x = np.random.default_rng(2).standard_normal((5000, 4)).astype(np.float32)
    whole = np.argmax(forward(x, weights, biases)[0][-1], axis=1)
    monkeypatch.setattr(network, "_forward", counted)
    assert (network._classes(x, weights, biases) == whole).all() and 0 < whole.sum() < 5000
    assert sum(sizes) == 5000 and max(sizes) <= 1024


def test_grids_keep_their_order(spark, planted):
    grid = {"num_trees": [3], "impurity": ["entropy", "gini"], "max_depth": [4], "max_bins": [10, 20]}
    rows = collision.forest_grid_search(spark, planted, grid).orderBy("grid_idx").collect()
    assert [(r.grid_idx, r.impurity, r.max_bins) for r in rows] == [(0, "entropy", 10), (1, "entropy", 20), (2, "gini", 10), (3, "gini", 20)]
    assert all(r.auc > 0.6 for r in rows)
    best = max(rows, key=lambda r: (r.auc, -r.grid_idx))
    assert tuple(collision.forest_grid_best(spark, planted, grid).first()) == tuple(best)
    grid = {"rounds": [2], "max_depth": [2], "learning_rate": [0.1, 0.01]}
    rows = collision.boosted_grid_top10(spark, planted, grid).collect()
    assert sorted((r.grid_idx, r.learning_rate) for r in rows) == [(0, 0.1), (1, 0.01)] and all(r.auc > 0.6 for r in rows)
    assert tuple(collision.boosted_grid_best(spark, planted, grid).first()) == tuple(rows[0])


def test_deep_forests_leave_few_nodes_in_the_driver(spark, planted, monkeypatch):
    held, fit = [], RandomForestClassifier._fit

    def counted(self, data):
        model = fit(self, data)
        held.append(model.totalNumNodes)
        return model

    monkeypatch.setattr(RandomForestClassifier, "_fit", counted)
    rows = collision.collision_rows(spark, planted)
    more = rows.unionAll(rows.withColumn("features", F.transform("features", lambda x: x * 0.99)))  # above the limit for the driver
    split = models.seeded_split(more, ["line_no"])
    train, test = (split.where(F.col("split") == name) for name in ("train", "test"))
    grid = {"trees": [9], "impurity": ["entropy", "gini"], "depth": [20], "bins": [20]}
    found = models.grid_search(models.forest, grid, train, test)
    assert [r["grid_idx"] for r in found] == [0, 1] and all(r["auc"] > 0.65 and r["error"] < 0.35 for r in found)
    assert len(held) == 2 and max(held) < 9 * 64


def test_ties_go_to_the_first_combination(spark):
    df = spark.createDataFrame([(2, 0.7), (0, 0.5), (1, 0.7), (3, None)], "grid_idx int, auc double")
    assert [r.grid_idx for r in top_rows(df, 4, "auc", "grid_idx").collect()] == [1, 2, 0, 3]


def test_loan_training_finds_a_planted_cause(spark, small_dir, tmp_path):
    """Made-up loans: those with a high rate are charged off, more or less."""
    columns = spark.read.parquet(f"{small_dir}/loan_records.parquet").schema
    noise = F.rand(seed=5) < 0.1
    made = {
        "id": F.col("id"),
        "int_rate": F.concat(F.round(5 + F.col("id") % 20, 2).cast("string"), F.lit("%")),
        "annual_inc": F.when(F.col("id") % 7 > 0, F.rand(seed=6) * 1e5),
        "purpose": F.concat(F.lit("p"), F.col("id") % 5),
        "loan_status": F.when(F.col("id") % 11 == 0, "Current").when((F.col("id") % 20 >= 14) != noise, "Charged Off").otherwise("Fully Paid"),
    }
    rows = spark.range(3000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in columns])
    rows = rows.withColumn("collection_recovery_fee", F.when(F.col("loan_status") == "Charged Off", 9.0).otherwise(0.0))
    rows.write.parquet(f"{tmp_path}/loan_records.parquet")
    out = JobOutput(spark, "loans")
    r = loans.loan_default_training(spark, str(tmp_path), out).first()
    scored = out.read("scored_test_loans")
    assert r.n_train + r.n_test == 3000 - 273 and scored.count() == r.n_test
    assert 0.75 < r.auc < 0.99 and r.recall > 0.7  # the fee would tell the outcome without a miss
    assert scored.where("label = 1").count() == r.n_charged_off
    assert "collection_recovery_fee" not in out.read("split_rows").columns
    kept = loans.loan_model_columns(spark, str(tmp_path)).columns
    assert {"int_rate", "annual_inc", "purpose"} <= set(kept) and "id" not in kept and "desc" not in kept
