"""Collision queries against their SQL statements; model queries by their
laws (row counts, value ranges, repeatability)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.operators import metrics
from rowsmith.plans import collision, collision_sql
from rowsmith.sources.collision import parse_collision_lines
from tests.conftest import check_against_sql

CASES = [
    "collision_csv_parse",
    "collision_first_rows",
    "collision_train_test_split",
    "collision_label_index",
    "collision_feature_moments",
    "collision_nonzero_counts",
    "collision_zero_columns",
    "collision_matrix_density",
    "collision_distinct_labels",
    "collision_label_counts",
    "collision_feature_transpose",
    "error_rate",
    "roc_auc_hard",
    "confusion_counts",
    "confusion_report",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, duck, sf_dir, name):
    df = getattr(collision, name)(spark, sf_dir)
    check_against_sql(df, duck, getattr(collision_sql, f"{name.upper()}_SQL"))


def test_parse_edge_cases(spark):
    good = ",".join(["1.0e+00"] + ["0.5"] * 28)
    rows = [
        ("f", 1, good),
        ("f", 1, good),                                  # delivered twice
        ("f", 2, good + ","),                            # trailing comma
        ("f", 3, ""),                                    # blank
        ("f", 4, good[:30]),                             # cut short
        ("f", 5, ",".join(["-0.5"] + [" 2E-3 "] * 28)),  # label truncates to 0
        ("f", 6, ",".join(["2"] + ["0"] * 28)),          # label 2
        ("f", 7, ",".join(["1"] + ["1e999"] * 28)),      # not finite
        ("f", 8, ",".join(["1"] + ["1d"] * 28)),         # not decimal
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r.line_no: r for r in parse_collision_lines(lines).collect()}
    assert sorted(got) == [1, 5]
    assert got[1].label == 1.0 and got[5].label == 0.0
    assert got[5].features == [0.002] * 28


def test_metrics_worked_example(spark):
    cells = [(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 4
    scored = spark.createDataFrame(cells, "label double, prediction double")
    rep = {r.actual: r for r in metrics.confusion_report(scored).collect()}
    assert (rep["0"].pred_0, rep["0"].pred_1, rep["1"].pred_0, rep["1"].pred_1) == (3, 1, 2, 4)
    assert rep["0"].error == pytest.approx(0.25)
    assert rep["1"].error == pytest.approx(1 / 3)
    assert rep["total"].error == pytest.approx(0.3)
    auc = metrics.roc_auc_hard(scored).collect()[0].auc
    assert auc == pytest.approx((4 / 6 + 3 / 4) / 2)


def test_metrics_one_class(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    r = metrics.roc_auc_hard(scored).collect()[0]
    assert (r.tpr, r.tnr, r.auc) == (None, None, None)
    counts = {r.label: (r.pred_0, r.pred_1) for r in metrics.confusion_counts(scored).collect()}
    assert counts == {0.0: (0, 0), 1.0: (1, 1)}


def test_split_is_repeatable_and_disjoint(spark, sf_dir):
    a = collision.collision_train_test_split(spark, sf_dir)
    b = collision.collision_train_test_split(spark, sf_dir).repartition(3)
    ja = {(r.file_name, r.line_no): r.split for r in a.collect()}
    jb = {(r.file_name, r.line_no): r.split for r in b.collect()}
    assert ja == jb
    assert set(ja.values()) <= {"train", "test"}


def test_tree_fit_laws(spark, sf_dir):
    r = collision.decision_tree_fit(spark, sf_dir).collect()[0]
    n_valid = collision.collision_rows(spark, sf_dir).count()
    assert r.n_train + r.n_test == n_valid
    assert r.depth <= 5 and r.n_nodes <= 63
    assert 0.0 <= r.test_error <= 1.0 and 0.0 <= r.test_auc <= 1.0


def test_scored_rows_are_test_rows(spark, sf_dir):
    scored = collision.collision_scored_rows(spark, sf_dir)
    split = collision.collision_train_test_split(spark, sf_dir).where(F.col("split") == "test")
    assert sorted(map(tuple, scored.select("file_name", "line_no").collect())) == sorted(
        map(tuple, split.select("file_name", "line_no").collect())
    )
    assert {r.prediction for r in scored.collect()} <= {0.0, 1.0}


def test_network_learns_planted_signal(spark):
    from rowsmith.operators.network import predict_network, train_network

    rows = spark.range(4000).select(
        F.col("id").alias("k"),
        F.array(*[(F.rand(seed=i) * 2 - 1) for i in range(6)]).alias("features"),
    ).withColumn("label", F.when(F.col("features")[0] + F.col("features")[1] > 0, 1.0).otherwise(0.0))
    rows = rows.cache()
    net = train_network(
        spark, rows, ["k"], hidden=(32, 32), dropout=0.1, replica_rows=1000, learning_rate=1e-2, batch_size=16, seed=7
    )
    q = metrics.quality(predict_network(spark, net, rows)).collect()[0]
    assert q.auc > 0.85
    assert [r[1] for r in net.layer_rows()] == [6, 32, 32, 2]


def test_network_reads_each_row_once_an_epoch(spark):
    from rowsmith.operators.network import train_network

    rows = spark.range(3000).select(
        F.col("id").alias("k"), F.array(F.rand(seed=1), F.rand(seed=2)).alias("features"), (F.col("id") % 2).cast("double").alias("label")
    )
    net = train_network(spark, rows, ["k"], hidden=(4,), epochs=2, rounds=3, replica_rows=250)
    assert [h["round"] for h in net.history] == list(range(6))
    assert sum(h["rows"] for h in net.history) == 2 * 3000
    assert {h["replicas"] for h in net.history} == {4}


def test_network_gradient_matches_differences():
    from rowsmith.operators.network import _forward, _grads

    rng = np.random.default_rng(3)
    x, y = rng.standard_normal((7, 5)), rng.integers(0, 2, 7)
    weights = [rng.standard_normal(s) for s in ((5, 4), (4, 3), (3, 2))]
    biases = [rng.standard_normal(n) for n in (4, 3, 2)]

    def loss():
        return -np.log(_forward(x, weights, biases)[0][-1][np.arange(7), y]).mean()

    for arrays, grads in zip((weights, biases), _grads(x, y, weights, biases, 0.0, None)):
        for array, grad in zip(arrays, grads):
            for at in np.ndindex(array.shape):
                kept = array[at]
                array[at] = kept + 1e-6
                above = loss()
                array[at] = kept - 1e-6
                slope = (above - loss()) / 2e-6
                array[at] = kept
                assert grad[at] == pytest.approx(slope, abs=1e-6)


def test_class_pairs_by_position(spark):
    rows = [("b", 1, 1.0), ("a", 9, 1.0), ("a", 2, 0.0), ("a", 10, 1.0), ("b", 3, 0.0)]
    df = spark.createDataFrame([(f, n, y, [float(n)]) for f, n, y in rows], "file_name string, line_no long, label double, features array<double>")
    got = [tuple(r) for r in collision.class_pairs(df).orderBy("pair_idx").collect()]
    assert got == [(0, "a", 9, [9.0], "a", 2, [2.0]), (1, "a", 10, [10.0], "b", 3, [3.0])]
