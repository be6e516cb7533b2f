"""Whole jobs on small hand-made tables."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import ordering
from rowsmith.operators.network import predict_network, train_network
from rowsmith.operators.ordering import carried_forward
from rowsmith.operators.patterns import pattern_counts
from rowsmith.plans import collision, linkage, sensor, stream
from rowsmith.plans.common import JobOutput
from rowsmith.sources.linkage import COLUMNS
from rowsmith.sources.sensor import ALL_COLUMNS

LINES = "file_name string, line_no long, value string"


def reading(**values):
    return " ".join(str(values.get(c, "NaN" if c != "activityId" else 1)) for c in ALL_COLUMNS)


def test_windows_follow_the_clock(spark):
    rows = [
        ("a", 1, reading(timestamp=4.99, activityId=2, hr=80, hand_accel1X=3, hand_accel1Y=4, hand_accel1Z=0)),
        ("a", 2, reading(timestamp=5.0, activityId=7, hand_accel1X=1)),
        ("a", 3, reading(timestamp=0.0, activityId=1, hr=100, hand_accel1X=0, hand_accel1Y=0, hand_accel1Z=7)),
        ("a", 3, reading(timestamp=0.0, activityId=1, hr=100, hand_accel1X=0, hand_accel1Y=0, hand_accel1Z=7)),
        ("a", 4, reading(activityId=1)),
        ("b", 1, reading(timestamp=3, activityId=5)),
        ("b", 2, "broken"),
    ]
    out = JobOutput(spark, "windows")
    got = {(r.file_name, r.window_start): r for r in sensor.sensor_window_features(spark, "", out, spark.createDataFrame(rows, LINES)).collect()}
    assert got.keys() == {("a", 0.0), ("a", 5.0), ("b", 0.0)}
    first = got["a", 0.0]
    assert (first.n_rows, first.activity_id, first.mean_hr, first.hand_mean, first.chest_mean) == (2, 1, 90, 6, None)
    assert first.hand_sd == pytest.approx(math.sqrt(2))
    assert (got["a", 5.0].activity_id, got["a", 5.0].mean_hr, got["a", 5.0].hand_mean, got["a", 5.0].hand_sd) == (7, None, None, None)
    assert [r.value for r in out.read("quarantine").collect()] == ["broken"]


def test_readings_are_carried_across_ranges(spark):
    rng = random.Random(3)
    rows = [(g, i * 3, rng.choice([None] * 9 + [float(i)])) for g in "ab" for i in range(400)]
    df = spark.createDataFrame(rows, "g string, seq long, v double")
    want, last = {}, {}
    for g, i, v in rows:
        last[g] = v if v is not None else last.get(g)
        want[g, i] = last[g]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ordering.stored_in_order(df, ["g", "seq"]).select("_range").distinct().count() > 1
        got = {(r.g, r.seq): r.filled for r in carried_forward(df, "g", "seq", "v", "filled").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == want


def test_heart_rate_of_activities(spark, tmp_path):
    spark.createDataFrame([(1, "lying")], "activity_id int, activity_name string").write.parquet(f"{tmp_path}/activity_names.parquet")
    rates = [(1, "NaN"), (1, 80), (2, "NaN"), (1, "NaN"), (2, 90)]
    rows = [("f", i + 1, reading(activityId=a, hr=h)) for i, (a, h) in enumerate(rates)] + [("g", 1, reading(activityId=3))]
    got = sorted(map(tuple, sensor.sensor_activity_heart_rate(spark, str(tmp_path), source=spark.createDataFrame(rows, LINES)).collect()))
    assert got == [(1, "lying", 3, 1, 2, 80, 80, 80), (2, None, 2, 1, 2, 85, 80, 90), (3, None, 1, 0, 0, None, None, None)]


def contains(visit, pattern):
    rest = iter(visit)
    return all(item in rest for item in pattern)


def test_patterns_in_visits(spark):
    rng = random.Random(7)
    visits = [(rng.choices(range(1, 5), k=rng.randrange(1, 9)), rng.randrange(3), rng.randrange(3)) for _ in range(200)]
    patterns = [list(p) for n in (1, 2, 3) for p in itertools.product(range(1, 6), repeat=n)]
    got = {tuple(r["items"]): (r.a, r.b) for r in pattern_counts(spark.createDataFrame(visits, "items array<int>, a long, b long"), patterns, ["a", "b"]).collect()}
    assert got == {tuple(p): tuple(sum(v[k] for v in visits if contains(v[0], p)) for k in (1, 2)) for p in patterns}


def test_drift_of_patterns(spark, tmp_path):
    clicks = [("f", i, "1 2") for i in range(3)] + [("f", 3, "3"), ("f", 4, "?")]
    spark.createDataFrame(clicks, LINES).write.parquet(f"{tmp_path}/click_lines.parquet")
    new = [(1, "1 3 2"), (2, "2 1"), (3, "1 2 1 2"), (3, "1 2 1 2"), (4, "x")]
    messages = spark.createDataFrame(new, "message_id long, value string").withColumn("arrived_at", F.current_timestamp())
    got = {r.pattern: tuple(r)[1:] for r in stream.click_pattern_drift(spark, str(tmp_path), messages=messages).collect()}
    assert got["[[1], [2]]"] == (3, 2, 75.0, pytest.approx(200 / 3), pytest.approx(8 / 9))
    assert got["[[3]]"][:2] == (1, 1)
    none = stream.click_pattern_drift(spark, str(tmp_path), messages=messages.limit(0)).collect()
    assert {(r.n_new, r.pct_new, r.ratio) for r in none} == {(0, None, None)}


def test_matches_are_learned_from_few(spark, tmp_path):
    # Made-up pairs: one in 25 matches, with its names and birthday alike.
    rng = random.Random(5)
    lines = [",".join(f'"{c}"' for c in COLUMNS)]
    for i in range(6000):
        same = i % 25 == 0
        values = [rng.choice(["1", "1", "0.9", "?"]) if same else rng.choice(["0", "0.1", "1", "?"]) for _ in range(4)]
        values += [str(int(same or rng.random() < 0.3)) for _ in range(5)]
        lines.append(",".join([str(i), str(i + 1), *values, "TRUE" if same else "FALSE"]))
    lines += [lines[-1], "broken"]
    rows = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], LINES)
    out = JobOutput(spark, "matching")
    got = {r.split: r for r in linkage.linkage_match_training(spark, "", out, rows).collect()}
    assert got["train"].n_rows + got["test"].n_rows == 6001 and got["test"].precision > 0.6 and got["test"].recall > 0.6
    splits = defaultdict(set)
    for r in out.read("split_rows").collect():
        splits[r.id_1, r.id_2].add(r.split)
    assert {len(s) for s in splits.values()} == {1}
    assert out.read("predictions").where("predicted and split = 'test'").count() == got["test"].n_predicted
    empty = linkage.linkage_match_training(spark, "", source=rows.limit(1)).collect()
    assert sorted(map(tuple, empty)) == [(s, 0, 0, 0, 0, None, None) for s in ("test", "train")]


def test_training_stops_when_validation_no_longer_improves(spark):
    # Labels of the training rows are mostly noise, so more epochs only learn that.
    rows = spark.range(3000).select(
        F.col("id").alias("k"), F.array(*[F.rand(seed=i) * 2 - 1 for i in range(6)]).alias("features"), F.rand(seed=99).alias("noise")
    )
    true = (F.col("features")[0] > 0).cast("double")
    wrong = (F.col("noise") < 0.4) & (F.col("k") < 2000)
    rows = rows.withColumn("label", F.when(wrong, 1 - true).otherwise(true)).drop("noise").cache()
    train, valid = rows.where("k < 2000"), rows.where("k >= 2000")
    net = train_network(spark, train, ["k"], hidden=(64,), dropout=0.0, epochs=12, rounds=2, replica_rows=500, learning_rate=1e-2, valid=valid)
    errors = [h["valid_error"] for h in net.history]
    ends = errors[1::2]
    assert len(errors) == 2 * len(ends) and None not in errors
    assert 2 <= len(ends) < 12 and ends[-1] >= ends[-2]
    assert all(b < a for a, b in zip(ends[:-1], ends[1:-1]))
    kept = predict_network(spark, net, valid).agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    assert kept == ends[-2]


def test_early_stop_report(spark, small_dir):
    rows = collision.collision_network_early_stop(spark, small_dir).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].n_train + rows[0].n_valid + rows[0].n_test == collision.collision_rows(spark, small_dir).count()
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].valid_error == min(r.valid_error for r in rows) and len(rows) - best[0].epoch <= 1
    assert [r.test_error is None for r in rows] == [not r.is_best for r in rows]
