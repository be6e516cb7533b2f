"""Profiles and rankings on small hand-made tables."""

from __future__ import annotations

import itertools
import random

import pytest

from rowsmith.operators.metrics import roc_auc
from rowsmith.operators.profiling import approx_levels
from rowsmith.plans import clicks, collision, loans, sensor
from rowsmith.plans.sensor import VALUE_COLUMNS, activity_segments, approx_median
from rowsmith.sources import linkage


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(3)
    rows = [(0, s, y) for s, y in ((1.0, 0), (2.0, 0), (2.0, 1), (3.0, 1))]
    rows += [(1, rng.choice([-0.0, 0.0, 1.5, 2.5, rng.random()]), rng.randrange(2)) for _ in range(300)] + [(2, 1.0, 1)]
    got = {r.pos: r.auc for r in roc_auc(spark.createDataFrame(rows, "pos int, score double, label int"), "pos").collect()}
    good, bad = ([s for p, s, y in rows if p == 1 and y == k] for k in (1, 0))
    want = sum((a > b) + (a == b) / 2 for a, b in itertools.product(good, bad)) / len(good) / len(bad)
    assert got[0] == 0.875 and got[1] == pytest.approx(want) and got[2] is None


def test_upper_median(spark):
    rows = spark.createDataFrame([(60.0,), (100.0,), (None,)], "hr double")
    assert tuple(approx_median(rows).first()) == (2, 100)


def test_approximate_levels_are_exact_when_few(spark):
    df = spark.range(50_000).selectExpr("string(id % 100) few", "string(id) many", "string(null) none")
    got = {r.column_name: r.n_levels_approx for r in approx_levels(df).collect()}
    assert got.keys() == {"few", "many"} and got["few"] == 100 and abs(got["many"] - 50_000) < 2500
    empty = spark.createDataFrame([("", ""), ("a", ""), ("b", None)], "some string, blank string")
    assert sorted(map(tuple, approx_levels(empty).collect())) == [("blank", 1), ("some", 3)]


@pytest.mark.parametrize("block", [1 << 20, 3])
def test_segments_cross_blocks(spark, block):
    codes = [("a", i, c) for i, c in enumerate([0, 0, None, 0, 5, 0, 0, 0, 0, 7, 7], 1) if c is not None] + [("b", 9, 5)]
    others = [f"cast(null as double) {c}" for c in VALUE_COLUMNS if c != "activityId"]
    rows = spark.createDataFrame(codes, "file_name string, line_no long, activityId int").selectExpr("*", *others)
    got = sorted(tuple(r)[:5] for r in activity_segments(rows, block).collect())
    assert got == [("a", 1, 4, 0, 3), ("a", 5, 5, 5, 1), ("a", 6, 9, 0, 4), ("a", 10, 11, 7, 2), ("b", 9, 9, 5, 1)]


def test_segments_cover_all_rows(spark, small_dir):
    assert sensor.sensor_activity_segments(spark, small_dir).agg({"n_rows": "sum"}).first()[0] == sensor.sensor_rows(spark, small_dir).count()


def test_page_transitions(spark, tmp_path):
    lines = [("f", 1, "1 1 4"), ("f", 2, "1 4"), ("f", 3, "2")]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(f"{tmp_path}/click_lines.parquet")
    got = sorted((r.from_page, r.to_page, r.n, round(r.pct, 2)) for r in clicks.click_page_transitions(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 1, 33.33), (1, 4, 2, 66.67)]


def test_label_means_average_to_feature_means(spark, small_dir):
    means = collision.collision_feature_label_means(spark, small_dir).collect()
    for r in collision.collision_feature_moments(spark, small_dir).collect():
        own = [m for m in means if m.pos == r.pos]
        assert sum(m.mean * m.n_rows for m in own) / sum(m.n_rows for m in own) == pytest.approx(r.mean)
    assert collision.collision_feature_auc(spark, small_dir).count() == 28


def test_loan_shares_add_up(spark, small_dir):
    rows = loans.loan_status_by_grade(spark, small_dir).collect()
    for grade in {r.grade for r in rows}:
        assert sum(r.pct for r in rows if r.grade == grade) == pytest.approx(100)
    assert sum(r.n_loans for r in rows) == loans.loans(spark, small_dir).count()


def test_lines_are_not_shuffled_to_their_headers(spark):
    names = ",".join(f'"{n}"' for n, _ in linkage.FIELDS)
    rows = [("f", 1, names)] + [("f", i, "1,2,1,?,1,?,1,1,1,1,1,TRUE") for i in range(2, 9)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        parsed = linkage.parse_linkage_lines(lines)
        assert parsed.count() == 7
        plan = parsed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
