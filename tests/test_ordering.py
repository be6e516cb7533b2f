"""Row numbers, ranks, transposes and correlations against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.operators.metrics import roc_auc
from rowsmith.operators.ordering import ranked_values, stored_in_order, value_at, with_row_index
from rowsmith.operators.profiling import correlations
from rowsmith.operators.reshape import transpose_back, transpose_blocks
from rowsmith.plans import loans
from rowsmith.plans.collision import feature_quartiles


def test_sparse_keys_are_numbered_in_few_ranges(spark):
    rng = random.Random(1)
    keys = [(rng.choice("aab"), rng.randrange(-(2**63), 2**63)) for _ in range(2000)]
    df = spark.createDataFrame(keys, "g string, seq long").repartition(7)
    got = with_row_index(df, ["g"], "seq").collect()
    assert [(r.g, r.seq) for r in sorted(got, key=lambda r: r.row_idx)] == sorted(keys)
    assert sorted(r.row_idx for r in got) == list(range(2000))
    assert stored_in_order(df, ["g", "seq"]).select("_range").distinct().count() <= 4
    assert with_row_index(df.limit(0), ["g"], "seq").count() == 0


def test_median_of_a_million_different_values_in_bounded_tasks(spark):
    df = spark.range(1_000_001).selectExpr("0 g", "(id * 7919 % 1000001) / 8 value")
    ranked = ranked_values(df, "g", "value", {"n": F.lit(1)}, range_rows=100_000)
    assert ranked.agg(value_at("value", F.expr("n_total div 2"))).first()[0] == 500_000 / 8
    sizes = stored_in_order(df, ["value"], 11).groupBy("_range").count().agg(F.max("count")).first()[0]
    assert sizes < 200_000


@pytest.mark.parametrize("size", [1, 2, 3, 4, 11])
def test_quartiles_are_values_that_occur(spark, size):
    rng = random.Random(size)
    rows = [[rng.choice([-0.0, 0.0, 1.5, rng.random()]), float(size - i)] for i in range(size)]
    df = spark.createDataFrame([(r,) for r in rows], "features array<double>")
    got = {r.pos: tuple(r)[1:] for r in feature_quartiles(df, 3).collect()}
    for pos in range(2):
        column = sorted(r[pos] for r in rows)
        assert got[pos] == tuple(column[i] for i in (0, size // 4, size // 2, 3 * size // 4, size - 1))
    assert got[2] == (None,) * 5


def test_auc_is_the_same_in_many_ranges(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(g, rng.randrange(40) / 4, rng.randrange(2)) for g in range(3) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    whole = {r.g: r.auc for r in roc_auc(df, "g").collect()}
    monkeypatch.setattr(ranked_values, "__defaults__", (10,))
    assert {r.g: r.auc for r in roc_auc(df, "g").collect()} == pytest.approx(whole)
    for g in range(3):
        good, bad = ([s for h, s, y in rows if h == g and y == k] for k in (1, 0))
        assert whole[g] == pytest.approx(sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad))


def test_blocks_turn_back_into_the_matrix(spark):
    rows = [("b" if i % 3 else "a", i, [float(i), i / 2, -1.0 * i]) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, seq long, x array<double>").repartition(5)
    blocks = transpose_blocks(df, "x", ["g"], "seq", block_rows=8)
    want = [x for _, _, x in sorted(rows)]
    got = {(r.pos, r.block): r["values"] for r in blocks.collect()}
    assert got == {(p, b): [x[p] for x in want[8 * b : 8 * b + 8]] for p in range(3) for b in range(7)}
    back = sorted(map(tuple, transpose_back(blocks, block_rows=8).collect()))
    assert back == list(enumerate(want))
    assert transpose_blocks(df.limit(0), "x", ["g"], "seq").count() == 0


def test_correlations(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)) * [1, 1e6, 1e-3] + [1e9, 0, 5]
    x = np.column_stack([x, 3 * x[:, 0] - 7, np.ones(200)])
    df = spark.createDataFrame([(r.tolist(),) for r in x], "x array<double>")
    got = {(r.pos_a, r.pos_b): r.correlation for r in correlations(df, "x", 5).collect()}
    want = np.corrcoef(x[:, :4], rowvar=False)
    assert len(got) == 10
    for (a, b), c in got.items():
        assert c is None if b == 4 else c == pytest.approx(want[a, b], abs=1e-6)
    assert {r.correlation for r in correlations(df.limit(1), "x", 5).collect()} == {None}
    assert {r.correlation for r in correlations(df.limit(0), "x", 5).collect()} == {None}


def test_deciles_of_the_loan_book(spark, tmp_path):
    rates = [" 10.65%", "9%", "9%", "11.5%", "n/a", "12", None, " 10.65% "] + [f"{20 + i}%" for i in range(7)]
    rows = [(i, r, "Charged Off" if i % 2 else "Current", "x") for i, r in enumerate(rates)]
    spark.createDataFrame(rows + rows[:3], "id long, int_rate string, loan_status string, other string").write.parquet(f"{tmp_path}/loan_records.parquet")
    got = sorted(map(tuple, loans.loan_risk_deciles(spark, str(tmp_path)).collect()))
    order = sorted((float(r.strip()[:-1]), i) for i, r in enumerate(rates) if r and "%" in r)
    want = {}
    for p, (rate, i) in enumerate(order):
        want.setdefault(10 * p // len(order) + 1, []).append((rate, i % 2))
    assert got == [(d, len(v), v[0][0], v[-1][0], sum(c for _, c in v), pytest.approx(100 * sum(c for _, c in v) / len(v))) for d, v in sorted(want.items())]
