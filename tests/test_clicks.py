"""Click-mining queries against independent SQL mining, plus the small
worked example of the mining semantics."""

from __future__ import annotations

import pytest

from rowsmith.operators import patterns as P
from rowsmith.plans import clicks, clicks_sql
from rowsmith.sources.clicks import parse_click_lines
from tests.conftest import check_against_sql

CASES = [
    "click_sequence_parse",
    "click_baskets",
    "click_itemset_sequences",
    "frequent_itemsets",
    "large_itemset_support",
    "association_rules",
    "formatted_rules",
    "front_page_rule_count",
    "front_page_rules_with_item2",
    "rules_with_item7",
    "frequent_sequences",
    "pattern_length_histogram",
    "top_pattern_per_length",
    "pattern_text_counts",
    "formatted_patterns",
    "click_pattern_mining",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, duck, sf_dir, name):
    df = getattr(clicks, name)(spark, sf_dir)
    check_against_sql(df, duck, getattr(clicks_sql, f"{name.upper()}_SQL"), ordered=name == "pattern_length_histogram")


def _lines(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_parse_rules(spark):
    lines = _lines(
        spark,
        ["# comment", "", "   ", "1 2 ", "3  4", "1 ?", "0 1", "4x", "2;", "99999999999", "007 1\r"],
    )
    got = {r.line_no: r.items for r in parse_click_lines(lines).collect()}
    assert got == {4: [1, 2], 5: [3, 4], 11: [7, 1]}


def test_worked_example(spark):
    v = parse_click_lines(_lines(spark, ["1 2 1", "1 3 2", "2 1", "7"]))
    model = P.fit_itemsets(P.to_baskets(v), "basket", 0.5, 0.4)
    sets = {tuple(r.items): r.freq for r in P.frequent_itemsets(model).collect()}
    assert sets == {(1,): 3, (2,): 3, (1, 2): 3}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r.confidence for r in P.association_rules(model).collect()}
    assert rules == {((1,), (2,)): 1.0, ((2,), (1,)): 1.0}
    seqs = P.frequent_sequences(P.to_sequences(v), min_support=0.5)
    got = {tuple(x[0] for x in r.sequence): r.freq for r in seqs.collect()}
    assert got == {(1,): 3, (2,): 3, (1, 2): 2, (2, 1): 2}


def test_half_up_rounding(spark):
    rules = spark.createDataFrame([([2, 3], [1], 23 / 40)], "antecedent array<int>, consequent array<int>, confidence double")
    r = P.format_rules(rules).collect()[0]
    assert (r.rule, r.confidence) == ("[2,3=>1]", 0.57)


def test_recommendations_worked_example(spark):
    rules = spark.createDataFrame([([2], [1], 0.5), ([2, 3], [1], 0.7), ([1], [4], 0.6)], "antecedent array<int>, consequent array<int>, confidence double")
    visits = P.to_baskets(parse_click_lines(_lines(spark, ["3 2 3", "2 1", "3", "3 2 3"])))
    got = {(r.line_no, r.item): r.confidence for r in P.recommended_items(visits, rules, ["file_name", "line_no"]).collect()}
    assert got == {(1, 1): 0.7, (2, 4): 0.6, (4, 1): 0.7}


def test_recommendations_match_plain_python(spark, small_dir):
    rules = clicks.association_rules(spark, small_dir).collect()
    want = {}
    for v in clicks.visits(spark, small_dir).collect():
        for r in rules:
            if set(r.antecedent) <= set(v["items"]) and r.consequent[0] not in v["items"]:
                key = (v.file_name, v.line_no, r.consequent[0])
                want[key] = max(want.get(key, 0), r.confidence)
    rows = clicks.click_page_recommendations(spark, small_dir).collect()
    assert {(r.file_name, r.line_no, r.page): r.confidence for r in rows} == want and len(rows) == len(want) > 0
