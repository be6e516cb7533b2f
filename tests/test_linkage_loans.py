"""Record-linkage and loan triage queries against their SQL statements,
plus the laws on header order and column classification."""

from __future__ import annotations

import pytest

from rowsmith.operators.profiling import constant_columns, describe_numeric
from rowsmith.plans import linkage, linkage_sql, loans, loans_sql
from rowsmith.sources.linkage import parse_linkage_lines
from tests.conftest import check_against_sql

LINKAGE = [
    "linkage_csv_load",
    "linkage_raw_fields",
    "linkage_named_fields",
    "linkage_preview",
    "linkage_describe",
    "linkage_summary_selected",
    "linkage_summary_long",
    "linkage_match_counts",
    "linkage_field_missing",
    "linkage_summary_report",
]
LOANS = [
    "loan_schema_report",
    "loan_column_missing",
    "loan_constant_columns",
    "loan_string_column_kinds",
    "loan_categorical_cardinality",
    "loan_column_triage",
]


@pytest.mark.parametrize("name", LINKAGE)
def test_linkage_matches_sql(spark, duck, sf_dir, name):
    check_against_sql(getattr(linkage, name)(spark, sf_dir), duck, getattr(linkage_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", LOANS)
def test_loans_match_sql(spark, duck, sf_dir, name):
    check_against_sql(getattr(loans, name)(spark, sf_dir), duck, getattr(loans_sql, f"{name.upper()}_SQL"))


HEADER = '"id_1","id_2","cmp_fname_c1","cmp_fname_c2","cmp_lname_c1","cmp_lname_c2","cmp_sex","cmp_bd","cmp_bm","cmp_by","cmp_plz","is_match"'


def _reorder(line: str, order: list[int]) -> str:
    f = line.split(",")
    return ",".join(f[i] for i in order)


def test_fields_bind_by_header_name(spark):
    data = ["1,2,0.5,?,1,?,1,0,0,1,0,TRUE", "3,4,1,?,0.25,?,0,1,1,0,?,false", "5,6,1,?,1,?,1,1,1,1,1,FALSE,", ""]
    order = list(range(11, -1, -1))
    a = [("a", i + 1, v) for i, v in enumerate([HEADER, *data])]
    b = [("b", i + 1, _reorder(v, order) if v and not v.endswith(",") else v) for i, v in enumerate([HEADER, *data])]
    df = spark.createDataFrame(a + b, "file_name string, line_no long, value string")
    rows = parse_linkage_lines(df).drop("file_name").collect()
    by_file = sorted(tuple(r) for r in rows)
    assert len(rows) == 4
    assert by_file[0::2] == by_file[1::2]
    assert {r.is_match for r in rows} == {True, False}


def test_describe_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (None,), (0.0,)], "x double")
    got = {r.summary: r.x for r in describe_numeric(df, ["x"]).collect()}
    assert got == {"count": 3.0, "mean": 0.5, "stddev": 0.5, "min": 0.0, "max": 1.0}


def test_constant_and_empty(spark):
    df = spark.createDataFrame([(5, None, 1), (5, None, 2), (None, None, 2)], "a int, b int, c int")
    got = {r.column_name: r.reason for r in constant_columns(df).collect()}
    assert got == {"a": "constant", "b": "empty"}


def test_record_groups_follow_chains(spark):
    pairs = [(7, 2, True), (7, 9, True), (2, 9, False), (9, 12, False), (9, 7, True), (None, 30, True), (20, 21, None)]
    pairs += [(i, i + 1, True) for i in range(100, 160)]
    df = spark.createDataFrame(pairs, "id_1 long, id_2 long, is_match boolean")
    got = {r.record_id: (r.group_id, r.group_size) for r in linkage.record_groups(df).collect()}
    want = {2: (2, 3), 7: (2, 3), 9: (2, 3), 12: (12, 1), 30: (30, 1), 20: (20, 1), 21: (21, 1)}
    assert got == want | {i: (100, 61) for i in range(100, 161)}


def test_threshold_quality(spark):
    df = spark.createDataFrame([(5.5, True), (9.0, True), (5.0, False), (8.0, None)], "score double, is_match boolean")
    got = {r.threshold: tuple(r)[1:] for r in linkage.threshold_quality(df).collect()}
    assert sorted(got) == list(range(10))
    assert got[5] == (2, 1, 2 / 3, 1.0) and got[6] == got[9] == (1, 0, 1.0, 0.5)


def test_match_scoring_covers_all_pairs(spark, small_dir):
    got = {r.threshold: r for r in linkage.linkage_match_scoring(spark, small_dir).collect()}
    counts = {r.is_match: r.cnt for r in linkage.linkage_match_counts(spark, small_dir).collect()}
    assert (got[0].n_match, got[0].n_non_match) == (counts.get(True, 0), counts.get(False, 0))
