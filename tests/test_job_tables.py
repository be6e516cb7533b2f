"""Every table that the whole jobs write, on small made-up lines."""

from __future__ import annotations

import pytest

from rowsmith.plans import clicks, collision, linkage, loans, sensor
from rowsmith.plans.common import JobOutput
from rowsmith.sources.linkage import FIELDS
from tests.test_sensor import _line

SCHEMA = "file_name string, line_no long, value string"


def rows(out, name, *columns):
    found = out.read(name)
    return sorted(map(tuple, (found.select(*columns) if columns else found).collect()), key=repr)


def test_sensor_job(spark, tmp_path):
    lines = [("a", 1, _line(hr="60")), ("a", 2, "cut"), ("a", 3, _line(missing_sensors=(0, 1))), ("b", 1, _line(act="0", hr="81"))]
    spark.createDataFrame(lines, SCHEMA).write.parquet(f"{tmp_path}/sensor_lines.parquet")
    spark.createDataFrame([(1, "lying")], "activity_id int, activity_name string").write.parquet(f"{tmp_path}/activity_names.parquet")
    out = JobOutput(spark, "sensor")
    report = sensor.sensor_missing_report(spark, str(tmp_path), out).collect()
    assert len(report) == 80 and {(r.activity_id, r.activity_name, r.n_rows) for r in report} == {(1, "lying", 2), (0, None, 1)}
    assert rows(out, "quarantine") == [("a", 2, "cut")]
    assert rows(out, "activity_distribution") == [(0, None, 1), (1, "lying", 2)]
    assert rows(out, "missing_histogram") == [(0, 2), (27, 1)]
    assert [(r.line_no, r.n_missing, r.row_idx) for r in out.read("bad_rows").collect()] == [(3, 27, 1)]
    assert rows(out, "heart_rate_center") == [(2, 70, 81)]
    assert out.read("missing_ratio").first().n_missing == 27
    assert ("hr", 1, pytest.approx(100 / 3)) in rows(out, "missing_per_column")
    assert rows(out, "imputed_rows", "file_name", "line_no", "hr", "hand_temp") == [("a", 1, 60.0, 1.5), ("a", 3, 60.0, 0.0), ("b", 1, 81.0, 1.5)]
    assert {r.file_name for r in out.read("file_counts").collect()} == {"a", "b"}


def test_click_job(spark, tmp_path):
    lines = [("f", i, "1 2 7") for i in range(6)] + [("f", 6, "7 x"), ("f", 7, "# comment"), ("f", 8, "3")]
    spark.createDataFrame(lines, SCHEMA).write.parquet(f"{tmp_path}/click_lines.parquet")
    out = JobOutput(spark, "clicks")
    patterns = {r.pattern: r.freq for r in clicks.click_pattern_mining(spark, str(tmp_path), out).collect()}
    assert patterns["[[1], [2], [7]]"] == 6 and patterns["[[3]]"] == 1 and len(patterns) == 8
    assert rows(out, "quarantine") == [("f", 6, "7 x")]
    assert out.read("frequent_itemsets").count() == 8 and out.read("association_rules").count() == 9
    # Rules that predict 1: from 2, from 7, from both. With 7 before the arrow: 7, 1 7, 2 7.
    assert rows(out, "rule_counts") == [(3, 2, 4)]
    assert out.read("sequence_patterns").count() == 8


def test_linkage_job(spark, tmp_path):
    header = ",".join(f'"{n}"' for n, _ in FIELDS)
    lines = [("f", 1, header), ("f", 2, "1,2,1,?,0.5,?,1,1,1,1,1,TRUE"), ("f", 3, "1,3,0.5,?,0,?,1,0,1,1,0,FALSE"), ("f", 4, "broken"), ("f", 5, "")]
    spark.createDataFrame(lines, SCHEMA).write.parquet(f"{tmp_path}/linkage_lines.parquet")
    out = JobOutput(spark, "linkage")
    summary = {r.summary: r for r in linkage.linkage_summary_report(spark, str(tmp_path), out).collect()}
    assert summary["mean"].cmp_fname_c1 == 0.75 and summary["count"].cmp_fname_c2 == 0
    assert rows(out, "quarantine") == [("f", 4, "broken")]
    assert rows(out, "preview", "line_no") == [(2,), (3,)]
    assert rows(out, "match_counts") == [(False, 1), (True, 1)]
    assert out.read("summary_selected").columns == ["summary", "cmp_fname_c1", "cmp_fname_c2"]
    assert out.read("summary_long").count() > 0


def test_loan_job(spark, small_dir):
    out = JobOutput(spark, "loans")
    kinds = {r.column_name: r for r in loans.loan_column_triage(spark, small_dir, out).collect()}
    kept = out.read("model_table")
    assert kept.columns == [c for c in loans.loans(spark, small_dir).columns if not kinds[c].removed]
    assert kept.count() == loans.loans(spark, small_dir).count()
    levels = [(r.column_name, r.n_levels) for r in out.read("categorical_levels").collect()]
    assert dict(levels) == {c: r.n_levels for c, r in kinds.items() if r.kind == "categorical"}
    assert sorted(levels, key=lambda x: (-x[1], x[0])) == levels


@pytest.mark.parametrize(
    "parse, table",
    [(sensor.sensor_log_parse, "sensor_lines"), (collision.collision_csv_parse, "collision_lines"), (clicks.click_sequence_parse, "click_lines"), (linkage.linkage_csv_load, "linkage_lines")],
)
def test_parsers_store_rejected_lines(spark, tmp_path, parse, table):
    lines = [("f", 1, "id_1,id_2"), ("f", 2, "not a row"), ("f", 2, "not a row")]
    spark.createDataFrame(lines[:2] if table == "linkage_lines" else lines, SCHEMA).write.parquet(f"{tmp_path}/{table}.parquet")
    out = JobOutput(spark, "parse")
    assert parse(spark, str(tmp_path), out).count() == 0
    assert ("f", 2, "not a row") in rows(out, "quarantine")
