"""Sensor-log queries against their SQL statements, plus edge cases on rows
built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import sensor, sensor_sql
from rowsmith.sources.sensor import VALUE_COLUMNS, parse_sensor_lines, sensor_quarantine
from tests.conftest import check_against_sql

CASES = [
    "sensor_log_parse",
    "sensor_file_counts",
    "sensor_table_shape",
    "sensor_missing_per_row",
    "sensor_row_index",
    "sensor_bad_rows",
    "sensor_imputed_rows",
    "activity_distribution",
    "sensor_missing_ratio",
    "sensor_missing_histogram",
    "sensor_missing_per_column",
    "sensor_missing_by_activity",
    "sensor_missing_by_file",
    "heart_rate_center",
    "sensor_missing_report",
]
ORDERED = {"sensor_bad_rows", "activity_distribution", "sensor_missing_histogram", "sensor_missing_per_column"}


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, duck, sf_dir, name):
    df = getattr(sensor, name)(spark, sf_dir)
    sql = getattr(sensor_sql, f"{name.upper()}_SQL")
    check_against_sql(df, duck, sql, ordered=name in ORDERED)


def _line(act="1", hr="NaN", fill="1.5", missing_sensors=()):
    fields = ["0.01", act, hr]
    for s in range(3):
        vals = ["NaN" if s in missing_sensors else fill] * 13 + ["1", "0", "0", "0"]
        fields += vals
    return " ".join(fields)


def test_parse_edge_cases(spark):
    rows = [
        ("a", 1, _line() + " \r"),                # trailing space and carriage return
        ("a", 1, _line() + " \r"),                # delivered twice
        ("a", 2, ""),                             # blank
        ("a", 3, _line()[:40]),                   # cut short
        ("a", 4, _line(act="NaN")),               # activity code missing
        ("a", 5, _line(act="7.5")),               # activity code not whole
        ("a", 6, _line(hr="nan", missing_sensors=(0, 1))),
        ("b", 1, _line(act="8", hr="120.0")),
        ("b", 2, _line() + " 1"),                 # 55 tokens
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    parsed = parse_sensor_lines(lines).orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.line_no) for r in parsed] == [("a", 1), ("a", 6), ("b", 1)]
    assert parsed[1].hand_temp is None and parsed[1].ankle_temp == 1.5
    assert parsed[2].activityId == 8 and parsed[2].hr == 120.0
    bad = sorted((r.file_name, r.line_no) for r in sensor_quarantine(lines).collect())
    assert bad == [("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 2)]


def test_bad_row_threshold_and_center(spark):
    rows = [
        ("f", 1, _line(missing_sensors=(0, 1))),          # 26 + hr = 27 missing
        ("f", 2, _line(hr="100", missing_sensors=(0, 1))),  # exactly 26
        ("f", 3, _line(hr="60")),
        ("f", 4, _line(hr="71.9")),
        ("f", 5, _line(hr="80")),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    parsed = parse_sensor_lines(lines)
    bad = sensor.bad_rows(parsed).collect()
    assert [(r.n_missing, r.row_idx, r.line_no) for r in bad] == [(27, 0, 1)]
    assert len(bad[0].row_values) == len(VALUE_COLUMNS)
    c = sensor.integer_center(parsed).collect()[0]
    assert (c.n_values, c.mean_hr, c.median_hr) == (4, 77, 80)


def test_empty_center_and_ratio(spark):
    lines = spark.createDataFrame([("f", 1, "")], "file_name string, line_no long, value string")
    parsed = parse_sensor_lines(lines)
    c = sensor.integer_center(parsed).collect()[0]
    assert (c.n_values, c.mean_hr, c.median_hr) == (0, None, None)
    r = sensor.missing_ratio(parsed).collect()[0]
    assert (r.n_rows, r.n_missing, r.pct) == (0, 0, None)


def test_activity_training_laws(spark, sf_dir):
    rows = sensor.sensor_activity_training(spark, sf_dir).collect()
    counts = {r.activity_id: r.n for r in sensor.activity_distribution(spark, sf_dir).collect()}
    assert {r.activity_id: r.n_rows for r in rows} == counts
    assert all(r.n_correct <= r.n_test <= r.n_rows for r in rows)
    assert sum(r.n_correct for r in rows) > max(r.n_test for r in rows)
