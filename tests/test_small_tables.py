"""Reports on small hand-made tables, with results worked out by hand or by
plain enumeration."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from rowsmith.operators.profiling import string_kinds
from rowsmith.plans import clicks, collision, inventory, linkage, loans, sensor, stream
from rowsmith.plans.common import JobOutput
from rowsmith.sources.linkage import COLUMNS
from rowsmith.sources.sensor import ALL_COLUMNS, VALUE_COLUMNS
from rowsmith.streaming.visits import read_batches

LINES = "file_name string, line_no long, value string"


def event(label, **features):
    return ",".join([str(label), *(str(features.get(f"f{i}", 1.0)) for i in range(28))])


def reading(missing=()):
    return " ".join("nan" if any(c.startswith(m) for m in missing) else "1" for c in ALL_COLUMNS)


VISITS = [[1, 2, 3]] * 3 + [[7, 2, 1, 2], [5]]
TABLES = {
    "collision_lines": [
        ("b", 1, event(1, f0="0e0", f25=0.5)),
        ("a", 10, event("1.9", f1=3)),
        ("a", 2, event(0, f0="-0.0")),
        ("a", 2, event(0, f0="-0.0")),
        ("a", 11, "1,2,3"),
        ("a", 12, event(2)),
        ("a", 13, "  \r"),
    ],
    "linkage_lines": [
        ("f", 1, ",".join(f'"{c}"' for c in COLUMNS)),
        ("f", 2, "1,2,1,?,0.5,?,1,1,1,1,1,TRUE"),
        ("f", 3, ""),
        ("f", 4, "3,4,0,?,?,?,1,0,1,1,?,FALSE"),
        ("f", 5, '"x",,a'),
        ("f", 6, "1,2,3,4,5,6,7,8,9,10,11,12,13"),
    ],
    "sensor_lines": [
        ("a", 1, reading(["hand", "chest", "ankle"])),
        ("a", 2, reading() + " \r"),
        ("a", 2, reading() + " \r"),
        ("a", 5, reading(["hand", "chest"])),
        ("a", 6, "1 2 3"),
        ("b", 1, ""),
    ],
    "click_lines": [("c", 1, "# pages")] + [("c", i + 2, " ".join(map(str, v)) + " ") for i, v in enumerate(VISITS)] + [("c", 9, "4x")],
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/{name}.parquet")
    nan = float("nan")
    book = [(1, nan, "A", "x1", None), (2, 1.0, "A", "x2", None), (2, 1.0, "A", "x2", None), (3, None, "B", " x2", None), (4, 2.0, "A", "X2", None)]
    spark.createDataFrame(book, "id long, dti double, grade string, title string, none string").write.parquet(f"{folder}/loan_records.parquet")
    messages = [(1, "2 2 1 "), (1, "2 2 1 "), (2, "3,4"), (3, " 2147483647"), (4, "2147483648"), (5, "0")]
    arrived = spark.createDataFrame(messages, "message_id long, value string").selectExpr("message_id", "timestamp'2026-03-02 10:00:00' arrived_at", "value")
    arrived.write.parquet(f"{folder}/stream_lines.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_collision_reports(spark, small):
    first = rows(collision.collision_first_rows(spark, small))
    assert [r[:3] for r in first] == [("a", 2, 0.0), ("a", 10, 1.0), ("b", 1, 1.0)]
    assert sorted(rows(collision.collision_label_index(spark, small))) == [("a", 2, 0.0, 0.0), ("a", 10, 1.0, 1.0), ("b", 1, 1.0, 1.0)]
    assert sorted(rows(collision.collision_nonzero_counts(spark, small))) == [(0, 1)] + [(i, 3) for i in range(1, 28)]
    assert rows(collision.collision_zero_columns(spark, small)) == [(0, 1, 2)]
    assert rows(collision.collision_matrix_density(spark, small)) == [(3, 84, 82, 82 / 84, 1 - 82 / 84)]
    assert sorted(rows(collision.collision_distinct_labels(spark, small))) == [(0.0,), (1.0,)]
    assert sorted(rows(collision.collision_label_counts(spark, small))) == [(0.0, 1), (1.0, 2)]
    turned = dict(rows(collision.collision_feature_transpose(spark, small)))
    assert turned == {0: [0, 1, 0], 1: [1, 3, 1], 25: [1, 1, 0.5]} | {i: [1, 1, 1] for i in range(2, 28) if i != 25}
    assert rows(collision.error_rate(spark, small)) == [(3, 1, 1 / 3)]


def test_one_label_has_index_0_and_first_rows_stop_at_1000(spark, tmp_path):
    lines = [("f", i, event(1)) for i in range(1005, 0, -1)]
    spark.createDataFrame(lines, LINES).write.parquet(f"{tmp_path}/collision_lines.parquet")
    assert [r[1] for r in rows(collision.collision_first_rows(spark, str(tmp_path)))] == list(range(1, 1001))
    assert {r[3] for r in rows(collision.collision_label_index(spark, str(tmp_path)))} == {0.0}


def test_linkage_reports(spark, small):
    raw = {r[1]: r[2:] for r in rows(linkage.linkage_raw_fields(spark, small))}
    assert raw.keys() == {1, 2, 4, 5, 6}
    assert raw[1] == tuple(COLUMNS) and raw[2][3] == "?" and raw[2][11] == "TRUE"
    assert raw[5] == ("x", None, "a", *[None] * 9) and raw[6] == tuple(map(str, range(1, 13)))
    missing = rows(linkage.linkage_field_missing(spark, small))
    some = [("cmp_fname_c2", 2, 100.0), ("cmp_lname_c2", 2, 100.0), ("cmp_lname_c1", 1, 50.0), ("cmp_plz", 1, 50.0)]
    assert missing == some + [(c, 0, 0.0) for c in sorted(set(COLUMNS) - {s[0] for s in some})]
    long = {(m, f): v for m, f, v in rows(linkage.linkage_summary_long(spark, small))}
    assert len(long) == 55
    assert [long[m, "cmp_fname_c1"] for m in ("count", "mean", "min", "max")] == [2, 0.5, 0, 1]
    assert long["stddev", "id_1"] == pytest.approx(2**0.5)
    assert (long["count", "cmp_fname_c2"], long["mean", "cmp_fname_c2"], long["stddev", "cmp_lname_c1"]) == (0, None, None)


def test_loan_reports(spark, small):
    types = {"id": "bigint", "dti": "double"}
    names = ["id", "dti", "grade", "title", "none"]
    assert rows(loans.loan_schema_report(spark, small)) == [(i, c, types.get(c, "string"), True) for i, c in enumerate(names)]
    assert rows(loans.loan_column_missing(spark, small)) == [("none", 4, 100.0), ("dti", 2, 50.0), ("grade", 0, 0.0), ("id", 0, 0.0), ("title", 0, 0.0)]
    assert sorted(rows(loans.loan_string_column_kinds(spark, small))) == [("grade", 2, 4, "categorical"), ("title", 4, 4, "text")]
    assert rows(loans.loan_categorical_cardinality(spark, small)) == [("grade", 2)]
    levels = spark.createDataFrame([("a", 10_000, 20_000), ("b", 10_001, 20_000), ("c", 95, 100), ("d", 96, 100)], "column_name string, n_levels long, n_values long")
    assert [r.kind for r in string_kinds(levels).collect()] == ["categorical", "text", "categorical", "text"]


def test_sensor_reports(spark, small):
    # 13 channels a sensor: the first row lacks 39 cells, the last one exactly 26.
    assert rows(sensor.sensor_missing_by_file(spark, small)) == [("a", 3, 65, pytest.approx(6500 / 123), 1)]
    missing = {c: 2 if c.startswith(("hand", "chest")) else int(c.startswith("ankle")) for c in VALUE_COLUMNS}
    want = sorted(((c, n, pytest.approx(100 * n / 3)) for c, n in missing.items()), key=lambda r: (-r[1], r[0]))
    assert rows(sensor.sensor_missing_per_column(spark, small)) == want
    assert rows(sensor.sensor_table_shape(spark, small)) == [(3, 41)]
    assert sorted(rows(sensor.sensor_file_counts(spark, small))) == [("a", 4, 3, 1), ("b", 1, 0, 1)]


def test_rule_and_itemset_reports(spark, small):
    baskets = [set(v) for v in VISITS]
    count = lambda items: sum(b >= set(items) for b in baskets)
    found = [c for n in range(1, 5) for c in itertools.combinations(range(1, 8), n) if count(c)]
    want = {c: count(c) / 5 for c in found if len(c) > 2}
    assert {tuple(i): s for i, s in rows(clicks.large_itemset_support(spark, small))} == want != {}
    rules = [(set(c) - {x}, x) for c in found if len(c) > 1 for x in c if count(c) / count(set(c) - {x}) >= 0.4]
    assert rows(clicks.front_page_rule_count(spark, small)) == [(sum(x == 1 for _, x in rules),)]
    assert rows(clicks.front_page_rules_with_item2(spark, small)) == [(sum(x == 1 and 2 in a for a, x in rules),)]
    assert rows(clicks.rules_with_item7(spark, small)) == [(sum(7 in a for a, _ in rules),)]


def test_pattern_reports(spark, small):
    freq = Counter(p for v in VISITS for p in {c for n in range(1, 5) for c in itertools.combinations(v, n)})
    lengths = Counter(map(len, freq))
    text = lambda p: "[" + ", ".join(f"[{i}]" for i in p) + "]"
    assert rows(clicks.pattern_length_histogram(spark, small)) == sorted(lengths.items())
    top = [min((p for p in freq if len(p) == n), key=lambda p: (-freq[p], p)) for n in sorted(lengths)]
    assert sorted(rows(clicks.top_pattern_per_length(spark, small))) == [(len(p), text(p), freq[p]) for p in top]
    assert sorted(rows(clicks.pattern_text_counts(spark, small))) == sorted((text(p), 1) for p in freq)


def test_parsed_messages_and_their_quarantine(spark, small):
    out = JobOutput(spark, "parse")
    got = sorted(rows(stream.stream_sequence_parse(spark, small, out=out)))
    assert got == [(1, [2, 2, 1], [[2], [2], [1]]), (3, [2147483647], [[2147483647]])]
    bad = read_batches(spark, out.path("quarantine"), stream.QUARANTINE_SCHEMA).select("message_id", "value")
    assert sorted(rows(bad)) == [(2, "3,4"), (4, "2147483648"), (5, "0")]


def test_line_inventory(spark, small):
    assert sorted(rows(inventory.file_line_inventory(spark, small))) == [
        ("click_lines", "c", 7, 7, 0, 0),
        ("collision_lines", "a", 6, 5, 1, 1),
        ("collision_lines", "b", 1, 1, 0, 0),
        ("linkage_lines", "f", 6, 6, 1, 0),
        ("sensor_lines", "a", 5, 4, 0, 1),
        ("sensor_lines", "b", 1, 1, 1, 0),
    ]
