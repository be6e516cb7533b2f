"""Readers: round trips through files written here, binding by name, and
the SQL group count."""

from __future__ import annotations

import tempfile

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from rowsmith.sources import readers


def test_raw_csv_and_group_count(spark, tmp_path):
    (tmp_path / "a.csv").write_text("score,name\n1.0,x\n0.5,y\n0.0,x\n")
    raw = readers.read_csv_raw(spark, f"{tmp_path}/a.csv")
    assert raw.count() == 4 and readers.count_files(raw) == 1
    counts = [(r.value, r.cnt) for r in readers.sql_group_count(raw, "_c1").collect()]
    assert counts == [("x", 2), ("name", 1), ("y", 1)]


def test_csv_files_with_different_columns_are_one_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,score\n1," a, ""b""\nc ",1.5\n2,"",\n3,,2\ncut,short\nx,y,1\n')
    (tmp_path / "b.csv").write_text("score,other,id\n7,z,4\nNaN,,5\n1,2,3,4\n")
    (tmp_path / "c.csv").write_text("id,name,score\n")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("score", DoubleType())])
    for paths in ([str(tmp_path)], [f"{tmp_path}/b.csv", f"{tmp_path}/a.csv", f"{tmp_path}/c.csv"]):
        got = readers.read_csv_files(spark, paths, schema)
        assert got.columns == ["id", "name", "score", "file_name", "malformed"]
        rows = got.collect()
        good = sorted((r.id, r.name, str(r.score), r.file_name) for r in rows if r.malformed is None)
        assert good == [(1, ' a, "b"\nc ', "1.5", "a.csv"), (2, "", "None", "a.csv"), (3, None, "2.0", "a.csv"), (4, None, "7.0", "b.csv"), (5, None, "nan", "b.csv")]
        bad = sorted((r.file_name, r.malformed) for r in rows if r.malformed is not None)
        assert bad == [("a.csv", "cut,short"), ("a.csv", "x,y,1"), ("b.csv", "1,2,3,4")]
        assert got.where("malformed is null").select("id").count() == 5


def test_lines_and_labeled(spark):
    folder = tempfile.mkdtemp(prefix="readers-", dir="/tmp")
    with open(f"{folder}/b.txt", "w") as fh:
        fh.write("1.0,2.5,3\n0,1e-1,2\n\nbad line\n")
    lines = readers.read_file_lines(spark, folder)
    assert lines.count() == 4 and {r.path.endswith("b.txt") for r in lines.collect()} == {True}
    labeled = readers.read_labeled_csv(readers.read_lines(spark, f"{folder}/b.txt")).collect()
    assert [(r.label, r.features, r.bad_line) for r in labeled] == [
        (1.0, [2.5, 3.0], None),
        (0.0, [0.1, 2.0], None),
        (None, None, ""),
        (None, None, "bad line"),
    ]


def test_zip_rows_keeps_equal_names(spark):
    left = spark.createDataFrame([("f", 3, "a"), ("f", 1, "b")], "g string, s long, x string")
    right = spark.createDataFrame([("f", 10, "c"), ("f", 20, "d")], "g string, s long, x string")
    got = sorted((r.left.x, r.right.x) for r in readers.zip_rows(left, right, ["g"], "s").collect())
    assert got == [("a", "d"), ("b", "c")]


def test_lines_of_a_folder_are_numbered_across_blocks(spark, tmp_path):
    want = []
    for name, n in (("a.txt", 2000), ("b.txt", 3), ("c.txt", 0)):
        lines = [f"{name} {i} " + "x" * (i % 50) for i in range(n)]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        want += [(name, i + 1, line) for i, line in enumerate(lines)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        df = readers.text_folder_lines(spark, str(tmp_path))
        assert sorted(map(tuple, df.collect())) == want
        assert readers.read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_text_folder_keeps_names_and_carriage_returns(spark, tmp_path):
    (tmp_path / "day 1+2").mkdir()
    (tmp_path / "day 1+2" / "a%20b.dat").write_bytes(b"x \r\n\n y\rz\n")
    (tmp_path / "c.dat").write_bytes(b"last\n")
    got = sorted(map(tuple, readers.text_folder_lines(spark, str(tmp_path)).collect()))
    assert got == [("c.dat", 1, "last"), ("day 1+2/a%20b.dat", 1, "x \r"), ("day 1+2/a%20b.dat", 2, ""), ("day 1+2/a%20b.dat", 3, " y\rz")]
