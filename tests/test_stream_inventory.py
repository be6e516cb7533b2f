"""Stream queries: final results against a batch SQL statement, and a
restart after a failure; the file-line inventory."""

from __future__ import annotations

import pytest

from rowsmith.plans import inventory, stream, stream_sql
from rowsmith.plans.common import JobOutput
from rowsmith.streaming import visits
from tests.conftest import check_against_sql

CASES = ["stream_line_intake", "stream_sequence_parse", "stream_frequent_flags", "stream_sequence_flagging"]


@pytest.mark.parametrize("name", CASES)
def test_stream_equals_batch(spark, duck, sf_dir, name):
    check_against_sql(getattr(stream, name)(spark, sf_dir), duck, getattr(stream_sql, f"{name.upper()}_SQL"))


def part_stream(spark, folder, path):
    """The stream table cut into several files, one of which is read per batch."""
    lines = spark.read.parquet(f"{folder}/stream_lines.parquet")
    lines.repartition(4, "message_id").write.parquet(path)
    return spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_restart_after_a_failure_in_the_second_batch(spark, small_dir, tmp_path, monkeypatch):
    source = part_stream(spark, small_dir, f"{tmp_path}/lines")
    out = JobOutput(spark, "x", root=f"{tmp_path}/out")
    write = visits.write_batch

    def failing(df, root, batch_id):
        if batch_id == 1 and root.endswith("quarantine"):
            raise OSError("made-up failure")
        write(df, root, batch_id)

    with monkeypatch.context() as m:
        m.setattr(visits, "write_batch", failing)
        with pytest.raises(Exception, match="made-up failure"):
            stream.stream_sequence_flagging(spark, small_dir, out=out, source=source)
    again = stream.stream_sequence_flagging(spark, small_dir, out=JobOutput(spark, "x", root=out.root), source=source)
    whole = JobOutput(spark, "x", root=f"{tmp_path}/whole")
    want = stream.stream_sequence_flagging(spark, small_dir, out=whole)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
    read = lambda o: sorted(tuple(r)[:2] for r in visits.read_batches(spark, o.path("quarantine"), stream.QUARANTINE_SCHEMA).collect())
    assert read(out) == read(whole) != []


def test_table_folder_by_uri(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/stream_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/stream_lines.parquet")
    n = lines.select("message_id").distinct().count()
    for path in (str(tmp_path), f"file://{tmp_path}"):
        assert stream.stream_line_intake(spark, path).count() == n


def test_hours_of_a_stream(spark, tmp_path):
    # Made-up messages: a repeated one, an invalid one, and one that is frequent.
    spark.createDataFrame([("a", i, "1 2") for i in range(9)], "file_name string, line_no long, value string").write.parquet(f"{tmp_path}/click_lines.parquet")
    rows = [(1, "2026-03-02 10:00:00", "1 2"), (1, "2026-03-02 10:00:00", "1 2"), (2, "2026-03-02 10:59:59", "9"), (3, "2026-03-02 11:00:00", "x")]
    messages = spark.createDataFrame(rows, "message_id long, at string, value string")
    messages.selectExpr("message_id", "timestamp(at) arrived_at", "value").write.parquet(f"{tmp_path}/stream_lines.parquet")
    got = stream.stream_hourly_flag_rates(spark, str(tmp_path)).orderBy("hour_start").selectExpr("hour(hour_start)", "n_messages", "n_valid", "n_frequent", "pct")
    assert [tuple(r) for r in got.collect()] == [(10, 2, 2, 1, 50.0), (11, 1, 0, 0, None)]


def test_inventory_matches_sql(spark, duck, sf_dir):
    check_against_sql(inventory.file_line_inventory(spark, sf_dir), duck, inventory.FILE_LINE_INVENTORY_SQL)


def add_messages(spark, folder, rows):
    """Made-up messages (id, time of 2026-03-02, text) as one more file."""
    frame = spark.createDataFrame(rows, "message_id long, at string, value string")
    frame.selectExpr("message_id", "timestamp('2026-03-02 ' || at) arrived_at", "value").coalesce(1).write.mode("append").parquet(folder)


def message_stream(spark, folder):
    schema = "message_id long, arrived_at timestamp, value string"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_old_message_ids_are_forgotten(spark, tmp_path):
    folder = f"{tmp_path}/lines"
    add_messages(spark, folder, [(1, "10:00:00", "1"), (2, "10:10:00", "2")])
    add_messages(spark, folder, [(1, "10:00:00", "1"), (3, "13:00:00", "3")])  # delivered again in time
    add_messages(spark, folder, [(3, "13:00:00", "3"), (4, "13:05:00", "4")])
    remembered = {}
    for horizon in (None, "1 hour"):
        out = JobOutput(spark, "x", root=f"{tmp_path}/{horizon}")
        job = stream.start_line_intake(spark, "", out=out, source=message_stream(spark, folder), dedupe_horizon=horizon)
        assert sorted(r.message_id for r in job.finish().collect()) == [1, 2, 3, 4]
        remembered[horizon] = job.progress()[-1]["remembered"]
    assert remembered == {None: 4, "1 hour": 2}


def test_a_job_runs_until_it_is_stopped_and_resumes(spark, tmp_path):
    folder, out = f"{tmp_path}/lines", JobOutput(spark, "x", root=f"{tmp_path}/out")
    add_messages(spark, folder, [(1, "10:00:00", "5 4 4"), (2, "10:59:59", "4 5"), (3, "11:00:00", "x")])

    def started():
        source = message_stream(spark, folder)
        return stream.start_hourly_top_pages(spark, "", processing_time="200 milliseconds", out=out, source=source)

    def top(job):
        job.catch_up()
        return [tuple(r) for r in job.result().orderBy("hour_start", "rank").selectExpr("hour(hour_start)", "rank", "page", "n_visits").collect()]

    job = started()
    assert top(job) == [(10, 1, 4, 2), (10, 2, 5, 2)]
    add_messages(spark, folder, [(4, "11:00:00", "9"), (2, "10:59:59", "4 5")])
    assert top(job) == [(10, 1, 4, 2), (10, 2, 5, 2), (11, 1, 9, 1)]
    assert job.query.isActive and sum(p["rows"] for p in job.progress()) == 5
    job.stop()
    assert not job.query.isActive
    add_messages(spark, folder, [(5, "10:30:00", "5 6 7 8")])  # late, while the job is down
    job = started()
    assert top(job) == [(10, 1, 5, 3), (10, 2, 4, 2), (10, 3, 6, 1), (11, 1, 9, 1)]
    job.stop()
