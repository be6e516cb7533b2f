"""Sensor-log queries: parsing with quarantine, missing-value profiles by
row, column, activity and file, row numbering and heart-rate centre.

Each query takes ``(spark, data_dir)``; ``data_dir`` holds
``sensor_lines.parquet`` (one row per raw line: ``file_name, line_no,
value``) and ``activity_names.parquet``.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import models
from rowsmith.operators.ordering import carried_forward, ranked_values, value_at, with_row_index
from rowsmith.operators.profiling import missing_per_column
from rowsmith.plans.common import INVALID, VALID, JobOutput, ingest
from rowsmith.sources.sensor import (
    KEY,
    NON_LABEL_COLUMNS,
    SENSORS,
    TIME,
    VALUE_COLUMNS,
    missing_count,
    parse_sensor_lines,
    tag_sensor_lines,
)
from rowsmith.sources.tables import read_table

WINDOW_SECONDS = 5
BAD_ROW_THRESHOLD = 26  # two whole sensors of 13 channels
HR_FILL, OTHER_FILL = 60.0, 0.0


def sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))


def activity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_names")


# ---------------------------------------------------------------- operators


def with_missing(rows: DataFrame) -> DataFrame:
    return rows.withColumn("n_missing", missing_count(VALUE_COLUMNS))


def file_line_counts(tagged_lines: DataFrame) -> DataFrame:
    """``file_name, n_lines, n_valid, n_invalid`` from lines tagged with
    ``is_valid``; copies of a line count once."""
    per_line = tagged_lines.groupBy(*KEY).agg(F.max(F.col("is_valid").cast("int")).alias("_ok"))
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_ok").cast("bigint").alias("n_valid"),
    ).withColumn("n_invalid", F.col("n_lines") - F.col("n_valid"))


def table_shape(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(VALUE_COLUMNS)))


def row_index(rows: DataFrame) -> DataFrame:
    return with_row_index(rows, ["file_name"], "line_no")


def bad_rows(rows: DataFrame, threshold: int = BAD_ROW_THRESHOLD) -> DataFrame:
    """Rows with more than ``threshold`` missing cells, worst first, with
    the index each row has among all rows.

    Numbering needs every row, but only bad rows take their values along.
    """
    values = F.array(*[F.col(c).cast("double") for c in VALUE_COLUMNS])
    slim = with_missing(rows).withColumn("row_values", F.when(F.col("n_missing") > threshold, values))
    indexed = with_row_index(slim.select(*KEY, "n_missing", "row_values"), ["file_name"], "line_no")
    return (
        indexed.where(F.col("n_missing") > threshold)
        .select("n_missing", "row_idx", *KEY, "row_values")
        .orderBy(F.desc("n_missing"), "row_idx")
    )


def impute(rows: DataFrame, overrides: dict[str, float] | None = None, default: float = OTHER_FILL) -> DataFrame:
    """Fill missing values with constants: ``overrides`` per column, else
    ``default``."""
    overrides = overrides if overrides is not None else {"hr": HR_FILL}
    fills = {c: overrides.get(c, default) for c in VALUE_COLUMNS if c != "activityId"}
    return rows.na.fill(fills)


def activity_counts(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows per activity code with the code's name, largest first."""
    counts = rows.groupBy(F.col("activityId").alias("activity_id")).agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(names, "activity_id", "left")
        .select("activity_id", "activity_name", "n")
        .orderBy(F.desc("n"), "activity_id")
    )


def missing_ratio(rows: DataFrame) -> DataFrame:
    n_cols = len(VALUE_COLUMNS)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(missing_count(VALUE_COLUMNS)), F.lit(0)).cast("bigint").alias("n_missing"),
    ).select(
        "n_rows",
        "n_missing",
        (F.col("n_rows") * n_cols).alias("n_cells"),
        F.when(F.col("n_rows") > 0, F.col("n_missing") * 100.0 / (F.col("n_rows") * n_cols)).alias("pct"),
    )


def missing_histogram(rows: DataFrame) -> DataFrame:
    return (
        with_missing(rows)
        .groupBy("n_missing")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.desc("n_missing"))
    )


def missing_by_activity(rows: DataFrame, names: DataFrame) -> DataFrame:
    """One grouped aggregate (rows and null counts per code for the 40
    non-label columns), reshaped to one row per (code, column)."""
    per_code = rows.groupBy(F.col("activityId").alias("activity_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(NON_LABEL_COLUMNS)],
    )
    named = per_code.join(names, "activity_id", "left")
    long = named.select(
        "activity_id",
        "activity_name",
        "n_rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                    for i, c in enumerate(NON_LABEL_COLUMNS)
                ]
            )
        ),
    )
    return long.select("activity_id", "activity_name", "column_name", "n_rows", "n_missing")


def missing_by_file(rows: DataFrame, threshold: int = BAD_ROW_THRESHOLD) -> DataFrame:
    n_cols = len(VALUE_COLUMNS)
    return (
        with_missing(rows)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("n_missing").cast("bigint").alias("n_missing"),
            F.count_if(F.col("n_missing") > threshold).alias("n_bad_rows"),
        )
        .select(
            "file_name",
            "n_rows",
            "n_missing",
            (F.col("n_missing") * 100.0 / (F.col("n_rows") * n_cols)).alias("pct"),
            "n_bad_rows",
        )
    )


def integer_center(rows: DataFrame, col: str = "hr") -> DataFrame:
    """``n_values, mean_hr, median_hr``: integer mean (floor of the 64-bit
    sum over the count) and upper median of the non-missing values, each
    truncated toward zero first.

    Equal values are counted together, and as many tasks rank the distinct ones
    as they need.
    """
    vals = rows.where(F.col(col).isNotNull()).select(F.lit(0).alias("all"), F.col(col).cast("bigint").alias("v"))
    ranked = ranked_values(vals, "all", "v", {"n": F.lit(1)})
    return ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_values"),
        F.sum(F.col("v") * F.col("n")).alias("_sum"),
        value_at("v", F.expr("n_total div 2")).cast("int").alias("median_hr"),
    ).select("n_values", F.expr("int((_sum - pmod(_sum, n_values)) div n_values)").alias("mean_hr"), "median_hr")


def approx_median(rows: DataFrame, col: str = "hr", accuracy: int = 10_000) -> DataFrame:
    """``n_values, median_hr_approx``: the upper median, with a rank error of
    about n / accuracy (the lower median of the negated values, negated)."""
    v = -F.col(col).cast("bigint")
    return rows.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n_values"),
        (-F.percentile_approx(v, 0.5, accuracy)).cast("int").alias("median_hr_approx"),
    )


def activity_segments(rows: DataFrame, block_lines: int = 1 << 20) -> DataFrame:
    """Longest runs of rows with one activity in each file: ``file_name,
    start_line, end_line, activity_id, n_rows, n_missing, pct``.

    Changes of activity are counted within blocks of lines and shifted by the
    changes in earlier blocks, so a long recording is spread over many tasks.
    """
    rows = rows.select(*KEY, F.col("activityId").alias("activity_id"), missing_count(VALUE_COLUMNS).alias("n_missing"))
    rows = rows.withColumn("_block", F.floor(F.col("line_no") / block_lines))
    inside = Window.partitionBy("file_name", "_block").orderBy("line_no")
    changed = (~F.col("activity_id").eqNullSafe(F.lag("activity_id").over(inside))).cast("long")
    rows = rows.withColumn("_new", F.when(F.row_number().over(inside) == 1, 0).otherwise(changed))
    rows = rows.withColumn("_run", F.sum("_new").over(inside))
    edges = rows.groupBy("file_name", "_block").agg(
        F.sum("_new").alias("_changes"),
        F.min_by("activity_id", "line_no").alias("_first"),
        F.max_by("activity_id", "line_no").alias("_last"),
    )
    order = Window.partitionBy("file_name").orderBy("_block")
    starts_new = (~F.col("_first").eqNullSafe(F.lag("_last").over(order))).cast("long")
    edges = edges.withColumn("_starts", starts_new)
    edges = edges.withColumn("_shift", F.sum(F.col("_starts") + F.col("_changes")).over(order) - F.col("_changes"))
    joined = rows.join(edges.select("file_name", "_block", "_shift"), ["file_name", "_block"])
    return (
        joined.groupBy("file_name", (F.col("_run") + F.col("_shift")).alias("_segment"), "activity_id")
        .agg(
            F.min("line_no").alias("start_line"),
            F.max("line_no").alias("end_line"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("n_missing").cast("bigint").alias("n_missing"),
        )
        .select(
            "file_name",
            "start_line",
            "end_line",
            "activity_id",
            "n_rows",
            "n_missing",
            (100 * F.col("n_missing") / (len(VALUE_COLUMNS) * F.col("n_rows"))).alias("pct"),
        )
    )


# ------------------------------------------------------------------ queries


def sensor_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_segments(sensor_rows(spark, data_dir))


def sensor_log_parse(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """Parse raw lines into 41 typed value columns; invalid lines go to a
    quarantine table (file, line number, raw text) in the same pass."""
    out = out or JobOutput(spark, "sensor_log_parse")
    parsed = _ingest(out, read_table(spark, data_dir, "sensor_lines", source))
    return parsed.rows


def _ingest(out: JobOutput, lines: DataFrame, columns: list[str] = VALUE_COLUMNS):
    # Copies are identical lines, so they are dropped before parsing: the
    # shuffle then carries the raw text only, and parsing runs once per line.
    tagged = tag_sensor_lines(lines.select(*KEY, "value").distinct())
    status = F.when(F.col("is_valid"), F.lit(VALID)).otherwise(F.lit(INVALID))
    parsed = ingest(out, "sensor_rows", tagged, status, KEY, columns)
    out.write("quarantine", parsed.quarantine)
    return parsed


def sensor_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_line_counts(tag_sensor_lines(read_table(spark, data_dir, "sensor_lines")))


def sensor_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shape(sensor_rows(spark, data_dir))


def sensor_missing_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_missing(sensor_rows(spark, data_dir)).select(*KEY, "n_missing")


def sensor_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_index(sensor_rows(spark, data_dir).select(*KEY))


def sensor_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_rows(sensor_rows(spark, data_dir))


def sensor_imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute(sensor_rows(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_counts(sensor_rows(spark, data_dir), activity_names(spark, data_dir))


def sensor_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_ratio(sensor_rows(spark, data_dir))


def sensor_missing_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_histogram(sensor_rows(spark, data_dir))


def sensor_missing_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_per_column(sensor_rows(spark, data_dir), VALUE_COLUMNS)


def sensor_missing_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_by_activity(sensor_rows(spark, data_dir), activity_names(spark, data_dir))


def sensor_missing_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_by_file(sensor_rows(spark, data_dir))


def heart_rate_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return integer_center(sensor_rows(spark, data_dir).select("hr"))


def heart_rate_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median(sensor_rows(spark, data_dir).select("hr"))


def sensor_missing_report(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole sensor-log job.

    Parses once (accepted rows and quarantine written in one pass), then
    every report reads the written, column-pruned table: file and line
    counts, activity distribution, missing ratio and histogram, bad rows,
    missing counts per column, heart-rate centre and the imputed table.
    The per-activity missing table is both written and returned; the
    per-column counts and the activity distribution are derived from it
    rather than from another scan.
    """
    out = out or JobOutput(spark, "sensor_missing_report")
    parsed = _ingest(out, read_table(spark, data_dir, "sensor_lines", source))
    rows = parsed.rows
    names = activity_names(spark, data_dir)

    lines = parsed.lines.withColumn("is_valid", F.col("status") == VALID)
    out.write("file_counts", file_line_counts(lines))
    by_activity = out.write("missing_by_activity", missing_by_activity(rows, names))

    per_code = by_activity.where(F.col("column_name") == NON_LABEL_COLUMNS[0])
    out.write(
        "activity_distribution",
        per_code.select("activity_id", "activity_name", F.col("n_rows").alias("n")).orderBy(
            F.desc("n"), "activity_id"
        ),
    )
    out.write("missing_ratio", missing_ratio(rows))
    out.write("missing_histogram", missing_histogram(rows))
    out.write("bad_rows", bad_rows(rows))
    per_column = (
        by_activity.groupBy("column_name")
        .agg(F.sum("n_missing").cast("bigint").alias("n_missing"), F.sum("n_rows").alias("_n"))
        .unionByName(
            # activityId is never null on an accepted row
            per_code.agg(
                F.lit("activityId").alias("column_name"),
                F.lit(0).cast("bigint").alias("n_missing"),
                F.sum("n_rows").alias("_n"),
            )
        )
        .select("column_name", "n_missing", F.when(F.col("_n") > 0, F.col("n_missing") * 100.0 / F.col("_n")).alias("pct"))
        .orderBy(F.desc("n_missing"), "column_name")
    )
    out.write("missing_per_column", per_column)
    out.write("heart_rate_center", integer_center(rows.select("hr")))
    out.write("imputed_rows", impute(rows))
    return by_activity.select("activity_id", "activity_name", "column_name", "n_rows", "n_missing")


def sensor_activity_training(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole multi-class job: fill missing values, train a forest to tell
    activities apart, and return hold-out recall per activity. Writes the
    quarantine, the split rows and the scored test rows."""
    out = out or JobOutput(spark, "sensor_activity_training")
    parsed = _ingest(out, read_table(spark, data_dir, "sensor_lines", source))
    filled = impute(parsed.rows).select(*KEY, "activityId", F.array(*NON_LABEL_COLUMNS).alias("features"))
    split = out.write("split_rows", models.seeded_split(filled, KEY))
    indexer = models.label_indexer("activityId", "label").fit(split)
    indexed = indexer.transform(split)
    model = models.fit(models.forest(trees=20, depth=10, bins=32), indexed.where("split = 'train'"))
    scored = models.predict(model, indexed.where("split = 'test'"))
    named = IndexToString(inputCol="prediction", outputCol="_code", labels=indexer.labels).transform(scored)
    scored = out.write("scored_test_rows", named.select(*KEY, "activityId", F.col("_code").cast("int").alias("predicted")))
    tests = scored.groupBy(F.col("activityId").alias("activity_id")).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("activityId") == F.col("predicted")).alias("n_correct")
    )
    counts = activity_counts(split, activity_names(spark, data_dir)).join(tests, "activity_id", "left").na.fill(0, ["n_test", "n_correct"])
    recall = F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("recall")
    return counts.select("activity_id", "activity_name", F.col("n").alias("n_rows"), "n_test", "n_correct", recall)


def window_features(rows: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Heart rate and movement in windows of each recording, by the clock: a
    window holds the rows of one file with the same ``floor(timestamp / seconds)``.

    Movement is the length of a sensor's first acceleration vector, missing if
    any part of it is. Rows without a time are left out.
    """
    moved = {s: F.sqrt(sum(F.col(f"{s}_accel1{axis}") ** 2 for axis in "XYZ")) for s in SENSORS}
    timed = rows.where(F.col(TIME).isNotNull()).select(
        "file_name", (F.floor(F.col(TIME) / seconds) * seconds).cast("double").alias("window_start"), "activityId", "hr", *[m.alias(s) for s, m in moved.items()]
    )
    return timed.groupBy("file_name", "window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.mode("activityId", deterministic=True).alias("activity_id"),  # the smallest of equally frequent ones
        F.avg("hr").alias("mean_hr"),
        *[f(s).alias(f"{s}_{name}") for s in SENSORS for name, f in (("mean", F.avg), ("sd", F.stddev_samp))],
    )


def sensor_window_features(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole feature job: five-second windows of every recording, the usual
    input for telling activities apart. Writes the quarantine."""
    out = out or JobOutput(spark, "sensor_window_features")
    columns = [TIME, "activityId", "hr", *[f"{s}_accel1{axis}" for s in SENSORS for axis in "XYZ"]]
    return window_features(_ingest(out, read_table(spark, data_dir, "sensor_lines", source), columns).rows)


def heart_rate_by_activity(filled: DataFrame, names: DataFrame) -> DataFrame:
    """Heart rates per activity from rows with their own (``hr``) and their
    filled one (``filled_hr``)."""
    per_code = filled.groupBy(F.col("activityId").alias("activity_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("hr").alias("n_measured"),
        F.count("filled_hr").alias("n_filled"),
        F.avg("filled_hr").alias("mean_hr"),
        F.min("filled_hr").alias("min_hr"),
        F.max("filled_hr").alias("max_hr"),
    )
    named = per_code.join(names, "activity_id", "left")
    return named.select("activity_id", "activity_name", "n_rows", "n_measured", "n_filled", "mean_hr", "min_hr", "max_hr")


def sensor_activity_heart_rate(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole heart-rate job: carry each reading forward over the lines
    without one, and report the heart rate of every activity. Writes the
    quarantine and the ``filled_rows``."""
    out = out or JobOutput(spark, "sensor_activity_heart_rate")
    rows = _ingest(out, read_table(spark, data_dir, "sensor_lines", source), ["activityId", "hr"]).rows
    filled = out.write("filled_rows", carried_forward(rows, "file_name", "line_no", "hr", "filled_hr"))
    return heart_rate_by_activity(filled, activity_names(spark, data_dir))
