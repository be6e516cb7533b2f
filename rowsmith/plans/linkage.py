"""Record-linkage queries: CSV loading with '?' as null, preview, numeric
summaries in wide and long form, match counts and missing fields.

Each query takes ``(spark, data_dir)``; ``data_dir`` holds
``linkage_lines.parquet`` (``file_name, line_no, value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import models
from rowsmith.operators.components import connected_components
from rowsmith.operators.ordering import first_rows
from rowsmith.operators.profiling import describe_numeric, missing_per_column, summary_long
from rowsmith.operators.reshape import rows_of
from rowsmith.plans.common import INVALID, SKIPPED, VALID, JobOutput, ingest
from rowsmith.sources.linkage import COLUMNS, KEY, NUMERIC_COLUMNS, parse_linkage_lines, raw_fields, tag_linkage_lines
from rowsmith.sources.tables import read_table

PREVIEW_ROWS = 5
NAMED_FIELDS = ["is_match", "id_1", "id_2", "cmp_fname_c1"]
SELECTED = ["cmp_fname_c1", "cmp_fname_c2"]
COMPARISONS = [c for c in NUMERIC_COLUMNS if c.startswith("cmp_")]


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_linkage_lines(read_table(spark, data_dir, "linkage_lines"))


def match_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("is_match").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "is_match")


def _ingest(out: JobOutput, lines: DataFrame):
    tagged = tag_linkage_lines(lines)
    status = (
        F.when(F.col("kind") == "valid", F.lit(VALID))
        .when(F.col("kind") == "invalid", F.lit(INVALID))
        .otherwise(F.lit(SKIPPED))
    )
    ing = ingest(out, "pairs", tagged, status, KEY, COLUMNS)
    out.write("quarantine", ing.quarantine)
    return ing


def linkage_csv_load(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """Typed pairs; malformed data lines are written to a quarantine table
    in the same pass."""
    return _ingest(out or JobOutput(spark, "linkage_csv_load"), read_table(spark, data_dir, "linkage_lines", source)).rows


def linkage_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_fields(read_table(spark, data_dir, "linkage_lines"))


def linkage_named_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(spark, data_dir).select(*KEY, *NAMED_FIELDS)


def linkage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rows(pairs(spark, data_dir), PREVIEW_ROWS, KEY)


def linkage_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(pairs(spark, data_dir), NUMERIC_COLUMNS)


def linkage_summary_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(pairs(spark, data_dir), SELECTED)


def linkage_summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_long(describe_numeric(pairs(spark, data_dir), NUMERIC_COLUMNS))


def linkage_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_counts(pairs(spark, data_dir))


def linkage_field_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_per_column(pairs(spark, data_dir), COLUMNS)


def linkage_summary_report(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole record-linkage job: load once (pairs and quarantine in one
    pass), then preview, selected and long summaries and match counts, all
    written; the full summary is computed once and returned."""
    out = out or JobOutput(spark, "linkage_summary_report")
    rows = _ingest(out, read_table(spark, data_dir, "linkage_lines", source)).rows
    out.write("preview", first_rows(rows, PREVIEW_ROWS, KEY))
    summary = out.write("summary", describe_numeric(rows, NUMERIC_COLUMNS))
    out.write("summary_selected", summary.select("summary", *SELECTED))
    out.write("summary_long", summary_long(summary))
    out.write("match_counts", match_counts(rows))
    return summary


def threshold_quality(scored: DataFrame, thresholds: range = range(len(COMPARISONS) + 1)) -> DataFrame:
    """``threshold, n_match, n_non_match, precision, recall`` when pairs with at
    least that ``score`` are taken for matches; one scan for all thresholds."""
    wide = scored.agg(
        F.count_if("is_match").alias("_all"),
        *[F.count_if(F.col("is_match") & (F.col("score") >= t)).alias(f"_m{t}") for t in thresholds],
        *[F.count_if(~F.col("is_match") & (F.col("score") >= t)).alias(f"_n{t}") for t in thresholds],
    )
    counts = [[("threshold", F.lit(t)), ("n_match", F.col(f"_m{t}")), ("n_non_match", F.col(f"_n{t}")), ("_all", F.col("_all"))] for t in thresholds]
    taken = F.col("n_match") + F.col("n_non_match")
    return rows_of(wide, counts).select(
        "threshold",
        "n_match",
        "n_non_match",
        F.when(taken > 0, F.col("n_match") / taken).alias("precision"),
        F.when(F.col("_all") > 0, F.col("n_match") / F.col("_all")).alias("recall"),
    )


def linkage_match_scoring(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole matching job: a pair's score is the sum of its comparison
    fields. Writes the quarantine and ``scored_pairs``; returns precision and
    recall at each threshold."""
    out = out or JobOutput(spark, "linkage_match_scoring")
    rows = _ingest(out, read_table(spark, data_dir, "linkage_lines", source)).rows
    score = F.round(sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in COMPARISONS), 6)
    return threshold_quality(out.write("scored_pairs", rows.select(*KEY, score.alias("score"), "is_match")))


def record_groups(rows: DataFrame) -> DataFrame:
    """``record_id, group_id, group_size``: records connected by matched pairs,
    under their smallest id. A record without a match is its own group."""
    records = rows.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).where("record_id is not null").distinct()
    matched = rows.where("is_match and id_1 is not null and id_2 is not null")
    roots = connected_components(matched.select(F.col("id_1").alias("a"), F.col("id_2").alias("b")))
    named = records.join(roots.withColumnRenamed("node", "record_id"), "record_id", "left").select(
        "record_id", F.coalesce("root", "record_id").alias("group_id")
    )
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_id").select("record_id", "group_id", "group_size")


def linkage_record_groups(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole linkage result: records grouped by person. Writes the quarantine."""
    out = out or JobOutput(spark, "linkage_record_groups")
    return record_groups(_ingest(out, read_table(spark, data_dir, "linkage_lines", source)).rows)


def linkage_match_training(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole matching job: learn from labelled pairs to tell matches, and
    return ``split, n_rows, n_match, n_predicted, n_correct, precision, recall``
    for training and test rows. Writes the quarantine and the predictions.

    Rows of one pair of records are always in one split. A missing comparison
    counts as 0 and is marked as missing, so every row is used.
    """
    out = out or JobOutput(spark, "linkage_match_training")
    rows = _ingest(out, read_table(spark, data_dir, "linkage_lines", source)).rows.where("is_match is not null")
    known = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in COMPARISONS]
    missing = [F.col(c).isNull().cast("double") for c in COMPARISONS]
    labelled = rows.select(*KEY, "id_1", "id_2", F.col("is_match").cast("double").alias("label"), F.array(*known, *missing).alias("features"))
    split = out.write("split_rows", models.seeded_split(labelled, ["id_1", "id_2"]))
    train = split.where("split = 'train'")
    # A tree of few leaves copes with a class that has one row in 250.
    scored = split.withColumn("prediction", F.lit(0.0)) if train.isEmpty() else models.predict(models.fit(models.forest(trees=20, depth=8, bins=32), train), split)
    scored = out.write("predictions", scored.select("split", *KEY, (F.col("label") == 1).alias("is_match"), (F.col("prediction") == 1).alias("predicted")))
    counts = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_match").alias("n_match"),
        F.count_if("predicted").alias("n_predicted"),
        F.count_if(F.col("is_match") & F.col("predicted")).alias("n_correct"),
    )
    both = spark.createDataFrame([("train",), ("test",)], "split string").join(counts, "split", "left").na.fill(0)
    ratio = lambda d: F.when(F.col(d) > 0, F.col("n_correct") / F.col(d))
    return both.withColumn("precision", ratio("n_predicted")).withColumn("recall", ratio("n_match"))
