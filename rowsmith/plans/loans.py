"""Loan-book triage: schema report, missing values, constant and empty
columns, free text versus categorical columns, level counts, and the table
reduced to columns fit for training.

Each query takes ``(spark, data_dir)``; ``data_dir`` holds
``loan_records.parquet`` (one row per loan, typed columns). Identical rows
count once; null, and NaN in double columns, are missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowsmith.functions.columns import DECIMAL_RE, strip_ws
from rowsmith.operators import metrics, models
from rowsmith.operators.ordering import with_row_index
from rowsmith.operators.profiling import (
    approx_levels,
    column_profile,
    constant_columns,
    missing_per_column,
    schema_table,
    string_kinds,
    string_levels,
)
from rowsmith.plans.common import JobOutput
from rowsmith.sources.readers import read_csv_files
from rowsmith.sources.tables import read_table

ID_COLUMNS = ["id", "member_id"]
# Columns that record how a loan progressed after it was granted.
PROGRESS_COLUMNS = [
    "funded_amnt", "funded_amnt_inv", "grade", "initial_list_status", "issue_d",
    "last_credit_pull_d", "last_pymnt_amnt", "last_pymnt_d", "next_pymnt_d",
    "out_prncp", "out_prncp_inv", "pymnt_plan", "recoveries", "sub_grade",
    "total_pymnt", "total_pymnt_inv", "total_rec_int", "total_rec_late_fee",
    "total_rec_prncp",
]
# Known only once a loan has ended, so no model may read them.
OUTCOME_COLUMNS = ["loan_status", "collection_recovery_fee"]
# Numbers written with a percent sign.
PERCENT_COLUMNS = ["int_rate", "revol_util"]
MAX_LEVELS, MAX_LEVEL_RATIO = 10_000, 0.95


def loans(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """The loan table with identical rows counted once."""
    return read_table(spark, data_dir, "loan_records", source).distinct()


def load_loan_files(spark: SparkSession, paths: list[str], schema: StructType, out: JobOutput | None = None) -> DataFrame:
    """Loan exports in CSV files as one table, for the ``source`` of the jobs
    here. Malformed lines go to ``quarantine`` with their file."""
    out = out or JobOutput(spark, "load_loan_files")
    lines = out.write("lines", read_csv_files(spark, paths, schema))
    out.write("quarantine", lines.where("malformed is not null").select("file_name", F.col("malformed").alias("value")))
    return lines.where("malformed is null").drop("file_name", "malformed")


def triage(df: DataFrame, ids: list[str] = ID_COLUMNS, progress: list[str] = PROGRESS_COLUMNS) -> DataFrame:
    """``column_name, kind, removed, n_levels`` for every column, from two
    scans: one aggregate of counts and extremes for all columns, one of
    distinct levels for the string columns."""
    prof = column_profile(df)
    levels = string_kinds(string_levels(df), MAX_LEVELS, MAX_LEVEL_RATIO)
    joined = prof.join(levels.select("column_name", "n_levels", F.col("kind").alias("_skind")), "column_name", "left")
    is_string = F.col("data_type") == StringType().simpleString()
    kind = (
        F.when(F.col("column_name").isin(ids), "id")
        .when(F.col("n_values") == 0, "empty")
        .when(F.col("is_constant"), "constant")
        .when(is_string & (F.col("_skind") == "text"), "text")
        .when(F.col("column_name").isin(progress), "progress")
        .when(is_string, "categorical")
        .otherwise("kept")
    )
    order = {c: i for i, c in enumerate(df.columns)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return joined.select(
        "column_name",
        kind.alias("kind"),
        (~kind.isin("categorical", "kept")).alias("removed"),
        F.when(is_string, F.coalesce(F.col("n_levels"), F.lit(0))).cast("bigint").alias("n_levels"),
    ).orderBy(pos[F.col("column_name")])


def model_columns(df: DataFrame, triaged: DataFrame) -> DataFrame:
    """The table without removed columns (the decision is one row per
    column, so it is read on the driver)."""
    keep = {r["column_name"] for r in triaged.where(~F.col("removed")).select("column_name").collect()}
    return df.select(*[c for c in df.columns if c in keep])


def loan_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = schema_table(read_table(spark, data_dir, "loan_records"))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def loan_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return constant_columns(loans(spark, data_dir))


def loan_string_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_kinds(string_levels(loans(spark, data_dir)), MAX_LEVELS, MAX_LEVEL_RATIO).select(
        "column_name", "n_levels", "n_values", "kind"
    )


def loan_categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = string_kinds(string_levels(loans(spark, data_dir)), MAX_LEVELS, MAX_LEVEL_RATIO)
    return (
        kinds.where(F.col("kind") == "categorical")
        .select("column_name", "n_levels")
        .orderBy(F.desc("n_levels"), "column_name")
    )


def loan_categorical_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_levels(loans(spark, data_dir))


def loan_column_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_per_column(loans(spark, data_dir))


def loan_model_columns(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    df = (out or JobOutput(spark, "loan_model_columns")).write("loans_distinct", loans(spark, data_dir, source))
    return model_columns(df, triage(df))


def loan_column_triage(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole triage job: de-duplicate once (written), classify every
    column, write the categorical level counts and the cleaned table, and
    return the classification."""
    out = out or JobOutput(spark, "loan_column_triage")
    df = out.write("loans_distinct", loans(spark, data_dir, source))
    triaged = out.write("column_triage", triage(df))
    out.write(
        "categorical_levels",
        triaged.where(F.col("kind") == "categorical")
        .select("column_name", "n_levels")
        .orderBy(F.desc("n_levels"), "column_name"),
    )
    out.write("model_table", model_columns(df, triaged))
    return triaged


def loan_status_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """``grade, loan_status, n_loans, pct``: the share is of the grade's loans.
    Rows with one id are copies, so only three columns are compared."""
    one = read_table(spark, data_dir, "loan_records").select("id", "grade", "loan_status").distinct()
    counts = one.groupBy("grade", "loan_status").agg(F.count(F.lit(1)).alias("n_loans"))
    share = 100 * F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy("grade"))
    return counts.withColumn("pct", share)


def _inputs(df: DataFrame) -> list[Column]:
    """Columns of ``df`` as a model takes them: numbers, each with a flag that
    tells whether it is missing, and categories."""
    found = []
    for name, kind in df.dtypes:
        value = F.col(name)
        if name in PERCENT_COLUMNS and kind == "string":
            value = F.regexp_extract(value, r"^\s*([0-9.]+)\s*%?\s*$", 1).try_cast("double")
        elif kind == "string":
            found.append(value)
            continue
        value = F.nanvl(value.cast("double"), F.lit(None))
        found += [value.alias(name), value.isNull().alias(f"{name}_missing")]
    return found


def loan_default_training(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole loan job: triage the columns, train a logistic regression on
    loans that were repaid or charged off to tell which, and measure it on a
    fifth of them. Loans that still run have no outcome and are left out.

    Both classes weigh the same in training. Returns one row: ``n_train,
    n_test, n_charged_off`` (of the test loans), ``precision`` and ``recall``
    at a score of 0.5, and ``auc`` of the score. Writes the triage, the split
    rows and the scored test loans.
    """
    out = out or JobOutput(spark, "loan_default_training")
    df = out.write("loans_distinct", loans(spark, data_dir, source))
    kept = model_columns(df, out.write("column_triage", triage(df))).drop(*OUTCOME_COLUMNS)
    label = F.when(F.col("loan_status") == "Charged Off", 1.0).when(F.col("loan_status") == "Fully Paid", 0.0)
    ended = df.select("id", label.alias("label"), *_inputs(kept)).where("label is not null")
    rows = out.write("split_rows", models.seeded_split(ended, ["id"]))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    n, bad = train.agg(F.count("label"), F.count_if(F.col("label") == 1)).first()
    weight = F.when(F.col("label") == 1, (n - bad) / max(1, bad)).otherwise(1.0)
    inputs = [c for c in rows.columns if c not in ("id", "label", "split")]
    model = Pipeline(
        stages=[
            FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=1 << 14),
            LogisticRegression(weightCol="weight", regParam=0.1, maxIter=50),
        ]
    ).fit(train.withColumn("weight", weight))
    score = vector_to_array("probability")[1].alias("score")
    scored = out.write("scored_test_loans", model.transform(test).select("id", "label", score, "prediction"))
    cells = metrics.confusion_cells(scored)
    auc = metrics.roc_auc(scored.withColumn("all", F.lit(0)), "all").select("auc")
    taken, positive = F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn")
    return cells.join(auc, how="left").select(
        F.lit(n).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        positive.alias("n_charged_off"),
        F.when(taken > 0, F.col("tp") / taken).alias("precision"),
        F.when(positive > 0, F.col("tp") / positive).alias("recall"),
        "auc",
    )


def loan_risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal parts of the loan book by interest rate, with their charge-offs:
    ``decile, n_loans, min_rate, max_rate, n_charged_off, pct``.

    Equal rates go by loan id. Loans without a readable rate are left out.
    """
    text = strip_ws(F.col("int_rate"))
    rate = F.when(text.rlike(f"^{DECIMAL_RE}%$"), F.regexp_replace(text, "%", "").try_cast("double"))
    book = read_table(spark, data_dir, "loan_records").select("id", rate.alias("rate"), "loan_status").distinct()
    ordered = with_row_index(book.where("rate is not null"), ["rate"], "id", "_idx")
    n = max(1, ordered.count())
    return (
        ordered.groupBy(F.expr(f"int(10 * _idx div {n}) + 1").alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.count_if(F.col("loan_status") == "Charged Off").alias("n_charged_off"),
        )
        .withColumn("pct", 100 * F.col("n_charged_off") / F.col("n_loans"))
    )
