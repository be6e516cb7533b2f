"""Collision-event queries: CSV parsing with quarantine, feature
statistics, hold-out splits, tree models and grids, the rectifier network
and classification metrics.

Each query takes ``(spark, data_dir)``; ``data_dir`` holds
``collision_lines.parquet`` (``file_name, line_no, value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rowsmith.operators import metrics, models
from rowsmith.operators.network import predict_network, train_network
from rowsmith.operators.ordering import first_rows, ranked_values, top_rows, value_at
from rowsmith.operators.profiling import correlations
from rowsmith.operators.reshape import rows_of, transpose_arrays, transpose_blocks
from rowsmith.plans.common import INVALID, VALID, JobOutput, ingest
from rowsmith.sources.collision import KEY, N_FEATURES, parse_collision_lines, tag_collision_lines
from rowsmith.sources.readers import zip_rows
from rowsmith.sources.tables import read_table

SEED = 42
MAX_EPOCHS = 10
# Column of the built-in scoring rule: the sixth derived mass (0-based 25).
RULE_FEATURE, RULE_CUT = 25, 0.9

FOREST_GRID = {"num_trees": [15, 20], "impurity": ["entropy", "gini"], "max_depth": [20, 30], "max_bins": [20, 50]}
BOOSTED_GRID = {"rounds": [5, 10, 50], "max_depth": [2, 3, 5, 7], "learning_rate": [0.1, 0.01]}


def collision_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_collision_lines(read_table(spark, data_dir, "collision_lines"))


def split_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return models.seeded_split(collision_rows(spark, data_dir), KEY, seed)


def rule_scored(rows: DataFrame) -> DataFrame:
    """The built-in scoring rule: predict 1.0 when feature 25 is below 0.9."""
    return rows.withColumn(
        "prediction", F.when(F.col("features")[RULE_FEATURE] < RULE_CUT, 1.0).otherwise(0.0)
    )


# ---------------------------------------------------------------- statistics


def feature_moments(rows: DataFrame, n: int = N_FEATURES) -> DataFrame:
    wide = rows.agg(
        *[F.avg(F.col("features")[i]).alias(f"_a{i}") for i in range(n)],
        *[F.var_samp(F.col("features")[i]).alias(f"_v{i}") for i in range(n)],
    )
    return rows_of(
        wide,
        [[("pos", F.lit(i)), ("mean", F.col(f"_a{i}")), ("variance", F.col(f"_v{i}"))] for i in range(n)],
    )


def nonzero_counts(rows: DataFrame, n: int = N_FEATURES) -> DataFrame:
    """``pos, n_nonzero, n_rows`` per feature in one scan."""
    wide = rows.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("features")[i] != 0.0).alias(f"_z{i}") for i in range(n)]
    )
    return rows_of(
        wide, [[("pos", F.lit(i)), ("n_nonzero", F.col(f"_z{i}")), ("n_rows", F.col("_n"))] for i in range(n)]
    )


def zero_columns(rows: DataFrame) -> DataFrame:
    nz = nonzero_counts(rows)
    return nz.select("pos", "n_nonzero", (F.col("n_rows") - F.col("n_nonzero")).alias("n_zero")).where(
        F.col("n_zero") > 0
    )


def matrix_density(rows: DataFrame, n: int = N_FEATURES) -> DataFrame:
    nonzero = sum(F.count_if(F.col("features")[i] != 0.0) for i in range(n))
    agg = rows.agg(F.count(F.lit(1)).alias("n_rows"), nonzero.alias("n_nonzero"))
    cells = F.col("n_rows") * n
    density = F.when(cells > 0, F.col("n_nonzero") / cells)
    return agg.select(
        "n_rows",
        cells.cast("bigint").alias("n_cells"),
        F.col("n_nonzero").cast("bigint").alias("n_nonzero"),
        density.alias("density"),
        (1 - density).alias("sparsity"),
    )


# ------------------------------------------------------------------ queries


def collision_csv_parse(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """Parse lines into label and 28 features; malformed lines are written
    to a quarantine table in the same pass."""
    out = out or JobOutput(spark, "collision_csv_parse")
    return _ingest(out, read_table(spark, data_dir, "collision_lines", source)).rows


def _ingest(out: JobOutput, lines: DataFrame):
    # Copies are identical lines: drop them before parsing.
    tagged = tag_collision_lines(lines.select(*KEY, "value").distinct())
    status = F.when(F.col("is_valid"), F.lit(VALID)).otherwise(F.lit(INVALID))
    ing = ingest(out, "collision_rows", tagged, status, KEY, ["label", "features"])
    out.write("quarantine", ing.quarantine)
    return ing


def collision_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_rows(collision_rows(spark, data_dir), 1000, KEY)


def collision_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select(*KEY, "split")


def collision_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = collision_rows(spark, data_dir).select(*KEY, "label")
    return models.label_index(rows).select(*KEY, "label", "label_index")


def collision_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_moments(collision_rows(spark, data_dir))


def collision_nonzero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonzero_counts(collision_rows(spark, data_dir)).drop("n_rows")


def collision_zero_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_columns(collision_rows(spark, data_dir))


def collision_matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_density(collision_rows(spark, data_dir))


def collision_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_rows(spark, data_dir).select("label").distinct()


def collision_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_rows(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def collision_feature_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return transpose_arrays(collision_rows(spark, data_dir), "features", ["file_name"], "line_no")


def collision_transpose_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix turned in blocks of 4096 rows, so that one feature can
    be read alone from a table of any length."""
    return transpose_blocks(collision_rows(spark, data_dir), "features", ["file_name"], "line_no")


def feature_quartiles(rows: DataFrame, n: int = N_FEATURES) -> DataFrame:
    """``pos, min, q1, median, q3, max``: exact values that occur, never an
    average of two; null without rows."""
    long = rows.select(F.posexplode("features").alias("pos", "value"))
    ranked = ranked_values(long, "pos", "value", {"n": F.lit(1)})
    places = {"min": "0L", "q1": "n_total div 4", "median": "n_total div 2", "q3": "3 * n_total div 4", "max": "n_total - 1"}
    found = ranked.groupBy("pos").agg(*[value_at("value", F.expr(e)).alias(name) for name, e in places.items()])
    return rows.sparkSession.range(n).select(F.col("id").cast("int").alias("pos")).join(found, "pos", "left")


def collision_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_quartiles(collision_rows(spark, data_dir))


def collision_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features repeat each other."""
    return correlations(collision_rows(spark, data_dir), "features", N_FEATURES)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_rate(rule_scored(collision_rows(spark, data_dir)))


def roc_auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_hard(rule_scored(collision_rows(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(rule_scored(collision_rows(spark, data_dir)))


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_report(rule_scored(collision_rows(spark, data_dir)))


# ------------------------------------------------------------------- models


def _train_test(spark: SparkSession, data_dir: str, out: JobOutput | None = None):
    """Train and test rows, written once so that fits and scoring read a
    fixed, column-pruned copy instead of re-parsing the raw lines."""
    out = out or JobOutput(spark, "collision_split")
    split = out.write("split_rows", split_rows(spark, data_dir), partition_by=["split"])
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def _fit_report(spark, model, train, test, extra: dict, extra_schema: list[StructField]) -> DataFrame:
    q = metrics.quality(models.predict(model, test)).collect()[0]
    n_train = train.count()
    schema = StructType(
        [StructField("n_train", LongType()), StructField("n_test", LongType())]
        + extra_schema
        + [StructField("test_error", DoubleType()), StructField("test_auc", DoubleType())]
    )
    return spark.createDataFrame([(n_train, q["n"], *extra.values(), q["error"], q["auc"])], schema)


def fit_decision_tree(spark: SparkSession, data_dir: str):
    train, test = _train_test(spark, data_dir)
    return models.fit(models.tree("gini", 5, 10, SEED), train), train, test


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model, train, test = fit_decision_tree(spark, data_dir)
    return _fit_report(
        spark,
        model,
        train,
        test,
        {"depth": model.depth, "n_nodes": model.numNodes},
        [StructField("depth", IntegerType()), StructField("n_nodes", IntegerType())],
    )


def decision_tree_description(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = fit_decision_tree(spark, data_dir)
    lines = models.describe_tree(model)
    return spark.createDataFrame(list(enumerate(lines)), "line_no int, text string")


def collision_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, test = fit_decision_tree(spark, data_dir)
    return models.predict(model, test).select(*KEY, "label", "prediction")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = models.fit(models.forest(10, "auto", "gini", 5, 10, SEED), train)
    return _fit_report(
        spark, model, train, test, {"n_trees": model.getNumTrees}, [StructField("n_trees", IntegerType())]
    )


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = models.fit(models.boosted(10, 0.1, 10, 32, SEED), train)
    return _fit_report(
        spark, model, train, test, {"n_rounds": model.getNumTrees}, [StructField("n_rounds", IntegerType())]
    )


FOREST_SCHEMA = StructType(
    [
        StructField("grid_idx", IntegerType()),
        StructField("num_trees", IntegerType()),
        StructField("impurity", StringType()),
        StructField("max_depth", IntegerType()),
        StructField("max_bins", IntegerType()),
        StructField("auc", DoubleType()),
        StructField("error", DoubleType()),
    ]
)
BOOSTED_SCHEMA = StructType(
    [
        StructField("grid_idx", IntegerType()),
        StructField("rounds", IntegerType()),
        StructField("max_depth", IntegerType()),
        StructField("learning_rate", DoubleType()),
        StructField("auc", DoubleType()),
        StructField("error", DoubleType()),
    ]
)


def forest_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    results = models.grid_search(
        lambda num_trees, impurity, max_depth, max_bins: models.forest(
            num_trees, "auto", impurity, max_depth, max_bins, SEED
        ),
        grid or FOREST_GRID,
        train,
        test,
    )
    return spark.createDataFrame([tuple(r[f.name] for f in FOREST_SCHEMA) for r in results], FOREST_SCHEMA)


def boosted_grid_search(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    results = models.grid_search(
        lambda rounds, max_depth, learning_rate: models.boosted(rounds, learning_rate, max_depth, 32, SEED),
        grid or BOOSTED_GRID,
        train,
        test,
    )
    return spark.createDataFrame([tuple(r[f.name] for f in BOOSTED_SCHEMA) for r in results], BOOSTED_SCHEMA)


def forest_grid_best(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    return top_rows(forest_grid_search(spark, data_dir, grid), 1, "auc", "grid_idx")


def boosted_grid_best(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    return top_rows(boosted_grid_search(spark, data_dir, grid), 1, "auc", "grid_idx")


def boosted_grid_top10(spark: SparkSession, data_dir: str, grid: dict | None = None) -> DataFrame:
    return top_rows(boosted_grid_search(spark, data_dir, grid), 10, "auc", "grid_idx")


def collision_tree_evaluation(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole tree job: parse with quarantine, seeded split, depth-5 gini
    tree, hold-out scoring; writes the tree text and the test error and
    AUC, returns the confusion report."""
    out = out or JobOutput(spark, "collision_tree_evaluation")
    ing = _ingest(out, read_table(spark, data_dir, "collision_lines", source))
    split = out.write("split_rows", models.seeded_split(ing.rows, KEY, SEED), partition_by=["split"])
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = models.fit(models.tree("gini", 5, 10, SEED), train)
    scored = out.write("scored_test_rows", models.predict(model, test).select(*KEY, "label", "prediction"))
    out.write(
        "tree_description",
        spark.createDataFrame(list(enumerate(models.describe_tree(model))), "line_no int, text string"),
    )
    out.write("test_quality", metrics.quality(scored))
    return metrics.confusion_report(scored)


# ------------------------------------------------------------------ network


def fit_network(spark: SparkSession, data_dir: str, out: JobOutput | None = None):
    train, test = _train_test(spark, data_dir, out)
    net = train_network(spark, train, KEY, seed=SEED)
    return net, train, test


def network_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    net, train, test = fit_network(spark, data_dir)
    q = metrics.quality(predict_network(spark, net, test)).collect()[0]
    return spark.createDataFrame(
        [(train.count(), q["n"], net.epochs, q["error"], q["auc"])],
        "n_train bigint, n_test bigint, epochs double, test_error double, test_auc double",
    )


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    net, _, _ = fit_network(spark, data_dir)
    return spark.createDataFrame(net.layer_rows(), "layer int, units int, kind string")


def collision_network_training(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole classification job: parse with quarantine, seeded 80/20
    split, one epoch of the three-layer rectifier network, and quality on
    both splits; writes the layer summary."""
    out = out or JobOutput(spark, "collision_network_training")
    ing = _ingest(out, read_table(spark, data_dir, "collision_lines", source))
    split = out.write("split_rows", models.seeded_split(ing.rows, KEY, SEED), partition_by=["split"])
    train = split.where(F.col("split") == "train").drop("split")
    net = train_network(spark, train, KEY, seed=SEED)
    out.write("network_layers", spark.createDataFrame(net.layer_rows(), "layer int, units int, kind string"))
    scored = predict_network(spark, net, split)
    q = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") != F.col("prediction")).alias("_wrong"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") != 0.0)).alias("_tp"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") == 0.0)).alias("_fn"),
        F.count_if((F.col("label") == 0.0) & (F.col("prediction") == 0.0)).alias("_tn"),
        F.count_if((F.col("label") == 0.0) & (F.col("prediction") != 0.0)).alias("_fp"),
    )
    both = ((F.col("_tp") + F.col("_fn")) > 0) & ((F.col("_tn") + F.col("_fp")) > 0)
    auc = F.when(both, (F.col("_tp") / (F.col("_tp") + F.col("_fn")) + F.col("_tn") / (F.col("_tn") + F.col("_fp"))) / 2)
    return q.select("split", "n_rows", (F.col("_wrong") / F.col("n_rows")).alias("error"), auc.alias("auc"))


def collision_network_early_stop(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    """The whole training job: train the network epoch by epoch on 60% of the
    rows, stop when its error on another 20% no longer falls, and test the best
    state on the rest.

    Returns one row per epoch: ``epoch, n_train, n_valid, n_test, valid_error,
    is_best, test_error`` (null but for the best). Writes the quarantine, the
    split rows and the error after each round of training.
    """
    out = out or JobOutput(spark, "collision_network_early_stop")
    rows = _ingest(out, read_table(spark, data_dir, "collision_lines", source)).rows
    unit = models.split_unit(KEY, SEED)
    part = F.when(unit < 0.6, "train").when(unit < 0.8, "valid").otherwise("test")
    split = out.write("split_rows", rows.withColumn("split", part), partition_by=["split"])
    parts = {name: split.where(F.col("split") == name).drop("split") for name in ("train", "valid", "test")}
    sizes = [parts[name].count() for name in parts]
    schema = "epoch int, n_train bigint, n_valid bigint, n_test bigint, valid_error double, is_best boolean, test_error double"
    if not sizes[0]:
        return spark.createDataFrame([], schema)
    net = train_network(spark, parts["train"], KEY, epochs=MAX_EPOCHS, seed=SEED, valid=parts["valid"])
    out.write("rounds", spark.createDataFrame([(h["epoch"], h["round"], h["valid_error"]) for h in net.history], "epoch int, round int, valid_error double"))
    errors = {h["epoch"]: h["valid_error"] for h in net.history}  # the last round of each
    best = min(errors, key=lambda e: (errors[e] is None, errors[e] or 0.0, e))
    test_error = metrics.quality(predict_network(spark, net, parts["test"])).first()["error"]
    return spark.createDataFrame([(e, *sizes, v, e == best, test_error if e == best else None) for e, v in errors.items()], schema)


def collision_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone separates the classes."""
    rows = collision_rows(spark, data_dir).select("label", F.posexplode("features").alias("pos", "score"))
    return metrics.roc_auc(rows, "pos")


def collision_feature_label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``label, pos, n_rows, mean`` of every feature per class."""
    rows = collision_rows(spark, data_dir).select("label", F.posexplode("features").alias("pos", "value"))
    return rows.groupBy("label", "pos").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean"))


def class_pairs(rows: DataFrame) -> DataFrame:
    """The k-th signal event beside the k-th background event."""
    signal, background = (rows.where(F.col("label") == label).select(*KEY, "features") for label in (1.0, 0.0))
    zipped = zip_rows(signal, background, ["file_name"], "line_no", name="pair_idx")
    sides = (("signal", "left"), ("background", "right"))
    return zipped.select("pair_idx", *[F.col(side)[c].alias(f"{name}_{c}") for name, side in sides for c in (*KEY, "features")])


def collision_class_pairs(spark: SparkSession, data_dir: str, out: JobOutput | None = None, source: DataFrame | None = None) -> DataFrame:
    out = out or JobOutput(spark, "collision_class_pairs")
    return class_pairs(_ingest(out, read_table(spark, data_dir, "collision_lines", source)).rows)
