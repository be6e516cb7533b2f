"""Table profiling: missing values, summaries, constant and empty columns,
string levels.

Every per-column statistic is computed in one aggregate over the table (one
scan, partial aggregation on the map side), whatever the column count, and
only then reshaped into one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from rowsmith.functions.columns import is_missing, missing_to_null
from rowsmith.operators.reshape import rows_of

SUMMARY_STATS = ["count", "mean", "stddev", "min", "max"]


def _pct(n: Column, d: Column) -> Column:
    return F.when(d > 0, n * F.lit(100.0) / d)


def missing_per_column(df: DataFrame, cols: list[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """``column_name, n_missing, pct``: missing cells per column as a count
    and a percentage of rows, worst first (ties by name)."""
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(F.col(c), types[c] if nan_is_missing else None)).alias(f"_m{i}")
        for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    rows = [
        [
            ("column_name", F.lit(c)),
            ("n_missing", F.col(f"_m{i}")),
            ("pct", _pct(F.col(f"_m{i}"), F.col("_rows"))),
        ]
        for i, c in enumerate(cols)
    ]
    return rows_of(wide, rows).orderBy(F.desc("n_missing"), "column_name")


def describe_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column as
    doubles: one row per statistic (``summary``), one column per input column.
    """
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"_c{i}"),
            F.avg(x).alias(f"_a{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    prefixes = {"count": "_c", "mean": "_a", "stddev": "_s", "min": "_lo", "max": "_hi"}
    rows = [
        [("summary", F.lit(stat))] + [(c, F.col(f"{prefixes[stat]}{i}")) for i, c in enumerate(cols)]
        for stat in SUMMARY_STATS
    ]
    return rows_of(wide, rows)


def summary_long(summary: DataFrame) -> DataFrame:
    """``metric, field, value``: the wide summary as one numeric row per
    statistic and column."""
    fields = [c for c in summary.columns if c != "summary"]
    return summary.select(
        F.col("summary").alias("metric"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).try_cast("double").alias("value")) for c in fields])
        ),
    )


def column_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column_name, data_type, n_values, min_value, max_value``: non-missing
    count and extremes of every column (NaN counts as missing), in one scan.
    Extremes are rendered as text so that all columns share one schema."""
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        v = missing_to_null(F.col(c), types[c])
        aggs += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = [
        [
            ("column_name", F.lit(c)),
            ("data_type", F.lit(types[c].simpleString())),
            ("n_values", F.col(f"_n{i}")),
            ("is_constant", F.col(f"_lo{i}") == F.col(f"_hi{i}")),
        ]
        for i, c in enumerate(cols)
    ]
    return rows_of(wide, rows)


def constant_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column_name, reason``: columns with no non-missing value ('empty')
    or a single distinct non-missing value ('constant')."""
    prof = column_profile(df, cols)
    reason = F.when(F.col("n_values") == 0, "empty").when(F.col("is_constant"), "constant")
    return prof.select("column_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _cells(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, value``: one row per non-null cell of ``cols``."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_cell")
    ).select("_cell.column_name", "_cell.value").where(F.col("value").isNotNull())


def string_levels(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column_name, n_levels, n_values``: exact distinct and non-null value
    counts of string columns, compared exactly.

    Cells are first counted per (column, value) with map-side combining, so
    a hot value costs one partial row per task; the second aggregate then
    sees one row per distinct value.
    """
    cols = cols if cols is not None else string_columns(df)
    per_value = _cells(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_levels"), F.sum("_n").cast("bigint").alias("n_values")
    )


def string_kinds(levels: DataFrame, max_levels: int = 10_000, max_ratio: float = 0.95) -> DataFrame:
    """Adds ``kind``: 'categorical' when a column has at most ``max_levels``
    levels and at most ``max_ratio`` levels per value, else 'text'."""
    cat = (F.col("n_levels") <= max_levels) & (F.col("n_levels") <= F.lit(max_ratio) * F.col("n_values"))
    return levels.withColumn("kind", F.when(cat, "categorical").otherwise("text"))


def approx_levels(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column_name, n_levels_approx``: distinct counts of string columns
    from theta sketches, in one scan. Counts that fit in a sketch of 2^14
    entries are exact; larger ones have a standard error below 1%. Sketches
    skip empty strings, so each value gets a character in front."""
    cols = cols if cols is not None else string_columns(df)
    counts = [F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), c), 14)).alias(f"_d{i}") for i, c in enumerate(cols)]
    return rows_of(
        df.agg(*counts), [[("column_name", F.lit(c)), ("n_levels_approx", F.col(f"_d{i}"))] for i, c in enumerate(cols)]
    ).where(F.col("n_levels_approx") > 0)


def schema_table(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(position, column_name, data_type, nullable) for every column."""
    return [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]


def correlations(df: DataFrame, array_col: str, width: int) -> DataFrame:
    """``pos_a, pos_b, correlation``: Pearson's coefficient of every pair of
    positions of an array column; null where a position has one value only.

    The first scan finds means and extremes. The second sums products of the
    deviations, a batch of rows as one matrix product.
    """
    value = [F.col(array_col)[i] for i in range(width)]
    wide = df.agg(F.array(*map(F.avg, value)), F.array(*[F.min(v) == F.max(v) for v in value])).first()
    means, constant = np.array(wide[0], float), wide[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, width) - means
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "product": total.ravel()})

    sums = df.select(array_col).mapInArrow(products, "cell long, product double").groupBy("cell").agg(F.sum("product")).collect()
    total = dict(map(tuple, sums))  # width * width numbers
    rows = []
    for a in range(width):
        for b in range(a + 1, width):
            known = constant[a] is False and constant[b] is False
            size = math.sqrt(total[a * width + a]) * math.sqrt(total[b * width + b]) if known else 0
            rows.append((a, b, total[a * width + b] / size if size else None))
    return df.sparkSession.createDataFrame(rows, "pos_a int, pos_b int, correlation double")
