"""Labelled particle-collision events: headerless CSV, 29 numbers per line.

Field 0 is the class (0 or 1 after truncation toward zero), fields 1-28 are
the features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.columns import DECIMAL_RE

N_FEATURES = 28
KEY = ["file_name", "line_no"]

_FIELD = rf"\s*{DECIMAL_RE}\s*"
LINE_RE = rf"^{_FIELD}(?:,{_FIELD}){{{N_FEATURES}}}$"


def _shaped() -> Column:
    return F.coalesce(F.col("value").rlike(LINE_RE), F.lit(False))


def _numbers() -> Column:
    return F.transform(F.split("value", ","), lambda x: x.try_cast("double"))


def _verdict() -> Column:
    nums = F.col("_nums")
    finite = F.forall(nums, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((nums.getItem(0) > -1.0) & (nums.getItem(0) < 2.0) & finite, F.lit(False))


def tag_collision_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``is_valid``, ``label`` and ``features`` (null when
    invalid).

    Valid: split on commas into exactly 29 finite decimal numbers (plain or
    scientific, white space around each allowed) whose first, truncated
    toward zero, is 0 or 1.
    """
    nums = lines.select(*KEY, "value", F.when(_shaped(), _numbers()).alias("_nums")).withColumn("is_valid", _verdict())
    lab = F.col("_nums").getItem(0).cast("long").cast("double")
    return nums.select(
        *KEY,
        "value",
        "is_valid",
        F.when(F.col("is_valid"), lab).alias("label"),
        F.when(F.col("is_valid"), F.slice("_nums", 2, N_FEATURES)).alias("features"),
    )


def parse_collision_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, label, features`` for valid lines; a line
    delivered twice counts once."""
    nums = lines.where(_shaped()).select(*KEY, _numbers().alias("_nums")).where(_verdict())
    return nums.select(
        *KEY,
        F.col("_nums").getItem(0).cast("long").cast("double").alias("label"),
        F.slice("_nums", 2, N_FEATURES).alias("features"),
    ).dropDuplicates(KEY)
