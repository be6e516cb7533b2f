"""Ingest audit over the line-based inputs: rows delivered, distinct lines,
blank lines and repeated deliveries per source file.

Two aggregates: the first counts copies per (source, file, line) with
map-side combining, so even a file holding a third of all rows spreads over
all tasks by line; the second rolls those up per file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.columns import is_blank
from rowsmith.sources.tables import read_table

LINE_TABLES = ["sensor_lines", "collision_lines", "click_lines", "linkage_lines"]


def line_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """``source, file_name, n_rows, n_lines, n_blank, n_repeated``."""
    lines = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("source"), "file_name", "line_no", "value") for name, df in tables.items()],
    )
    per_line = lines.groupBy("source", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(is_blank("value").cast("int")).alias("_blank")
    )
    return per_line.groupBy("source", "file_name").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_blank").cast("bigint").alias("n_blank"),
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_lines"))


def file_line_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_inventory({t: read_table(spark, data_dir, t) for t in LINE_TABLES})


# Per source file: delivered rows, distinct lines, blank lines, repeats.
FILE_LINE_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, file_name, count(*)::BIGINT AS n_rows, count(DISTINCT line_no)::BIGINT AS n_lines,
       count(DISTINCT line_no) FILTER (WHERE regexp_replace(value, '^\\s+|\\s+$', '', 'g') = '')::BIGINT AS n_blank,
       (count(*) - count(DISTINCT line_no))::BIGINT AS n_repeated
FROM {t} GROUP BY file_name"""
    for t in LINE_TABLES
)
