"""Ordering operators: row numbers, ranks within a group, first rows and top-k.

A total order over a large table is made in ranges: Spark samples the keys,
cuts them into ranges of about equal size, and sorts each in a task of its own.
The ranges are stored, since another run of the same plan may cut elsewhere.
What came before a range is then a sum over one small row for each range. How
keys are spread or skewed makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import stored

#: Distinct values that one task ranks.
RANGE_ROWS = 1 << 21


def stored_in_order(df: DataFrame, order_by: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` cut into ranges of its order, with ``_range`` (ascending numbers)
    and ``_pos`` (0-based position in the range). Without a number of
    ``ranges``, their size follows the session's partition settings."""
    cut = df.repartitionByRange(ranges, *order_by) if ranges else df.repartitionByRange(*order_by)
    # The low 33 bits of the generated id count the rows of a partition.
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = cut.sortWithinPartitions(*order_by).select("*", F.spark_partition_id().alias("_range"), position.alias("_pos"))
    return stored(placed, "in_order")


def with_row_index(df: DataFrame, group_cols: list[str], seq_col: str, name: str = "row_idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row ordered by
    ``group_cols`` then ``seq_col``. Together they must be unique."""
    placed = stored_in_order(df, [*group_cols, seq_col])
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One small row for each shuffle partition, so it can always be broadcast.
    return placed.join(F.broadcast(offsets), "_range").select(*df.columns, (F.col("_before") + F.col("_pos")).alias(name))


def carried_forward(df: DataFrame, group: str, seq_col: str, col: str, name: str) -> DataFrame:
    """Add ``name``: the row's own ``col`` or, where that is null, the last one
    before it in its group, however far back."""
    placed = stored_in_order(df, [group, seq_col])
    value = F.col(col)
    inside = Window.partitionBy("_range", group).orderBy("_pos")
    filled = placed.withColumn("_last", F.last(value, ignorenulls=True).over(inside))
    ends = placed.groupBy("_range", group).agg(F.max_by(value, F.when(value.isNotNull(), F.col("_pos"))).alias("_end"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    brought = ends.select("_range", group, F.last("_end", ignorenulls=True).over(earlier).alias("_brought"))
    return filled.join(brought, ["_range", group]).select(*df.columns, F.coalesce("_last", "_brought").alias(name))


def ranked_values(df: DataFrame, group: str, value: str, amounts: dict[str, Column], range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row for each value of a group, with sums over its rows and over all
    smaller values.

    For each of ``amounts`` (name and what a row adds): ``name``, the sum at this
    value, ``name_before``, the sum at smaller ones, and ``name_total``, the
    group's. Rows with equal values are added up before anything is sorted, so a
    hot value is one row, and no task gets many more than ``range_rows``.
    Groups and values must not be null; -0.0 equals 0.0.
    """
    sums = stored(df.groupBy(group, value).agg(*[F.sum(a).alias(n) for n, a in amounts.items()]), "ranked_values")
    ranges = 1 + sums.count() // range_rows
    placed = stored_in_order(sums, [group, value], ranges) if ranges > 1 else sums.withColumn("_range", F.lit(0))
    inside = Window.partitionBy("_range", group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    totals = placed.groupBy(group, "_range").agg(*[F.sum(n).alias(f"_{n}") for n in amounts]).select(
        group,
        "_range",
        *[F.coalesce(F.sum(f"_{n}").over(earlier), none).alias(f"_{n}_earlier") for n in amounts],
        *[F.sum(f"_{n}").over(whole).alias(f"{n}_total") for n in amounts],
    )
    running = placed.select("*", *[F.coalesce(F.sum(n).over(inside), none).alias(f"_{n}_inside") for n in amounts])
    return running.join(totals, [group, "_range"]).select(
        group,
        value,
        *amounts,
        *[(F.col(f"_{n}_earlier") + F.col(f"_{n}_inside")).alias(f"{n}_before") for n in amounts],
        *[f"{n}_total" for n in amounts],
    )


def value_at(value: str, position: Column, count: str = "n") -> Column:
    """Aggregate over ``ranked_values``: the value at a 0-based ``position`` of
    all rows in ascending order. ``count`` names the amount that counts rows."""
    before = F.col(f"{count}_before")
    return F.max(F.when((before <= position) & (position < before + F.col(count)), F.col(value)))


def first_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def top_rows(df: DataFrame, k: int, by: str, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties go to the smaller
    ``tie_break``."""
    return df.orderBy(F.desc(by), F.asc(tie_break)).limit(k)
