"""Reshaping: wide one-row results into long rows, and matrix transposes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ordering import with_row_index


def rows_of(df: DataFrame, rows: list[list[tuple[str, Column]]]) -> DataFrame:
    """Turn each row of ``df`` into several rows.

    ``rows`` lists the output rows; each is a list of (name, expression)
    pairs evaluated against the input row. Implemented as ``inline`` over an
    array of structs, a narrow (shuffle-free) generator.
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in row]) for row in rows]
    return df.select(F.inline(F.array(*structs)))


def transpose_long(df: DataFrame, array_col: str, order_cols: list[str], seq_col: str) -> DataFrame:
    """Long form of a matrix held as one array per row: ``(pos, row_idx,
    value)``, row order given by ``order_cols`` then ``seq_col``."""
    indexed = with_row_index(df.select(*order_cols, seq_col, array_col), order_cols, seq_col)
    return indexed.select("row_idx", F.posexplode(array_col).alias("pos", "value")).select(
        F.col("pos").cast("int").alias("pos"), "row_idx", "value"
    )


def transpose_arrays(
    df: DataFrame,
    array_col: str,
    order_cols: list[str],
    seq_col: str,
    chunk_rows: int = 1 << 16,
) -> DataFrame:
    """Transpose: one row per array position holding that position's values
    across all rows, in row order.

    The values are gathered in row chunks first (many small groups built in
    parallel), then the chunks of each position are concatenated in order.
    Each output row still holds one value per input row, so this suits
    matrices whose row count fits in one row; ``transpose_long`` is the form
    for tall matrices.
    """
    long = transpose_long(df, array_col, order_cols, seq_col)
    chunks = (
        long.withColumn("_chunk", F.floor(F.col("row_idx") / F.lit(chunk_rows)))
        .groupBy("pos", "_chunk")
        .agg(F.array_sort(F.collect_list(F.struct("row_idx", "value"))).alias("_cells"))
    )
    return (
        chunks.groupBy("pos")
        .agg(F.array_sort(F.collect_list(F.struct("_chunk", "_cells"))).alias("_parts"))
        .select(
            "pos",
            F.flatten(
                F.transform("_parts", lambda p: F.transform(p["_cells"], lambda c: c["value"]))
            ).alias("values"),
        )
    )


def _turned(arrays: Column) -> Column:
    """An array of equally long arrays with rows and columns exchanged."""
    places = F.sequence(F.lit(0), F.size(arrays[0]) - 1)
    return F.transform(places, lambda i: F.transform(arrays, lambda a: F.get(a, i)))


def transpose_blocks(df: DataFrame, array_col: str, order_cols: list[str], seq_col: str, block_rows: int = 4096) -> DataFrame:
    """Transpose a matrix of any height in blocks: ``pos, block, values``, the
    values at one array position of ``block_rows`` consecutive rows.

    Row order is given by ``order_cols`` then ``seq_col``; all arrays have one
    length. No row grows with the table.
    """
    indexed = with_row_index(df.select(*order_cols, seq_col, array_col), order_cols, seq_col, "_idx")
    row = F.struct("_idx", F.col(array_col).alias("values"))
    blocks = indexed.groupBy(F.expr(f"_idx div {block_rows}").alias("block")).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    turned = blocks.select("block", F.posexplode(_turned(F.col("_rows.values"))).alias("pos", "values"))
    return turned.select("pos", "block", "values")


def transpose_back(blocks: DataFrame, block_rows: int = 4096) -> DataFrame:
    """The matrix behind ``transpose_blocks``: ``row_idx, values``."""
    column = F.struct("pos", "values")
    whole = blocks.groupBy("block").agg(F.array_sort(F.collect_list(column)).alias("_columns"))
    rows = whole.select("block", F.posexplode(_turned(F.col("_columns.values"))).alias("_place", "values"))
    return rows.select((F.col("block") * block_rows + F.col("_place")).alias("row_idx"), "values")
