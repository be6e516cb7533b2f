"""Page-category visit sequences: one visit per line, category ids separated
by spaces. Lines starting with ``#`` are comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.columns import positive_int_tokens, strip_ws

KEY = ["file_name", "line_no"]
COMMENT, BLANK, VALID, INVALID = "comment", "blank", "valid", "invalid"


def line_kind(value: Column, items: Column) -> Column:
    trimmed = strip_ws(value)
    return (
        F.when(trimmed.startswith("#"), COMMENT)
        .when(trimmed == "", BLANK)
        .when(items.isNotNull(), VALID)
        .otherwise(INVALID)
    )


def tag_click_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` (comment, blank, valid, invalid) and
    ``items`` (the visit, null unless valid).

    A visit is valid when its trimmed text, split on runs of spaces, gives
    decimal integers from 1 to 2147483647. Repeats and order are kept.
    """
    withitems = lines.select(*KEY, "value", positive_int_tokens(F.col("value")).alias("items"))
    return withitems.select(*KEY, "value", line_kind(F.col("value"), F.col("items")).alias("kind"), "items")


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, items`` for every valid visit line. Identical
    visits on different lines are separate rows."""
    items = positive_int_tokens(F.col("value"))
    return lines.select(*KEY, items.alias("items")).where(F.col("items").isNotNull())
