"""Column expressions: white space, number grammar, missing values and the
text renderings of patterns and rules.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Plain or scientific decimal number, optionally signed.
DECIMAL_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Optionally signed run of digits.
INTEGER_RE = r"[+-]?[0-9]+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or white space only."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def is_missing(col: Column | str, dtype=None) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_to_null(col: Column | str, dtype=None) -> Column:
    """The value, with NaN turned into null for floating-point columns."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def half_up_2(col: Column | str) -> Column:
    """Round to two decimals, halves upward: floor(100 * x + 0.5) / 100."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * 100 + F.lit(0.5)).cast("double") / 100


def nested_text(col: Column | str) -> Column:
    """Render ``array<array<int>>`` as ``[[1], [2, 3]]``."""
    c = F.col(col) if isinstance(col, str) else col
    inner = F.transform(c, lambda s: F.concat(F.lit("["), F.array_join(s, ", "), F.lit("]")))
    return F.concat(F.lit("["), F.array_join(inner, ", "), F.lit("]"))


def one_item_sets(col: Column | str) -> Column:
    """Wrap every item of a sequence in its own one-item list."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: F.array(x))


def positive_int_tokens(text: Column) -> Column:
    """Split trimmed text on runs of spaces and read every token as an int.

    Returns ``array<int>`` when every token is a run of decimal digits whose
    value lies in 1..2147483647, and null otherwise (including empty text).
    Tokens are checked one at a time: a single pattern over the whole line
    would recurse once per token in the JVM's regex engine, which overflows
    the stack on visits thousands of pages long.
    """
    trimmed = strip_ws(text)
    tokens = F.split(trimmed, " +")
    ints = F.transform(tokens, lambda t: F.when(t.rlike("^[0-9]+$"), t.try_cast("int")))
    ok = (trimmed != F.lit("")) & F.forall(ints, lambda x: x.isNotNull() & (x >= 1))
    return F.when(ok, ints)
