"""Column expressions shared by the readers and operators."""

from rowsmith.functions.columns import (
    DECIMAL_RE,
    INTEGER_RE,
    half_up_2,
    is_blank,
    is_missing,
    missing_to_null,
    nested_text,
    one_item_sets,
    positive_int_tokens,
    strip_ws,
)

__all__ = [
    "DECIMAL_RE",
    "INTEGER_RE",
    "half_up_2",
    "is_blank",
    "is_missing",
    "missing_to_null",
    "nested_text",
    "one_item_sets",
    "positive_int_tokens",
    "strip_ws",
]
