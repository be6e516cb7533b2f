"""Record-pair comparison CSV files: line 1 of each file is a header naming
the fields; ``?`` marks a missing value.

Fields are bound to the record type by header name, so a file whose columns
come in another order loads the same. Each file's header is one row, joined
to its data lines on ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.columns import DECIMAL_RE, INTEGER_RE, is_blank, strip_ws
from rowsmith.session import stored

KEY = ["file_name", "line_no"]

# The record type: field name and type, in the files' usual order.
FIELDS = [
    ("id_1", "bigint"),
    ("id_2", "bigint"),
    ("cmp_fname_c1", "double"),
    ("cmp_fname_c2", "double"),
    ("cmp_lname_c1", "double"),
    ("cmp_lname_c2", "double"),
    ("cmp_sex", "int"),
    ("cmp_bd", "int"),
    ("cmp_bm", "int"),
    ("cmp_by", "int"),
    ("cmp_plz", "int"),
    ("is_match", "boolean"),
]
COLUMNS = [name for name, _ in FIELDS]
NUMERIC_COLUMNS = [name for name, t in FIELDS if t != "boolean"]
N_FIELDS = len(FIELDS)


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(ok, value) for one field: '?' is null, otherwise it must parse."""
    t = strip_ws(text)
    missing = t == "?"
    if kind == "double":
        ok = missing | t.rlike(f"^{DECIMAL_RE}$")
        val = F.when(~missing & ok, t.cast("double"))
    elif kind in ("bigint", "int"):
        parsed = F.when(t.rlike(f"^{INTEGER_RE}$"), t.try_cast(kind))
        ok = missing | parsed.isNotNull()
        val = F.when(~missing, parsed)
    else:
        low = F.lower(t)
        ok = missing | low.isin("true", "false")
        val = F.when(~missing & ok, low == "true")
    return F.coalesce(ok, F.lit(False)), val


def headers(lines: DataFrame) -> DataFrame:
    """``file_name, _names``: each file's header fields, unquoted."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split(strip_ws(F.col("value")), ","), lambda x: _unquote(strip_ws(x))).alias("_names")
    )


def tag_linkage_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` ('header', 'blank', 'valid', 'invalid') and
    the twelve typed fields (null unless valid)."""
    # Stored first, so that Spark knows how small the headers are and sends them
    # to the lines instead of shuffling all lines by file.
    names = stored(headers(lines), "linkage_headers")
    data = lines.join(names, "file_name", "left").select(
        *KEY,
        "value",
        "_names",
        F.split(F.col("value"), ",", -1).alias("_f"),
    )
    checks, values = [], []
    for name, kind in FIELDS:
        pos = F.array_position(F.col("_names"), name)
        text = F.when(pos > 0, F.try_element_at("_f", pos.cast("int")))
        ok, val = _typed(text, kind)
        checks.append(ok & (pos > 0))
        values.append((name, val))
    shape = (F.size("_f") == N_FIELDS) & (F.size("_names") == N_FIELDS)
    valid = F.coalesce(shape, F.lit(False))
    for ok in checks:
        valid = valid & ok
    staged = data.select(*KEY, "value", "_names", "_f", valid.alias("_ok"))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(is_blank("value"), "blank")
        .when(F.col("_ok"), "valid")
        .otherwise("invalid")
    )
    return staged.select(
        *KEY,
        "value",
        kind.alias("kind"),
        *[F.when(F.col("_ok"), val).cast(t).alias(name) for (name, val), (_, t) in zip(values, FIELDS)],
    )


def parse_linkage_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the twelve typed fields of every valid
    data line. A data line repeated on the next line is its own row."""
    return tag_linkage_lines(lines).where(F.col("kind") == "valid").select(*KEY, *COLUMNS)


def raw_fields(lines: DataFrame, n: int = N_FIELDS) -> DataFrame:
    """Headerless reading with every field as text: ``_c0`` .. ``_c{n-1}``
    for every non-blank line, header included. Quotes around a whole field
    are removed, an empty field is null, missing trailing fields are null
    and extra fields are dropped."""
    split = lines.where(~is_blank("value")).select(*KEY, F.split(F.col("value"), ",", -1).alias("_f"))
    cols = []
    for i in range(n):
        v = _unquote(F.get(F.col("_f"), i))
        cols.append(F.when(v != "", v).alias(f"_c{i}"))
    return split.select(*KEY, *cols)
