"""Body-worn sensor logs: one line of 54 space-separated numbers per reading.

Position 0 is the timestamp, 1 the activity code, 2 the heart rate, then 17
fields for each of the hand, chest and ankle sensors. The timestamp and the
four orientation fields of each sensor carry no information and are dropped,
leaving 41 value columns. ``NaN`` in any letter case is a missing value.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.columns import DECIMAL_RE, strip_ws

# Per-sensor field names, in file order (17 per sensor).
SENSOR_FIELDS = [
    "temp",
    "accel1X", "accel1Y", "accel1Z",
    "accel2X", "accel2Y", "accel2Z",
    "gyroX", "gyroY", "gyroZ",
    "magnetX", "magnetY", "magnetZ",
    "orient", "orientX", "orientY", "orientZ",
]
# Sensor placements, in file order.
SENSORS = ["hand", "chest", "ankle"]

ALL_COLUMNS = ["timestamp", "activityId", "hr"] + [
    f"{s}_{f}" for s in SENSORS for f in SENSOR_FIELDS
]
N_FIELDS = len(ALL_COLUMNS)  # 54

# Kept value columns with their 0-based positions in a line.
KEPT = [(i, name) for i, name in enumerate(ALL_COLUMNS) if name != "timestamp" and "orient" not in name]
VALUE_COLUMNS = [name for _, name in KEPT]  # 41: activityId, hr and 39 channels
CHANNEL_COLUMNS = VALUE_COLUMNS[2:]
NON_LABEL_COLUMNS = VALUE_COLUMNS[1:]  # hr and the 39 channels

TIME = "timestamp"

KEY = ["file_name", "line_no"]

_TOKEN = rf"(?:{DECIMAL_RE}|[nN][aA][nN])"
# Activity code: a whole number, written as digits with an optional zero fraction.
_WHOLE = r"[+-]?[0-9]+(?:\.0*)?"
LINE_RE = rf"^{_TOKEN} {_WHOLE}(?: {_TOKEN}){{{N_FIELDS - 2}}}$"
_ACTIVITY_RE = r"^\S+ ([+-]?[0-9]+)"


def _reading(tok: Column) -> Column:
    # A validated token casts to a double, NaN in any letter case included;
    # NaN then becomes null.
    return F.nanvl(tok.cast("double"), F.lit(None).cast("double"))


def _shaped(lines: DataFrame) -> DataFrame:
    """Key, raw value, trimmed text and ``is_valid``.

    Valid: trimmed of white space, the line splits on single spaces into
    exactly 54 tokens, each a decimal number or NaN, and token 1 (the
    activity code) is a whole number that fits an int. The verdict is one
    regular-expression match plus one cast, so it stays cheap when the
    optimizer copies it into a pushed-down filter.
    """
    text = lines.select("file_name", "line_no", "value", strip_ws(F.col("value")).alias("_t"))
    t = F.col("_t")
    ok = F.coalesce(
        t.rlike(LINE_RE) & F.regexp_extract(t, _ACTIVITY_RE, 1).try_cast("int").isNotNull(), F.lit(False)
    )
    return text.select("*", ok.alias("is_valid"))


def _typed(shaped: DataFrame, keep: list[str]) -> DataFrame:
    """The 41 typed columns and the time, read from the token array. The array is null
    on invalid lines, so every column is null there without a per-column
    guard, and each column stays a small expression."""
    toks = shaped.select(*keep, F.when(F.col("is_valid"), F.split(F.col("_t"), " ")).alias("_tk"))
    tk = F.col("_tk")
    cols = [tk.getItem(1).cast("double").cast("int").alias("activityId")]
    for pos, name in [*KEPT[1:], (0, TIME)]:
        cols.append(_reading(tk.getItem(pos)).alias(name))
    return toks.select(*keep, *cols)


def tag_sensor_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``is_valid``, the 41 typed columns and the ``timestamp``
    (null when the line is invalid)."""
    return _typed(_shaped(lines), ["file_name", "line_no", "value", "is_valid"])


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Valid readings, one row per (file_name, line_no), 41 typed columns.

    Invalid lines are filtered before the de-duplication shuffle, and a line
    delivered twice counts once. Downstream column pruning reaches through
    the de-duplication, so a query that needs three columns shuffles three.
    """
    return _typed(_shaped(lines).where("is_valid"), KEY).drop(TIME).dropDuplicates(KEY)


def sensor_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number and raw text, once each."""
    return _shaped(lines).where(~F.col("is_valid")).select(*KEY, "value").dropDuplicates(KEY)


def missing_count(cols: list[str] = VALUE_COLUMNS) -> Column:
    """Number of null cells among ``cols`` in a row."""
    return reduce(add, [F.col(c).isNull().cast("int") for c in cols])
