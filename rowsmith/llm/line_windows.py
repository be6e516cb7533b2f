"""Remove repeated passages by line: every three consecutive lines form a
window, windows overlap, and a window seen before goes.

A copied passage of three or more lines is caught wherever it starts, while a
single common line (a heading, a separator) stays. Fewer lines are a window too
if they have more than 50 words or are the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.documents import SPACES, row_key, stored, table

WINDOW_LINES = 3
#: Fewer lines with more words than this are a window. As some languages write
#: no spaces, a line has at least a word for every eight characters.
PASSAGE_WORDS, WORD_CHARS = 50, 8


def remove_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_LINES, carry: str | None = None
) -> DataFrame:
    """Cut every line that a later occurrence of a window covers.

    The first occurrence, by id and then line number, stays. Lines compare
    without white space at their ends. Each cut line also stands earlier, so
    one copy of everything is left, within a document too. A text of fewer
    lines than a window is one window, unless it is blank; a null text counts
    as empty.

    Returns one row per document: ``doc``, ``n_lines``, ``removed`` (sorted
    numbers of the cut lines, from 0) and the remaining ``text``. The column
    named by ``carry`` is passed on as ``carried``.
    """
    rows = docs.select(
        F.col(id_col).alias("doc"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        (F.col(carry) if carry else F.lit(None).cast("int")).alias("carried"),
    ).withColumn("key", row_key())
    lines = F.split("text", "\n")
    parts = rows.select("key", F.transform(lines, lambda x: F.trim(x, F.lit(SPACES))).alias("lines"))
    words = F.transform("lines", lambda x: F.greatest(F.size(F.split(x, f"[{SPACES}]+")), F.ceil(F.length(x) / WORD_CHARS)).cast("int"))
    parts = parts.withColumn("words", words)

    def starts(size: int) -> Column:
        """Windows of ``size`` lines: first line, size and hash."""
        found = F.slice(F.sequence(F.lit(1), F.size("lines")), F.lit(1), F.greatest(F.size("lines") - size + 1, F.lit(0)))
        if size < window:
            whole = (F.size("lines") == size) & F.exists("lines", lambda x: x != "")
            found = F.filter(found, lambda i: whole | (sum(F.get("words", i + k - 1) for k in range(size)) > PASSAGE_WORDS))
        digest = lambda i: F.unhex(F.md5(F.array_join(F.slice("lines", i, size), "\n")))
        return F.transform(found, lambda i: F.struct((i - 1).alias("line"), F.lit(size).alias("size"), digest(i).alias("hash")))

    windows = parts.select("key", F.inline(F.concat(*map(starts, range(1, window + 1)))))
    # One row per repeated window; copies are combined before the shuffle. It is
    # stored, so that Spark can split the join at a very common window.
    first = (
        windows.groupBy("hash")
        .agg(F.count("*").alias("n"), F.min(F.struct("key", "line")).alias("first"))
        .where("n > 1")
        .select("hash", "first")
    )
    later = windows.join(stored(first), "hash").where(F.struct("key", "line") != F.col("first"))
    covered = later.groupBy("key").agg(F.collect_set(F.struct("line", "size")).alias("starts"))
    rows = rows.dropDuplicates(["key"]).join(covered, "key", "left")
    spread = F.transform("starts", lambda s: F.sequence(s["line"], s["line"] + s["size"] - 1))
    removed = F.coalesce(F.array_sort(F.array_distinct(F.flatten(spread))), F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    return (
        rows.select(F.col("key.doc").alias("doc"), "carried", "text", lines.alias("lines"), removed.alias("removed"))
        .select(
            "doc",
            F.size("lines").cast("long").alias("n_lines"),
            "removed",
            F.when(F.size("removed") == 0, F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            *(["carried"] if carry else []),
        )
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    cut = remove_repeated_windows(table(spark, data_dir, "documents"))
    return cut.select(
        F.col("doc").alias("doc_id"), "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed", "text"
    )
