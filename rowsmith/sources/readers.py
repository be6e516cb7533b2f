"""General readers for text and CSV inputs, for data that arrives as files
rather than as the line tables the named queries read.

All are thin, declarative ``spark.read`` calls, so Spark splits the files
into tasks and prunes columns; none reads a file on the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowsmith.functions.columns import DECIMAL_RE, strip_ws
from rowsmith.operators.ordering import with_row_index
from rowsmith.session import job_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: one row per text line."""
    return spark.read.text(path)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, value``: every line of every file under ``path`` with the
    file it came from (from the scan's file metadata, so files are split
    across tasks as usual)."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def count_files(df: DataFrame) -> int:
    """Number of input files behind ``df`` (empty files included)."""
    return len(df.inputFiles())


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with every column as text (``_c0``, ``_c1``, ...)."""
    return spark.read.csv(path, header=False)


def read_csv_files(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Many CSV files as one table with the columns of ``schema``.

    ``paths`` are files, folders or patterns. Each file's first line names its
    fields, so columns may come in any order; one that a file lacks is null, and
    others are left out. Texts come back exactly, line breaks in quotes included;
    an empty field is null, and a quoted empty one is empty text.

    Two columns are added: ``file_name``, and ``malformed``, the text of a line
    that has another number of fields than its header, or a value that isn't of
    its column's type. Such a line has no values.

    As texts may hold line breaks, one task reads a file from start to end:
    deliver large tables as many files.
    """
    # What the parser gives for an empty field must differ from empty text.
    options = {"header": True, "multiLine": True, "escape": '"', "columnPruning": False, "nullValue": "\0null\0"}
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path")
    same: dict[tuple[str, ...], list[str]] = {}
    for r in found.orderBy("path").collect():
        same.setdefault(tuple(spark.read.options(**options).csv(r.path).columns), []).append(r.path)
    tables = []
    for names, files in same.items():
        # Fields are read by position under names that can't clash.
        fields = StructType([StructField(f"_f{i}", StringType()) for i in range(len(names))] + [StructField("_bad", StringType())])
        raw = spark.read.options(columnNameOfCorruptRecord="_bad", **options).schema(fields).csv(files)
        text = {n: F.col(f"_f{i}") for i, n in enumerate(names)}
        values = {f.name: text[f.name].try_cast(f.dataType) if f.name in text else F.lit(None).cast(f.dataType) for f in schema}
        wrong = [text[n].isNotNull() & v.isNull() for n, v in values.items() if n in text]
        line = F.when(reduce(or_, wrong, F.lit(False)), F.to_csv(F.struct(*text.values())))
        tables.append(
            raw.select(F.col("_metadata.file_name").alias("file_name"), F.coalesce("_bad", line).alias("malformed"), "*").select(
                *[F.when(F.col("malformed").isNull(), v).alias(n) for n, v in values.items()], "file_name", "malformed"
            )
        )
    return reduce(DataFrame.unionByName, tables)


def read_labeled_csv(lines: DataFrame) -> DataFrame:
    """``label, features, bad_line`` from headerless comma-separated numbers
    in a ``value`` column: field 0 truncated to an integer is the label. A line
    that isn't such a row has null values and its text as ``bad_line``."""
    fields = F.split(strip_ws(F.col("value")), ",", -1)
    number = rf"^{DECIMAL_RE}$"
    ok = (F.size(fields) > 1) & F.forall(fields, lambda x: x.rlike(number))
    nums = F.when(ok, F.transform(fields, lambda x: x.try_cast("double")))
    return lines.select(nums.alias("_n"), "value").select(
        F.col("_n")[0].cast("long").cast("double").alias("label"),
        F.when(F.col("_n").isNotNull(), F.slice("_n", 2, F.greatest(F.size("_n") - 1, F.lit(0)))).alias("features"),
        F.when(F.col("_n").isNull(), F.col("value")).alias("bad_line"),
    )


def sql_group_count(df: DataFrame, col: str, view: str = "rows_for_count") -> DataFrame:
    """``value, cnt``: rows per value of ``col``, largest first, through a
    SQL statement over a temporary view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(
        f"SELECT `{col}` AS value, count(*) AS cnt FROM {view} GROUP BY `{col}` ORDER BY cnt DESC, value"
    )


def zip_rows(left: DataFrame, right: DataFrame, group_cols: list[str], seq_col: str, name: str | None = None) -> DataFrame:
    """Pair rows by position: both sides are numbered in ``(group_cols,
    seq_col)`` order and joined on the number. Returns ``left`` and ``right``,
    each a struct of all columns, so no name is lost, after the number if
    it is given a ``name``."""
    sides = [
        with_row_index(df, group_cols, seq_col, name="_pos").select("_pos", F.struct(*df.columns).alias(side))
        for df, side in ((left, "left"), (right, "right"))
    ]
    zipped = sides[0].join(sides[1], "_pos")
    return zipped.withColumnRenamed("_pos", name) if name else zipped.drop("_pos")


def text_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value``: the numbered lines, from 1, of every text
    file in a folder and those below it, as the parsers here take them.

    ``file_name`` is relative to the folder. Only a line feed ends a line.
    Lines are numbered within each block of a file that Spark reads as one
    task, and shifted by the lines of the blocks before, so a large file is
    never in one task. How files are cut depends on the executors there are, so
    the lines are stored with their blocks before they are numbered.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(folder).toUri().getPath().rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.substring(full, F.locate(root, full) + len(root), F.length(full)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    schema, stored = lines.schema, job_dir(spark, "text_folder_lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(schema).parquet(stored)
    sizes = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return lines.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )
