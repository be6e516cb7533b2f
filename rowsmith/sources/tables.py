"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop) and files.getFileStatus(hadoop).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str, source: DataFrame | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir``, or ``source`` in its place."""
    return spark.read.parquet(table_path(data_dir, name)) if source is None else source


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A single-file table is streamed from its folder with a file-name filter,
    so new files dropped beside it under the same name pattern are picked up
    and each is processed exactly once (tracked in the query checkpoint).
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, base = os.path.split(path)
    return reader.option("pathGlobFilter", base).parquet(folder)
