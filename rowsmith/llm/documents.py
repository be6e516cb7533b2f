"""Shared handling of document tables: reading, keys and checkpointed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space as one character class: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keyed_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc`` and ``text``: the id and the text, null as empty."""
    return docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_key() -> Column:
    """Identity of a row of ``keyed_text``: never null, and different for
    different texts that share an id or have none."""
    return F.struct("doc", F.xxhash64("text").alias("h"))


def scratch_path(spark: SparkSession) -> str:
    """A new path below the session's ``spark.checkpoint.dir``, which all
    executors share."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the session's ``spark.checkpoint.dir`` and read back.

    This cuts its lineage: a lost executor costs a read of shared files, and
    values that depend on how rows were dealt out can't change any more.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
