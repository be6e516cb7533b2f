"""Structured Streaming intake of visit messages and flagging against mined
patterns.

Messages are ``message_id, arrived_at, value`` rows with the visit-line
format. A message is valid when its trimmed text splits on runs of spaces
into integers from 1 to 2147483647.

Exactly-once results:

* A redelivered message (same ``message_id``) is dropped by
  ``dropDuplicates`` on ``message_id``, whose state lives in the query
  checkpoint. No watermark is set by default, so a late message is never
  dropped; pass ``dedupe_horizon`` to bound the state by event time when
  redeliveries are known to arrive within that horizon.
* Outputs go either to the file sink (its commit log makes appends
  exactly-once) or, when one batch feeds several tables, through
  ``foreachBatch`` writing each table to a folder named by the batch id with
  overwrite, so a batch replayed after a failure replaces its own files.
* Progress is checkpointed below the job's output folder; restarting with
  the same folders resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.functions.columns import nested_text, one_item_sets, positive_int_tokens
from rowsmith.operators.patterns import pattern_key
from rowsmith.sources.tables import is_folder


class RunningStream:
    """A started stream job. It runs until it is stopped, or, without an
    interval, until it has read all that there is."""

    def __init__(self, query: StreamingQuery, read: Callable[[], DataFrame]):
        self.query = query
        #: The job's result from all batches that are committed so far.
        self.result = read

    def progress(self) -> list[dict]:
        """The latest batches, oldest first: ``batch``, ``rows`` read, ``seconds``
        taken, and ``remembered``, the message ids held to detect redelivery."""
        return [
            {
                "batch": p["batchId"],
                "rows": p["numInputRows"],
                "seconds": p["batchDuration"] / 1000,
                "remembered": sum(s["numRowsTotal"] for s in p["stateOperators"]),
            }
            for p in self.query.recentProgress
        ]

    def catch_up(self) -> None:
        """Wait until everything that has arrived by now is processed."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """End the job. Started again with the same folder, it goes on from here."""
        self.query.stop()

    def finish(self) -> DataFrame:
        """Wait for the end of a job without an interval, and give its result."""
        self.query.awaitTermination()
        return self.result()


def with_verdict(messages: DataFrame) -> DataFrame:
    """Adds ``items`` (null unless valid) and ``is_valid``."""
    items = positive_int_tokens(F.col("value"))
    return messages.withColumn("items", items).withColumn("is_valid", F.col("items").isNotNull())


def distinct_messages(messages: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """One row per ``message_id``."""
    if dedupe_horizon:
        return messages.withWatermark("arrived_at", dedupe_horizon).dropDuplicatesWithinWatermark(["message_id"])
    return messages.dropDuplicates(["message_id"])


def _trigger(writer, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True)


def write_stream(df: DataFrame, path: str, checkpoint: str, processing_time: str | None = None):
    """Append ``df`` to a Parquet table at ``path`` through the file sink."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, processing_time).start(path)


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """All that ``write_stream`` has committed to a table."""
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def for_each_batch(df: DataFrame, handler, checkpoint: str, processing_time: str | None = None):
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its folder."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches of a table written by ``write_batch``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch_id=*")


def pattern_table(patterns: DataFrame) -> DataFrame:
    """``_key``: the item list of every mined pattern as text, for joins."""
    return patterns.select(F.flatten("sequence").alias("items")).select(pattern_key("items").alias("_key")).distinct()


def flag_frequent(valid: DataFrame, keys: DataFrame) -> DataFrame:
    """Adds ``is_frequent``: the message's whole item list equals a pattern's
    item list (containing a pattern is not enough). ``keys`` is a stored
    table, so Spark knows its size and chooses the join."""
    joined = valid.withColumn("_key", pattern_key("items")).join(
        keys.withColumn("_hit", F.lit(True)), "_key", "left"
    )
    return joined.withColumn("is_frequent", F.coalesce(F.col("_hit"), F.lit(False))).drop("_key", "_hit")


def sequence_text(items: str = "items") -> "F.Column":
    return nested_text(one_item_sets(F.col(items)))
