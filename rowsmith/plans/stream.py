"""Streaming queries over visit messages: intake, parsing with quarantine,
and flagging visits that equal a pattern mined from the click logs before
the stream starts.

Each query takes ``(spark, data_dir)``; ``data_dir`` holds
``stream_lines.parquet`` (``message_id, arrived_at, value``), streamed as a
file source, and ``click_lines.parquet`` for the patterns. A query runs until
all available input is processed. Each has a ``start_`` function beside it that
returns the running job instead; with ``processing_time`` ('10 seconds') that one
looks for new input at this interval until it is stopped.

All take these options: ``source`` replaces the file source by another stream
with the same columns. ``out`` names the folder of a job's tables and progress:
pass the same one again to resume. ``dedupe_horizon`` ('2 hours') is how late a
message may arrive: ids are forgotten after it, and later messages dropped. By
default every id is kept and no message is too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowsmith.functions.columns import nested_text, one_item_sets
from rowsmith.operators.patterns import pattern_counts
from rowsmith.plans.clicks import click_sequence_parse, mined_sequences, visits
from rowsmith.plans.common import JobOutput
from rowsmith.sources.tables import read_table, stream_table
from rowsmith.streaming import visits as S
from rowsmith.streaming.visits import RunningStream

PARSED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("items", ArrayType(IntegerType())),
        StructField("sequence", ArrayType(ArrayType(IntegerType()))),
    ]
)
QUARANTINE_SCHEMA = StructType([StructField("message_id", LongType()), StructField("value", StringType())])
VERDICT_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("sequence", StringType()),
        StructField("is_frequent", BooleanType()),
    ]
)
PAGE_SCHEMA = StructType(
    [StructField("hour_start", TimestampType()), StructField("page", IntegerType()), StructField("n_visits", LongType())]
)
TOP_PAGES = 3


def _messages(spark: SparkSession, data_dir: str, source: DataFrame | None, dedupe_horizon: str | None) -> DataFrame:
    lines = stream_table(spark, data_dir, "stream_lines") if source is None else source
    return S.with_verdict(S.distinct_messages(lines, dedupe_horizon))


def stored_patterns(spark: SparkSession, data_dir: str, out: JobOutput) -> DataFrame:
    """Keys of the patterns mined from the click logs. They are mined and
    stored before the stream first starts; a restart reads them again."""
    return out.once("pattern_keys", lambda: S.pattern_table(mined_sequences(visits(spark, data_dir))))


def _appended(df: DataFrame, out: JobOutput, name: str, processing_time: str | None) -> RunningStream:
    """``df`` appended to the table ``name``."""
    query = S.write_stream(df, out.path(name), out.path("_checkpoint"), processing_time)
    return RunningStream(query, lambda: S.read_stream(df.sparkSession, out.path(name), df.schema))


def start_line_intake(
    spark: SparkSession,
    data_dir: str,
    processing_time: str | None = None,
    out: JobOutput | None = None,
    source: DataFrame | None = None,
    dedupe_horizon: str | None = None,
) -> RunningStream:
    out = out or JobOutput(spark, "stream_line_intake")
    messages = _messages(spark, data_dir, source, dedupe_horizon)
    return _appended(messages.select("message_id", "arrived_at", "value", "is_valid"), out, "messages", processing_time)


def stream_line_intake(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Every message once, with its verdict, as table ``messages``."""
    return start_line_intake(spark, data_dir, **options).finish()


def start_sequence_parse(
    spark: SparkSession,
    data_dir: str,
    processing_time: str | None = None,
    out: JobOutput | None = None,
    source: DataFrame | None = None,
    dedupe_horizon: str | None = None,
) -> RunningStream:
    out = out or JobOutput(spark, "stream_sequence_parse")
    parsed_root, quarantine_root = out.path("parsed"), out.path("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        S.write_batch(
            batch.where("is_valid").select("message_id", "items", one_item_sets(F.col("items")).alias("sequence")),
            parsed_root,
            batch_id,
        )
        S.write_batch(batch.where(~F.col("is_valid")).select("message_id", "value"), quarantine_root, batch_id)
        batch.unpersist()

    messages = _messages(spark, data_dir, source, dedupe_horizon)
    query = S.for_each_batch(messages, handle, out.path("_checkpoint"), processing_time)
    return RunningStream(query, lambda: S.read_batches(spark, parsed_root, PARSED_SCHEMA).select(*PARSED_SCHEMA.names))


def stream_sequence_parse(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Valid messages as sequences (``parsed``), the others in ``quarantine``."""
    return start_sequence_parse(spark, data_dir, **options).finish()


def start_frequent_flags(
    spark: SparkSession,
    data_dir: str,
    processing_time: str | None = None,
    out: JobOutput | None = None,
    source: DataFrame | None = None,
    dedupe_horizon: str | None = None,
) -> RunningStream:
    out = out or JobOutput(spark, "stream_frequent_flags")
    keys = stored_patterns(spark, data_dir, out)
    valid = _messages(spark, data_dir, source, dedupe_horizon).where("is_valid")
    return _appended(S.flag_frequent(valid, keys).select("message_id", "is_frequent"), out, "flags", processing_time)


def stream_frequent_flags(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Whether each valid message is a frequent pattern, as table ``flags``."""
    return start_frequent_flags(spark, data_dir, **options).finish()


def start_sequence_flagging(
    spark: SparkSession,
    data_dir: str,
    processing_time: str | None = None,
    out: JobOutput | None = None,
    source: DataFrame | None = None,
    dedupe_horizon: str | None = None,
) -> RunningStream:
    out = out or JobOutput(spark, "stream_sequence_flagging")
    keys = stored_patterns(spark, data_dir, out)
    verdict_root, quarantine_root = out.path("verdicts"), out.path("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        flagged = S.flag_frequent(batch.where("is_valid"), keys)
        S.write_batch(
            flagged.select("message_id", "arrived_at", S.sequence_text("items").alias("sequence"), "is_frequent"),
            verdict_root,
            batch_id,
        )
        S.write_batch(batch.where(~F.col("is_valid")).select("message_id", "value"), quarantine_root, batch_id)
        batch.unpersist()

    messages = _messages(spark, data_dir, source, dedupe_horizon)
    query = S.for_each_batch(messages, handle, out.path("_checkpoint"), processing_time)
    return RunningStream(query, lambda: S.read_batches(spark, verdict_root, VERDICT_SCHEMA).select(*VERDICT_SCHEMA.names))


def stream_sequence_flagging(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The whole streaming job: patterns mined and stored before the stream
    starts; each micro-batch appends ``verdicts`` and puts invalid messages in
    ``quarantine``, idempotently per batch; progress is checkpointed so a
    restart with the same output folder resumes without loss or repeats."""
    return start_sequence_flagging(spark, data_dir, **options).finish()


def _hour(time: Column) -> Column:
    """The start of a UTC hour. Seconds since the epoch start every hour at a
    multiple of 3600 in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / 3_600_000_000) * 3600)


def start_hourly_flag_rates(
    spark: SparkSession,
    data_dir: str,
    processing_time: str | None = None,
    out: JobOutput | None = None,
    source: DataFrame | None = None,
    dedupe_horizon: str | None = None,
) -> RunningStream:
    out = out or JobOutput(spark, "stream_hourly_flag_rates")
    keys = stored_patterns(spark, data_dir, out)
    messages = _messages(spark, data_dir, source, dedupe_horizon)
    flagged = S.flag_frequent(messages, keys).select("arrived_at", "is_valid", "is_frequent")
    running = _appended(flagged, out, "hourly_input", processing_time)

    def rates() -> DataFrame:
        hours = S.read_stream(spark, out.path("hourly_input"), flagged.schema).groupBy(_hour(F.col("arrived_at")).alias("hour_start"))
        return hours.agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if("is_valid").alias("n_valid"),
            F.count_if("is_frequent").alias("n_frequent"),
        ).withColumn("pct", F.when(F.col("n_valid") > 0, 100 * F.col("n_frequent") / F.col("n_valid")))

    return RunningStream(running.query, rates)


def stream_hourly_flag_rates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Messages, valid ones and frequent ones for each UTC hour of arrival.

    The stream writes one row per message (``hourly_input``); hours are
    counted from that table, so late messages still reach their hour."""
    return start_hourly_flag_rates(spark, data_dir, **options).finish()


def start_hourly_top_pages(
    spark: SparkSession,
    data_dir: str,
    processing_time: str | None = None,
    out: JobOutput | None = None,
    source: DataFrame | None = None,
    dedupe_horizon: str | None = None,
) -> RunningStream:
    out = out or JobOutput(spark, "stream_hourly_top_pages")
    root = out.path("page_counts")
    valid = _messages(spark, data_dir, source, dedupe_horizon).where("is_valid")
    pages = valid.select(_hour(F.col("arrived_at")).alias("hour_start"), F.explode(F.array_distinct("items")).alias("page"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(batch.groupBy("hour_start", "page").agg(F.count(F.lit(1)).alias("n_visits")), root, batch_id)

    def top() -> DataFrame:
        counts = S.read_batches(spark, root, PAGE_SCHEMA).groupBy("hour_start", "page").agg(F.sum("n_visits").alias("n_visits"))
        order = Window.partitionBy("hour_start").orderBy(F.desc("n_visits"), "page")
        ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_PAGES)
        return ranked.select("hour_start", "rank", "page", "n_visits")

    return RunningStream(S.for_each_batch(pages, handle, out.path("_checkpoint"), processing_time), top)


def stream_hourly_top_pages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The pages visited by the most messages in each UTC hour of arrival:
    ``hour_start, rank, page, n_visits``; of equal ones the smaller page first.

    A batch writes its counts for each hour and page (``page_counts``), and the
    report adds them up. So it is up to date while the job runs, and a late
    message still counts in its hour."""
    return start_hourly_top_pages(spark, data_dir, **options).finish()


def click_pattern_drift(spark: SparkSession, data_dir: str, out: JobOutput | None = None, messages: DataFrame | None = None) -> DataFrame:
    """The whole drift job: how common the patterns mined from the click logs
    are among them and among newly arrived visits, to tell when to mine again.

    Returns ``pattern, n_old, n_new, pct_old, pct_new, ratio``. ``messages``
    replaces the table of arrived messages. Writes both quarantines.
    """
    out = out or JobOutput(spark, "click_pattern_drift")
    old = click_sequence_parse(spark, data_dir, out)
    lines = read_table(spark, data_dir, "stream_lines", messages)
    arrived = out.write("messages", S.with_verdict(S.distinct_messages(lines)).select("message_id", "value", "items", "is_valid"))
    out.write("message_quarantine", arrived.where(~F.col("is_valid")).select("message_id", "value"))
    both = old.select("items", F.lit(1).alias("old"), F.lit(0).alias("new")).union(arrived.where("is_valid").select("items", F.lit(0), F.lit(1)))
    # Identical visits are looked at once.
    visited = out.write("visit_counts", both.groupBy("items").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new")))
    mined = out.write("patterns", mined_sequences(old)).select(F.flatten("sequence").alias("items"))
    counts = pattern_counts(visited, [r["items"] for r in mined.collect()], ["n_old", "n_new"])
    n_old, n_new = (n or 0 for n in visited.agg(F.sum("n_old"), F.sum("n_new")).first())
    share = lambda n, total: 100 * F.col(n) / total if total else F.lit(None).cast("double")
    return counts.select(
        nested_text(one_item_sets("items")).alias("pattern"), "n_old", "n_new", share("n_old", n_old).alias("pct_old"), share("n_new", n_new).alias("pct_new")
    ).withColumn("ratio", F.col("pct_new") / F.col("pct_old"))
