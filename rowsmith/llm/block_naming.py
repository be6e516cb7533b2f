"""Exact duplicates by deterministic naming of blocks.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives
each an integer name; then pairs of neighbouring names are named the same way,
until every text has one name. Two texts have the same name only if they are
equal: no hash is involved, so nothing can collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rowsmith.llm.documents import SPACES, keyed_text, row_key, stored, table

BLOCK_BYTES = 16_384


def _shared_once(blocks: DataFrame) -> DataFrame:
    """Keep each distinct ``block`` once per batch of rows, and number it there:
    ``batch`` and ``at_batch`` tell every row which of them is its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            block = batch["block"]
            at = block.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            first = np.zeros(len(at), bool)
            first[np.unique(at, return_index=True)[1]] = True
            columns = [batch[c] for c in others]
            columns += [pc.if_else(pa.array(first), block, pa.scalar(None, block.type)), pa.array(np.full(len(at), task + number)), pa.array(at, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "block", "batch", "at_batch"])

    others = [c for c in blocks.columns if c != "block"]
    schema = StructType([*(blocks.schema[c] for c in others), StructField("block", BinaryType())])
    return stored(blocks.mapInArrow(run, schema.add("batch", "long").add("at_batch", "long")))


def _named(blocks: DataFrame) -> DataFrame:
    """Replace the binary column ``block`` by ``name``, an integer for each
    distinct value.

    The sorted values are numbered as they pass. A value that very many rows
    have is sent once per batch of rows, and the rows themselves find its name
    by their batch, so that no task gets them all. The result is stored, so
    that all readers see one naming.
    """
    rows = _shared_once(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch["block"]
            new = np.ones(len(block), bool)
            new[0] = block[0].as_py() != last
            new[1:] = pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)
            names = name + np.cumsum(new)
            name, last = int(names[-1]), block[-1].as_py()
            yield pa.RecordBatch.from_arrays([batch["batch"], batch["at_batch"], pa.array(names)], ["batch", "at_batch", "name"])

    values = rows.where("block is not null").select("block", "batch", "at_batch")
    ordered = values.repartition("block").sortWithinPartitions("block")
    names = ordered.mapInArrow(run, "batch long, at_batch long, name long")
    return stored(rows.drop("block").join(names, ["batch", "at_batch"]).drop("batch", "at_batch"))


def text_names(texts: DataFrame, keep: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Name every text of ``texts`` (columns ``key``, ``plain`` and ``keep``).

    Returns ``key``, ``keep``, and ``name``, a struct that is equal for equal
    texts only.
    """
    raw = F.col("plain").cast("binary")
    last = F.floor((F.greatest(F.octet_length("plain"), F.lit(1)) - 1) / block_bytes).cast("int")
    blocks = texts.select(
        "key",
        (last + 1).alias("size"),
        *keep,
        F.posexplode(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
        ).alias("at", "block"),
    )
    level, rows, done = 0, _named(blocks), []
    while True:
        done.append(rows.where("size = 1").select("key", *keep, F.struct(F.lit(level).alias("level"), "name").alias("name")))
        longer = rows.where("size > 1")
        if longer.isEmpty():
            break
        # A neighbour that is missing at the end gets the name -1.
        side = lambda bit: F.coalesce(F.max(F.when(F.col("at") % 2 == bit, F.col("name"))), F.lit(-1))
        pairs = longer.groupBy("key", "size", *keep, F.floor(F.col("at") / 2).alias("half")).agg(
            F.concat(*(F.unhex(F.lpad(F.hex(side(bit)), 16, "0")) for bit in (0, 1))).alias("block")
        )
        pairs = pairs.select("key", F.ceil(F.col("size") / 2).alias("size"), *keep, F.col("half").alias("at"), "block")
        rows, level = _named(pairs), level + 1
    named = done[0]
    for part in done[1:]:
        named = named.unionByName(part)
    return named


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ignored: str = SPACES) -> DataFrame:
    """Group documents whose texts are equal without the ``ignored`` characters.

    Of each group the longest original text stays, then the smallest id. A
    null text counts as empty; empty texts form a group. Returns one row per
    document: ``doc``, ``keep`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without ignored characters).
    """
    rows = keyed_text(docs, id_col, text_col)
    plain = F.translate("text", ignored, "")
    texts = rows.select(
        row_key().alias("key"), plain.alias("plain"), F.length("text").alias("chars"), F.sha2(plain, 256).alias("sha")
    )
    named = text_names(texts, ["chars", "sha"]).dropDuplicates(["key"])
    groups = named.groupBy("name").agg(
        F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), "key")).alias("best")
    )
    groups = stored(groups)  # so that Spark can split the join at a large group
    return named.join(groups, "name").select(
        F.col("key.doc").alias("doc"),
        F.col("best.key.doc").alias("keep"),
        "group_size",
        (F.col("key") == F.col("best.key")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_groups(table(spark, data_dir, "documents")).select(
        F.col("doc").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256"
    )
