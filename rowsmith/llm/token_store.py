"""Store token ids of documents as short compressed arrays with random access.

Documents are sorted by id and dealt into shards. Each document's id array is
a zstandard frame of its own, compressed with one dictionary that is shared by
all shards, so that short documents compress well and any of them can be read
alone. A shard is a sequence of blocks, the rows of a Parquet table:

===========  =============================================================
``shard``    number of the shard; shards and blocks ascend with the ids
``block``    number of the block within its shard
``start``    ids in the shard before this block
``docs``     document ids
``counts``   number of token ids of each document, the end id included
``ends``     offset in ``frames`` at which each document's frame ends
``frames``   the frames, one after another; a frame holds the ids as
             little-endian unsigned 32-bit integers
``dict``     SHA-256 of the dictionary that the frames need
===========  =============================================================

The dictionary lies beside them in a table of one row (``dict``, ``content``).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.byte_encoder import byte_encoder
from rowsmith.llm.documents import keyed_text, scratch_path, table

END_ID = 0
BLOCK_BYTES = 4 << 20
#: The dictionary is trained on about this many documents, chosen by a hash of
#: their ids, and on so many bytes of each at most; it holds DICT_BYTES.
SAMPLE_DOCS, SAMPLE_BYTES, DICT_BYTES = 1500, 16_384, 65_536


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary for the id arrays of ``docs`` (``doc``, ``text``)."""
    step = max(1, -(-docs.count() // SAMPLE_DOCS))
    sample = docs.where(F.pmod(F.xxhash64("doc"), F.lit(step)) == 0).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_file)
        for rows in batches:
            for text in rows.column(0):
                yield pa.RecordBatch.from_pydict({"ids": [encoder.ids(text.as_py()).tobytes()[:SAMPLE_BYTES]]})

    samples = sorted(bytes(r.ids) for r in sample.mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICT_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few ids to learn from: use them as they are
        return b"".join(samples)[-DICT_BYTES:] or bytes(8)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, add ``END_ID``, and write the store to ``path``.

    A null text counts as empty and has the end id alone; a null id comes
    first. Rows with equal ids stay side by side, each an entry of its own.
    """
    rows = keyed_text(docs, id_col, text_col)
    content = train_dictionary(rows, tokenizer_file)
    digest = hashlib.sha256(content).hexdigest()
    kind = rows.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_file)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        keys, counts, frames, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in frames]).tolist()
            columns = {"shard": (shard, pa.int32()), "block": (block, pa.int32()), "start": (start, pa.int64()), "docs": (keys, pa.list_(key_type)), "counts": (counts, pa.list_(pa.int64())), "ends": (ends, pa.list_(pa.int64())), "frames": (b"".join(frames), pa.binary()), "dict": (digest, pa.string())}
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in columns.values()], list(columns))

        for rows in batches:
            key_type = rows.schema.field("doc").type
            for key, text in zip(rows.column(0), rows.column(1)):
                ids = encoder.ids(text.as_py()).tobytes() + END_ID.to_bytes(4, "little")
                frames.append(packer.compress(ids))
                keys.append(key.as_py())
                counts.append(len(ids) // 4)
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield row()
                    block, start = block + 1, start + sum(counts)
                    keys, counts, frames, size = [], [], [], 0
        if keys:
            yield row()

    blocks = f"shard int, block int, start long, docs array<{kind}>, counts array<long>, ends array<long>, frames binary, dict string"
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc")
    ordered.mapInArrow(run, blocks).write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame([(digest, bytearray(content))], "dict string, content binary").write.parquet(f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store: ``doc``, ``start`` (ids of all documents before it) and
    ``ids`` (the id array as little-endian 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    digest, content = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(f"the dictionary in {path} is damaged")
    content = bytes(content)
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))  # a row for each shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for rows in batches:
            for row in range(rows.num_rows):
                start, docs, counts, ends, frames, needs = (rows.column(i)[row] for i in range(6))
                if needs.as_py() != digest:
                    raise ValueError(f"a block in {path} needs another dictionary")
                frames, ends, counts, at = frames.as_py(), [0, *ends.as_py()], counts.as_py(), start.as_py()
                starts = np.cumsum([at, *counts])[:-1]
                for i in range(0, len(counts), 1000):
                    part = range(i, min(i + 1000, len(counts)))
                    ids = [unpacker.decompress(frames[ends[k] : ends[k + 1]]) for k in part]
                    yield pa.RecordBatch.from_arrays([docs.values[i : part.stop], pa.array(starts[i : part.stop]), pa.array(ids, pa.binary())], ["doc", "start", "ids"])

    located = blocks.join(F.broadcast(offsets), "shard").select((F.col("start") + F.col("offset")).alias("start"), "docs", "counts", "ends", "frames", "dict")
    return located.mapInArrow(run, f"doc {kind}, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc) -> list[np.ndarray]:
    """The id arrays stored for one document id: one for each row that had it.

    Only the blocks that hold the id are read, and only its frames unpacked.
    """
    digest, content = spark.read.parquet(f"{path}/dictionary").first()
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(content)))
    entries = spark.read.parquet(f"{path}/blocks").select(
        "frames", F.explode(F.arrays_zip("docs", "ends", F.concat(F.array(F.lit(0).cast("long")), "ends").alias("starts"))).alias("e")
    )
    wanted = entries.where(F.col("e.docs").eqNullSafe(F.lit(doc)) & F.col("e.ends").isNotNull())
    frames = wanted.select(F.expr("substring(frames, int(e.starts) + 1, int(e.ends - e.starts))").alias("frame")).collect()
    return [np.frombuffer(unpacker.decompress(bytes(r.frame)), "<u4") for r in frames]


def stored_token_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and describe what it holds: where
    each document starts, how many ids it has, and their checksum."""
    path = scratch_path(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(table(spark, data_dir, "documents"), path, f"{folder}/byte_bpe_50k.json")
    return read_tokens(spark, path).select(
        F.col("doc").alias("doc_id"),
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
