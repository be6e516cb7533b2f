"""Pack documents into training sequences with others on the same subject.

Documents are taken in shards of some megabytes. Each shard gets an inverted
index over its token ids. A document that doesn't fill its sequence is a seed:
the index ranks the unused documents by BM25 for the seed's tokens, and the
best ones fill the rest. The last of them is cut where the sequence ends, and
what is left of it is the next seed.

Only the end of a shard can leave a sequence short. It is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.byte_encoder import byte_encoder
from rowsmith.llm.documents import keyed_text, table

WINDOW, END_ID = 2048, 1
#: Tokens of one shard, at least one document.
SHARD_TOKENS = 1_000_000
#: BM25: how fast repeated tokens count less, and how much length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SHARD_BITS = 24


class TokenIndex:
    """Inverted index of a shard: for each token its documents and weights."""

    def __init__(self, docs: list[np.ndarray]):
        self.docs, self.size = docs, len(docs)
        lengths = np.array([len(d) for d in docs], np.int64)
        tokens = np.concatenate(docs).astype(np.int64) if docs else np.empty(0, np.int64)
        owner = np.repeat(np.arange(self.size), lengths)
        postings, count = np.unique(tokens * self.size + owner, return_counts=True)
        token, self.doc = np.divmod(postings, max(1, self.size))
        frequency = np.bincount(token)
        self.start = np.concatenate(([0], np.cumsum(frequency)))
        # Tokens that half of the documents have tell nothing: they weigh 0 or less.
        rarity = np.log((self.size - frequency + 0.5) / (frequency + 0.5))
        self.telling = rarity > 0
        length = lengths / max(1.0, lengths.mean()) if self.size else lengths
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length[self.doc])
        self.weight = rarity[token] * count * (SATURATION + 1) / (count + damping)

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document of the shard for the tokens of one."""
        tokens = np.unique(self.docs[seed]).astype(np.int64)
        tokens = tokens[self.telling[tokens]]
        start, size = self.start[tokens], self.start[tokens + 1] - self.start[tokens]
        places = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        return np.bincount(self.doc[places], self.weight[places], self.size)


def pack_shard(docs: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal out all tokens of ``docs`` (at least one each) to sequences.

    Yields pieces: document, its first token and length, sequence and offset
    there. All sequences have ``window`` tokens, but for the last ones, whose
    lengths are falling powers of two.
    """
    index, unused = TokenIndex(docs), np.ones(len(docs), bool)
    left = int(sum(map(len, docs)))
    sequence, offset, room = -1, 0, 0
    first, ranked = 0, iter(())
    while left:
        if not room:
            room = window if left >= window else 1 << (left.bit_length() - 1)
            sequence, offset, ranked = sequence + 1, 0, iter(())
        doc = next((d for d in ranked if unused[d]), None)
        if doc is None:
            while not unused[first]:
                first += 1
            doc = first
        at, size = 0, len(docs[doc])
        unused[doc] = False
        while True:
            length = min(size - at, room)
            yield doc, at, length, sequence, offset
            at, offset, room, left = at + length, offset + length, room - length, left - length
            if at == size:
                break
            room = window if left >= window else 1 << (left.bit_length() - 1)
            sequence, offset, ranked = sequence + 1, 0, iter(())
        if room and left and offset == length:  # it opened this sequence: fill up with its neighbours
            ranked = iter(np.argsort(np.where(unused, -index.scores(doc), np.inf), kind="stable").tolist())


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, add ``END_ID``, and pack all token ids.

    Returns one row per piece: ``doc``, ``start`` (the document's ids before
    it), ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (ids
    of the whole document), ``sequence`` and ``offset`` there. Each id lies in
    exactly one piece. A null or empty text has the end id alone; every row is
    a document, also if it repeats another.

    No data is shuffled: a sequence holds documents of one partition. Sort or
    partition ``docs`` by subject or source to bring related ones together.
    """
    rows = keyed_text(docs, id_col, text_col)
    kind = rows.schema["doc"].dataType.simpleString()
    names = ["doc", "start", "ids", "doc_tokens", "sequence", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = byte_encoder(tokenizer_file), TaskContext.get().partitionId() << SHARD_BITS
        keys, texts, size, sequence = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            pieces = list(pack_shard(texts))
            doc, start, length, number, offset = (list(x) for x in zip(*pieces))
            ids = [texts[d][a : a + n].tobytes() for d, a, n in zip(doc, start, length)]
            numbers = pa.array(np.array(number, np.int64) + shard + sequence)
            sequence += number[-1] + 1
            columns = [pa.array([keys[d] for d in doc], key_type), pa.array(start, pa.int64()), pa.array(ids, pa.binary()), pa.array([len(texts[d]) for d in doc], pa.int64()), numbers, pa.array(offset, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            key_type = batch.schema.field("doc").type
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(np.append(encoder.ids(text.as_py()), np.uint32(END_ID)))
                size += len(texts[-1])
                if size >= SHARD_TOKENS:
                    yield packed()
                    keys, texts, size = [], [], 0
        if keys:
            yield packed()

    return rows.mapInArrow(run, f"doc {kind}, start long, ids binary, doc_tokens long, sequence long, offset long")


def packing_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a
    checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json").select(
        F.col("doc").alias("doc_id"),
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
    )
