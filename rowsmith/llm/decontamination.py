"""Find passages of test sets in training documents.

Documents are read in shards. Each shard gets an FM-index over its words, in
which all phrases of the test items are searched at once; what they cover is
merged into spans to remove. Words that no test item has can't be part of a
phrase, so the index holds only stretches of known words that are as long as
the shortest phrase. That leaves out no occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.documents import keyed_text, row_key, table
from rowsmith.llm.fm_index import FMIndex

#: Runs of digits, letters and bytes of non-ASCII characters.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
PHRASE_WORDS = 13
#: Words of text that one shard's index covers, at least one document.
SHARD_WORDS = 1_000_000
#: Test items that are sent to executors at a time, and their text in bytes.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 16 << 20


def words_of(text: str) -> list[bytes]:
    """Words of a text, with A-Z in lower case."""
    return WORDS.findall(text.encode().lower())


class Phrases:
    """All phrases of a block of test items: ``PHRASE_WORDS`` successive
    words, or the whole item if it has fewer."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 2)  # 1 parts stretches
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [number(w) for w in words]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.by_length: dict[int, tuple[np.ndarray, list[set[str]]]] = {}
        for length in sorted({len(p) for p in owners}):
            found = [p for p in owners if len(p) == length]
            self.by_length[length] = np.array(found, np.int64), [owners[p] for p in found]
        self.shortest = min(self.by_length, default=0)

    def search(self, docs: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], list[str]]]:
        """For each document its covered spans (first word, word after the
        last) and the items that it holds phrases of."""
        spans: list[list[tuple[int, int]]] = [[] for _ in docs]
        items: list[set[str]] = [set() for _ in docs]
        ends = np.cumsum([len(d) + 1 for d in docs])
        ids = np.zeros(int(ends[-1]), np.int64)  # a 0 after each document
        for words, end in zip(docs, ends):
            ids[end - 1 - len(words) : end - 1] = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= max(1, self.shortest)
        starts, sizes = starts[long], (stops - starts)[long]
        if self.by_length and len(starts):
            # Position in the text of each symbol of the index; a 1 ends a stretch.
            places = np.repeat(starts - np.cumsum(sizes + 1) + sizes + 1, sizes + 1) + np.arange((sizes + 1).sum())
            seq = ids[places]
            seq[np.cumsum(sizes + 1) - 1] = 1
            index = FMIndex(seq)
            covered = np.zeros(len(ids) + 1, np.int64)
            for length, (phrases, owners) in self.by_length.items():
                which, at = index.find(phrases)
                at = places[at]
                np.add.at(covered, at, 1)
                np.add.at(covered, at + length, -1)
                for doc, phrase in set(zip(np.searchsorted(ends, at, "right").tolist(), which.tolist())):
                    items[doc] |= owners[phrase]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(covered) > 0, [0]))))
            for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
                doc = int(np.searchsorted(ends, start, "right"))
                offset = int(ends[doc]) - 1 - len(docs[doc])
                spans[doc].append((start - offset, stop - offset))
        return [(s, sorted(i)) for s, i in zip(spans, items)]


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Test items in blocks of bounded size, one block at a time on the driver."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, words_of(text)))
        size += len(text)
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    joined = lambda done, s: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] >= s["start"]),
        F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.get(done, F.size(done) - 1)["start"].alias("start"), F.greatest(F.get(done, F.size(done) - 1)["stop"], s["stop"]).alias("stop"))),
        ),
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,stop:int>>"), joined)


def find_test_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = PHRASE_WORDS,
) -> DataFrame:
    """Words of ``docs`` that lie in a phrase of a test item.

    Returns one row per input row: ``doc``, ``n_words``, ``spans`` (word
    positions ``start`` to before ``stop``, merged) and ``items`` (ids, as
    sorted strings, of the items with phrases in the document). Null texts
    have no words; an item without words has no phrase; one without an id is
    named by an empty string.
    """
    rows = keyed_text(docs, id_col, text_col)
    kind = rows.schema["doc"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def searched(phrases: Phrases) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def result(first: int, stop: int, texts: list[list[bytes]]) -> pa.RecordBatch:
                found = phrases.search(texts)
                spans = [[{"start": a, "stop": b} for a, b in s] for s, _ in found]
                return pa.RecordBatch.from_arrays(
                    [*(rows.column(i)[first:stop] for i in range(2)), pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, span), pa.array([i for _, i in found], pa.list_(pa.string()))],
                    ["doc", "h", "n_words", "spans", "items"],
                )

            for rows in batches:
                first, texts, size = 0, [], 0
                for i, text in enumerate(rows.column(2)):
                    texts.append(words_of(text.as_py()))
                    size += len(texts[-1])
                    if size >= SHARD_WORDS:
                        yield result(first, i + 1, texts)
                        first, texts, size = i + 1, [], 0
                if texts:
                    yield result(first, rows.num_rows, texts)

        keyed = rows.select("doc", row_key()["h"].alias("h"), "text")
        return keyed.mapInArrow(run, f"doc {kind}, h long, n_words long, spans array<struct<start:int,stop:int>>, items array<string>")

    texts = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.coalesce(F.col(item_text_col), F.lit("")))
    parts = [searched(Phrases(block, phrase_words)) for block in _blocks(texts)] or [searched(Phrases([], phrase_words))]
    if len(parts) == 1:
        return parts[0].drop("h")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    merged = found.groupBy("doc", "h").agg(
        # Every block gives a row for each input row; repeated rows come out as often.
        F.array_repeat(F.lit(0), (F.count("*") / len(parts)).cast("int")).alias("copies"),
        F.max("n_words").alias("n_words"),
        _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.withColumn("copy", F.explode("copies")).drop("h", "copies", "copy")


def with_verdict(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, the covered words, and ``contaminated``: whether they
    are at least a twentieth of the document."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    found = find_test_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return with_verdict(found).select(
        F.col("doc").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
