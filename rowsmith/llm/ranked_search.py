"""Ranked search over all documents with an inverted index in shards.

A shard is the index of some megabytes of text, one row of the index table:

===========  =============================================================
``docs``     document ids, ascending; a document's place is its position
``lengths``  terms of each document, repeats included (32-bit integers)
``terms``    the different terms
``sizes``    number of postings of each term (32-bit integers)
``places``   places of the documents that hold each term, ascending
``counts``   occurrences of the term there
===========  =============================================================

A query is evaluated shard by shard, in a mix of two ways. Short posting lists
are summed term at a time into one list of accumulators. That list and the long
ones then go through the shard document at a time, a block of documents after
another: a block is skipped when the most that it can reach, by the greatest
accumulator and the greatest weight of each long list there, is below the
lowest score kept so far. A task keeps its best documents from shard to shard.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rowsmith.llm.documents import keyed_text, stored, table

#: Terms: runs of ASCII letters and digits and of all other non-ASCII characters.
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Characters of text in one shard, at least one document.
SHARD_CHARS = 8_000_000
#: Documents in a block, and postings up to which a list is short.
BLOCK_DOCS, SHORT_LIST = 256, 64
#: Different terms of the queries that are searched in one go.
QUERY_TERMS = 200_000
TOP = 10


def terms_of(text: str) -> list[str]:
    """Terms of ``text`` in order; only A-Z are lower-cased."""
    return TERMS.findall(text.lower() if text.isascii() else text.translate(LOWER))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all whole texts, stored below ``spark.checkpoint.dir``.

    Every row is a document, also if it repeats another; a null text has no
    terms. No data is shuffled.
    """
    rows = keyed_text(docs, id_col, text_col)
    kind = rows.schema["doc"].dataType.simpleString()
    names = ["docs", "lengths", "terms", "sizes", "places", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard() -> pa.RecordBatch:
            order = pc.sort_indices(pa.array(keys, key_type), null_placement="at_start").to_numpy()
            numbers: dict[str, int] = {}
            term, count = [], []
            for i in order.tolist():
                term.append(np.fromiter((numbers.setdefault(t, len(numbers)) for t in found[i]), np.int32, len(found[i])))
                count.append(np.fromiter(found[i].values(), np.int32, len(found[i])))
            place = np.repeat(np.arange(len(order), dtype=np.int32), [len(t) for t in term])
            lengths = np.array([c.sum() for c in count], np.int32)
            term, count = np.concatenate(term), np.concatenate(count)
            by_term = np.argsort(term, kind="stable")
            sizes = np.bincount(term, minlength=len(numbers)).astype(np.int32)
            ids = pa.array([[keys[i] for i in order.tolist()]], pa.list_(key_type))
            terms = pa.array([list(numbers)], pa.list_(pa.string()))
            lengths, *lists = (pa.array([x.tobytes()], pa.binary()) for x in (lengths, sizes, place[by_term], count[by_term]))
            return pa.RecordBatch.from_arrays([ids, lengths, terms, *lists], names)

        keys, found, size = [], [], 0
        for batch in batches:
            key_type = batch.schema.field("doc").type
            for key, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                keys.append(key.as_py())
                found.append(Counter(terms_of(text)))
                size += len(text)
                if size >= SHARD_CHARS:
                    yield shard()
                    keys, found, size = [], [], 0
        if keys:
            yield shard()

    return stored(rows.mapInArrow(run, f"docs array<{kind}>, lengths binary, terms array<string>, sizes binary, places binary, counts binary"))


class Lists:
    """Posting lists of the asked terms in one shard, with their impacts: what
    a term adds to a document's score for each unit of its weight."""

    def __init__(self, asked: pa.Array, lengths: np.ndarray, terms: pa.Array, sizes: np.ndarray, places: np.ndarray, counts: np.ndarray, total_docs: int, total_terms: int):
        self.size = len(lengths)
        self.where = pc.index_in(asked, value_set=terms).fill_null(-1).to_numpy()
        self.stop = np.cumsum(sizes.astype(np.int64))
        self.start = self.stop - sizes
        self.places = places
        damping = 10 + 90 * lengths.astype(np.int64) * total_docs // max(1, total_terms)
        counts = counts.astype(np.int64)
        self.impact = 1_000_000_000 * counts // (1000 * counts + 8 * damping[places])
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block_peaks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each block of a long list starts, and its greatest impact."""
        if term not in self.blocks:
            a, b = self.start[term], self.stop[term]
            edges = a + np.searchsorted(self.places[a:b], np.arange(0, self.size + BLOCK_DOCS, BLOCK_DOCS))
            full = np.flatnonzero(np.diff(edges))
            peaks = np.zeros(len(edges) - 1, np.int64)
            peaks[full] = np.maximum.reduceat(self.impact[a:b], edges[full] - a)
            self.blocks[term] = edges, peaks
        return self.blocks[term]

    def best(self, terms: np.ndarray, weights: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that score ``least`` or more, the
        ``top`` best of them at least, for a query's terms and their weights."""
        there = self.where[terms]
        known = there >= 0
        there, weights = there[known], weights[known]
        short = self.stop[there] - self.start[there] <= SHORT_LIST
        scores = np.zeros(self.size, np.int64)
        for t, w in zip(there[short].tolist(), weights[short].tolist()):
            part = slice(self.start[t], self.stop[t])
            scores[self.places[part]] += w * self.impact[part]
        if self.size > top:  # sums so far are lower bounds
            least = max(least, int(np.partition(scores, -top)[-top]))
        long = [(w, *self.block_peaks(t)) for t, w in zip(there[~short].tolist(), weights[~short].tolist())]
        reach = np.maximum.reduceat(scores, np.arange(0, self.size, BLOCK_DOCS))
        for w, _, peaks in long:
            reach = reach + w * peaks
        places, values = [], []
        for block in np.flatnonzero(reach > 0).tolist():
            if reach[block] < least:
                continue
            first = block * BLOCK_DOCS
            for w, edges, _ in long:
                part = slice(edges[block], edges[block + 1])
                scores[self.places[part]] += w * self.impact[part]
            here = scores[first : first + BLOCK_DOCS]
            good = np.flatnonzero((here >= least) & (here > 0))
            places.append(good + first)
            values.append(here[good])
            if sum(map(len, values)) > 4 * top:
                place, value = np.concatenate(places), np.concatenate(values)
                least = max(least, int(np.partition(value, -top)[-top]))
                places, values = [place[value >= least]], [value[value >= least]]
        return np.concatenate(places or [np.empty(0, np.int64)]), np.concatenate(values or [np.empty(0, np.int64)])


def _query_blocks(items: DataFrame) -> Iterator[dict]:
    """Terms of each item, in blocks of bounded size. Texts of one id are one item."""
    block: dict = {}
    size = 0
    for item, texts in items.groupBy("doc").agg(F.collect_set("text")).toLocalIterator():
        block[item] = set().union(*map(terms_of, texts))
        size += len(block[item])
        if size >= QUERY_TERMS:
            yield block
            block, size = {}, 0
    yield block


def search(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents of an index for each item.

    A term's weight is ``floor(1000 ln((2N + 2) / (2df + 1)))``, N being the
    documents with a term and df those that hold this one. It counts once for
    an item, however often it stands there; in a document its count is damped
    by the document's length. Scores are whole numbers, so they are equal on
    every machine; equal ones go by ascending id.

    Returns ``item``, ``rank`` (from 1), ``doc`` and ``score``, for scores
    above 0. Rows of ``items`` with the same id are one item with the terms of
    all. A null text has no terms.
    """
    asked = keyed_text(items, item_col, text_col)
    kind, item_kind = index.schema["docs"].dataType.elementType.simpleString(), asked.schema["doc"].dataType.simpleString()

    def measured(terms: pa.Array) -> tuple[int, int, np.ndarray]:
        """Documents with terms, all their terms, and documents for each of ``terms``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, frequency = np.zeros(2, np.int64), np.zeros(len(terms), np.int64)
            for batch in batches:
                for lengths, held, sizes in zip(*(batch.column(i) for i in range(3))):
                    lengths, sizes = (np.frombuffer(x.as_py(), np.int32) for x in (lengths, sizes))
                    total += [np.count_nonzero(lengths), lengths.sum(dtype=np.int64)]
                    where = pc.index_in(terms, value_set=held.values).fill_null(-1).to_numpy()
                    frequency[where >= 0] += sizes[where[where >= 0]]
            there = np.flatnonzero(frequency)
            yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], there)), pa.array(np.append(total, frequency[there]))], ["term", "n"])

        counted = index.select("lengths", "terms", "sizes").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        found = dict(counted.collect())  # a number for each asked term
        return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(terms))], np.int64)

    def searched(block: dict) -> DataFrame:
        terms = sorted(set().union(*block.values()))
        number = {t: i for i, t in enumerate(terms)}
        terms = pa.array(terms, pa.string())
        docs, total, frequency = measured(terms)
        weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
        queries = [(item, np.array(sorted(map(number.__getitem__, held)), np.int64)) for item, held in block.items() if held]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple]] = [[] for _ in queries]
            for batch in batches:
                for row in range(batch.num_rows):
                    keys, lengths, held, *lists = (batch.column(i)[row] for i in range(6))
                    if not len(held):
                        continue
                    lengths, *lists = (np.frombuffer(x.as_py(), np.int32) for x in (lengths, *lists))
                    shard = Lists(terms, lengths, held.values, *lists, docs, total)
                    for known, (_, wanted) in zip(best, queries):
                        least = -known[-1][0] if len(known) == top else 1
                        places, scores = shard.best(wanted, weight[wanted], least, top)
                        order = np.lexsort((places, -scores))[:top]
                        ids = (keys.values[int(p)].as_py() for p in places[order])
                        known += [(-s, d is not None, d) for s, d in zip(scores[order].tolist(), ids)]
                        known.sort(key=lambda r: r if r[1] else r[:2])
                        del known[top:]
            rows = [(item, d, -s) for (item, _), known in zip(queries, best) for s, _, d in known]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["item", "doc", "score"])

        types = [item_type, key_type, pa.int64()]
        return index.mapInArrow(run, f"item {item_kind}, doc {kind}, score long")

    item_type, key_type = to_arrow_type(asked.schema["doc"].dataType), to_arrow_type(index.schema["docs"].dataType.elementType)
    found = None
    for block in _query_blocks(asked):
        part = searched(block)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item", "rank", "doc", "score")


def benchmark_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to look for leaks and for
    material on the same subjects."""
    found = search(build_index(table(spark, data_dir, "documents")), table(spark, data_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
