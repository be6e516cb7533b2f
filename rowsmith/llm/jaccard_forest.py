"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

Each document's n-grams get a MinHash signature for every tree of a forest. A
tree is a prefix trie, kept as the sorted list of its signatures: those below
one inner node stand side by side. Matched prefixes are shortened from the whole
signature, level by level, until a pair at the similarity threshold is found
with the target recall; where one value is still too long, there are more trees.
Groups of candidates are then compared exactly, in blocks, on their whole n-gram
sets.

Documents with the same set are one node, so copies cost nothing extra. Links
are counted where they are found and never written out pair by pair.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontamination import words_of
from rowsmith.llm.documents import keyed_text, row_key, stored, table
from rowsmith.operators.components import connected_components

WORDS, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 32, 8, 0.999
#: Documents and characters that one side of a compared block has.
BLOCK_DOCS, BLOCK_CHARS = 700, 6_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(1 << 18)
def _word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def ngrams(text: str, size: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a whole text. A
    shorter text has one n-gram, a text without words none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    each = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ each[i : i + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """Shorten prefixes from ``depth`` until enough pairs share one."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def tree_count(trees: int, similarity: float, recall: float) -> int:
    """Add trees until prefixes of one value find enough pairs."""
    while 0 < similarity and 1 - (1 - similarity) ** trees < recall < 1:
        trees += 1
    return trees


def signatures(grams: np.ndarray, trees: int) -> list[bytes]:
    """For each tree its number and ``DEPTH`` MinHash values, as 16-bit numbers
    whose bytes sort as they do."""
    salts = np.random.default_rng(11).integers(0, 1 << 63, trees * DEPTH, np.uint64)
    least = np.full(len(salts), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 128):
        least = np.minimum(least, ((grams[i : i + 128, None] ^ salts) * MIX).min(axis=0))
    values = np.empty((trees, DEPTH + 1), ">u2")
    values[:, 0] = np.arange(trees)
    values[:, 1:] = (least * MIX >> np.uint64(48)).reshape(trees, DEPTH)
    return [row.tobytes() for row in values]


def trie_links(entries: DataFrame, level: int) -> DataFrame:
    """Pairs ``a, b`` that connect all nodes which share a prefix of ``level``
    values in some tree. ``entries`` has ``signature`` and ``node``.

    The sorted signatures of all trees are dealt out in ranges of about equal
    size, so a prefix that many nodes share is spread over several tasks. Each
    links the nodes of a prefix to the first one there. The few prefixes that a
    range begins or ends with may go on in the next one and are linked after.
    """
    width = 2 * (level + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: list, b: list, prefix: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (a, b, prefix)], ["a", "b", "prefix"])

        last, head = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            prefixes = [s[:width] for s in batch.column(0).to_pylist()]
            near, first = [], []
            for prefix, node in zip(prefixes, batch.column(1).to_pylist()):
                if prefix != last:
                    if last is None:
                        yield rows([node], [node], [prefix])
                    last, head = prefix, node
                elif node != head:
                    near.append(node)
                    first.append(head)
            yield rows(near, first, [None] * len(near))
        if last is not None:
            yield rows([head], [head], [last])

    ordered = entries.select("signature", "node").repartitionByRange("signature", "node").sortWithinPartitions("signature", "node")
    found = stored(ordered.mapInArrow(run, "a binary, b binary, prefix binary"))
    ends = found.where("prefix is not null").select("a", "prefix")
    first = stored(ends.groupBy("prefix").agg(F.min("a").alias("b")))
    return found.where("prefix is null").select("a", "b").union(ends.join(first, "prefix").select("a", "b"))


def _overlap(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets, a slab of n-grams at a time."""
    names, at = np.unique(np.concatenate(left + right), return_inverse=True)
    common = np.bincount(at, minlength=len(names)) > 1
    at = np.where(common, np.cumsum(common) - 1, -1)[at]  # others can't be shared
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    row, at = row[at >= 0], at[at >= 0]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        part = slice(*np.searchsorted(at, (start, start + 4096)))
        slab = np.zeros((len(left) + len(right), 4096), np.float32)
        slab[row[part], at[part] - start] = 1
        out += slab[: len(left)] @ slab[len(left) :].T
    return out


def _compare(nodes: list[bytes], copies: np.ndarray, sets: list[np.ndarray], side: np.ndarray, similarity: float) -> Iterator[tuple[bytes, bytes, int]]:
    """Links within a block: between its two sides, or in its only one.

    Yields for each node one node that it is connected to, and how many
    documents it is linked with.
    """
    left = np.flatnonzero(side == side.min())
    right = np.flatnonzero(side == side.max())
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = _overlap([sets[i] for i in left], [sets[i] for i in right])
    linked = shared >= similarity * (sizes[left][:, None] + sizes[right] - shared) - 1e-3
    linked &= left[:, None] != right
    count = np.zeros(len(nodes), np.int64)
    count[left] = linked @ copies[right]
    if side.min() != side.max():
        count[right] = copies[left] @ linked
    root = np.arange(len(nodes))
    while True:  # the least label among a node's neighbours spreads
        new = root.copy()
        near = np.where(linked, root[right], len(nodes)).min(axis=1, initial=len(nodes))
        new[left] = np.minimum(new[left], near)
        near = np.where(linked, new[left][:, None], len(nodes)).min(axis=0, initial=len(nodes))
        new[right] = np.minimum(new[right], near)
        new = new[new]
        if (new == root).all():
            break
        root = new
    for i, node in enumerate(nodes):
        if count[i]:
            yield node, nodes[root[i]], int(count[i])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """Link documents whose sets of word n-grams have at least ``similarity``.

    Returns one row per document: ``doc``, ``class`` (the smallest id among
    all documents connected by links) and ``n_links`` (other documents that
    it is linked with, copies included). A text without words, or null, has
    no links and is its own class; null ids sort first.
    """
    rows = keyed_text(docs, id_col, text_col)
    trees = tree_count(TREES, similarity, recall)
    level = prefix_length(trees, DEPTH, similarity, recall)
    kind = rows.schema["doc"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = [], []
            for text in batch.column(2):
                grams = ngrams(text.as_py())
                nodes.append(hashlib.md5(grams.tobytes()).digest() if len(grams) else None)
                keys.append(signatures(grams, trees) if len(grams) else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.binary()))], ["doc", "h", "node", "keys"])

    signed = rows.select("doc", row_key()["h"].alias("h"), "text").mapInArrow(sign, f"doc {kind}, h long, node binary, keys array<binary>")
    signed = stored(signed).select(F.struct("doc", "h").alias("key"), "node", "keys").dropDuplicates(["key"])
    nodes = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min(F.struct("key", "keys")).alias("one"))
    nodes = stored(nodes.select("node", "copies", "one.key", "one.keys"))

    groups = connected_components(trie_links(nodes.select("node", F.explode("keys").alias("signature")), level))

    members = groups.join(nodes.select("node", "copies", "key"), "node")
    texts = rows.select(row_key().alias("key"), "text").dropDuplicates(["key"])
    texts = members.join(texts, "key").select("root", "node", "copies", "text")
    texts = stored(texts)
    # A large group is dealt into parts, and each two parts meet in one block. An
    # aggregate that is stored first lets Spark split the join at a large group.
    parts = texts.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("parts")
    )
    parts = stored(parts)
    tasks = max(1, texts.count() // BLOCK_DOCS)
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (
        texts.join(parts, "root")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.struct("root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
        .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.xxhash64("block")))
        .select("task", F.xxhash64("block").alias("block"), "part", "node", "copies", "text")
    )

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by([("block", "ascending"), ("node", "ascending")])
        block = group["block"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
        found = []
        for start, stop in zip(edges[:-1], edges[1:]):
            one = group.slice(start, stop - start)
            sets = [ngrams(t.as_py()) for t in one["text"]]
            found += _compare(one["node"].to_pylist(), one["copies"].to_numpy(), sets, one["part"].to_numpy(), similarity)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"node": pa.array(columns[0], pa.binary()), "near": pa.array(columns[1], pa.binary()), "n": pa.array(columns[2], pa.int64())})

    links = stored(dealt.groupBy("task").applyInArrow(verify, "node binary, near binary, n long"))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    named = nodes.join(counts, "node", "left").join(classes, "node", "left").select(
        "node", "copies", "key", F.coalesce("root", "node").alias("root"), F.coalesce("n", F.lit(0)).alias("n")
    )
    first = stored(named.groupBy("root").agg(F.min("key").alias("first")))
    named = named.join(first, "root").select("node", "first", (F.col("n") + F.col("copies") - 1).alias("n_links"))
    return signed.select("key", "node").join(named, "node", "left").select(
        F.col("key.doc").alias("doc"),
        F.coalesce("first", "key")["doc"].alias("class"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of near-duplicates and number of links."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("class").alias("class_id"), "n_links")
