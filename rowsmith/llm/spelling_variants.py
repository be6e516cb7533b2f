"""Group the spelling variants of a vocabulary: words one edit apart.

All near words of a word are found by dynamic programming along a sorted list.
An edit matrix row belongs to a prefix, so words with a common prefix share
its rows: the scan goes from word to word, and only computes the rows beyond
the longest common prefix (LCP) of neighbours. Rows are banded (one edit moves
at most one letter), and once a row has no value below two, all words with that
prefix are skipped. The scan runs for many words at once, row by row.

The list is dealt out to tasks. Take two words one edit apart, the longer with
``size`` letters, which first differ at position i. Either i lies in the right
half, and they share the left one, or the other way round. So each word is sent
to the four lists of words that share a half with it, at its own length and as
the shorter word of a pair. A list that gets too long is split the same way:
the range where words may first differ is halved until it is short enough, or
one letter wide, when only one word for each letter is left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.documents import keyed_text, stored

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MIN_LETTERS, MIN_COUNT = 5, 3
#: Words that a task counts before it sends them on.
COUNTED_WORDS = 300_000
#: Words of a list that one task scans, and words that are scanned at once.
LIST_WORDS, SCAN_WORDS = 20_000, 4_000


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, over all whole texts.

    Words are runs of Latin letters, with only A-Z lower-cased. A null text has
    none; every row counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                found.update(WORDS.findall(text.lower() if text.isascii() else text.translate(LOWER)))
                if len(found) > COUNTED_WORDS:
                    yield sent()
                    found.clear()
        if found:
            yield sent()

    counted = keyed_text(docs, id_col, text_col).select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each followed by two zeros, and their starts."""
    flat = np.frombuffer("\0\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return flat, np.cumsum(size) - size


def near_pairs(words: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked, found) of words of one group that are one edit apart.

    ``words`` are different and sorted within each group; ``groups`` holds the
    number of each word's group, ascending. Every pair comes in both orders.
    """
    flat, start = _letters(words)
    size, count = np.fromiter(map(len, words), np.int64, len(words)), len(words)
    # Longest common prefix of each word and the one before it in its group.
    lcp = np.full(count, -1)
    same = np.flatnonzero(np.diff(groups) == 0) + 1
    lcp[same], depth = 0, 0
    while len(same):
        a, b = flat[start[same] + depth], flat[start[same - 1] + depth]
        same = same[(a == b) & (a != 0)]
        depth += 1
        lcp[same] = depth
    first = np.flatnonzero(lcp < 0)
    stop = np.append(first[1:], count)
    asked_out, found_out = [], []
    for chunk in range(0, count, SCAN_WORDS):
        asked = np.arange(chunk, min(chunk + SCAN_WORDS, count))
        home = np.searchsorted(first, asked, "right") - 1
        low, high = first[home], stop[home]
        # The row of the empty prefix: distances to the asked word's prefixes
        # that are one letter shorter, as long, and one letter longer.
        row = np.tile(np.array([1, 0, 1], np.int8), (len(asked), 1))
        depth = 0
        while len(asked):
            # Cut each range of words where the letter at this depth changes.
            edges = np.flatnonzero(lcp <= depth)
            rank = np.searchsorted(edges, low)
            parts = np.searchsorted(edges, high) - rank
            at = np.arange(parts.sum()) + np.repeat(rank - np.cumsum(parts) + parts, parts)
            asked, row, high = np.repeat(asked, parts), np.repeat(row, parts, axis=0), np.repeat(high, parts)
            low = edges[at]
            high = np.minimum(high, np.append(edges, count)[at + 1])
            letter = flat[start[low] + depth]
            # A word that ends here is near if the asked word ends near by.
            ended = np.flatnonzero(letter == 0)
            more = size[asked[ended]] - depth
            close = ended[np.abs(more) <= 1]
            close = close[row[close, size[asked[close]] - depth + 1] == 1]
            asked_out.append(asked[close])
            found_out.append(low[close])
            on = np.flatnonzero((letter != 0) & (size[asked] >= depth - 1))
            asked, row, low, high, letter = asked[on], row[on], low[on], high[on], letter[on]
            here = start[asked] + depth
            tail = start[asked] + size[asked] + 1
            before = np.minimum(row[:, 0] + (flat[here - (depth > 0)] != letter), row[:, 1] + 1)
            level = np.minimum(np.minimum(row[:, 1] + (flat[np.minimum(here, tail)] != letter), row[:, 2] + 1), before + 1)
            after = np.minimum(row[:, 2] + (flat[np.minimum(here + 1, tail)] != letter), level + 1)
            row = np.stack([before, level, after], axis=1).astype(np.int8)
            keep = row.min(axis=1) < 2
            asked, row, low, high = asked[keep], row[keep], low[keep], high[keep]
            depth += 1
    return np.concatenate(asked_out or [first[:0]]), np.concatenate(found_out or [first[:0]])


def _lists(words: DataFrame, limit: int) -> DataFrame:
    """``words`` by the list that they are scanned in: ``size``, ``low`` and
    ``high`` (where the two words of a pair may first differ) and ``shared``,
    the letters that the list has in common."""
    half = F.expr("int((size + 1) div 2)")
    rows = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    ranges = F.array(F.struct(F.lit(0).alias("low"), half.alias("high")), F.struct(half.alias("low"), F.col("size").alias("high")))
    rows = rows.withColumn("r", F.explode(ranges)).select("word", "n", "size", "r.low", "r.high")
    key = ["size", "low", "high", "shared"]
    shared = F.concat(F.expr("left(word, low)"), F.expr("right(word, size - high)"))
    while True:
        rows = rows.withColumn("shared", shared)
        long = stored(rows.where("high - low > 1").groupBy(*key).count().where(F.col("count") > limit).drop("count"))
        if long.isEmpty():
            return rows
        middle = F.expr("int((low + high + 1) div 2)")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        split = rows.join(long, key, "left_semi").withColumn("r", F.explode(halves)).select("word", "n", "size", "r.low", "r.high")
        rows = stored(rows.join(long, key, "left_anti").select("word", "n", "size", "low", "high").unionByName(split))


def near_words(words: DataFrame, limit: int = LIST_WORDS) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) that has any: ``n_near``, the
    number of words one edit apart, and the most frequent of them, ``near`` and
    its count ``near_n`` (the first in code-point order of equal ones)."""

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        word, n, size, high, group, turned = (np.concatenate([part.column(c).to_numpy(zero_copy_only=False) for part in rows]) for c in ("word", "n", "size", "high", "group", "turned"))
        number = np.cumsum(np.append(0, group[1:] != group[:-1]))
        asked, found = near_pairs([w[::-1] if t else w for w, t in zip(word, turned)], number)
        best: dict[str, tuple[int, int, str]] = {}
        for a, b in zip(asked.tolist(), found.tolist()):
            one, other, stop = word[a], word[b], high[a]
            # Each pair counts in one list: that of its length and first difference.
            if max(len(one), len(other)) == size[a] and one[:stop] != other[:stop]:
                known = best.get(one, (0, 0, ""))
                best[one] = (known[0] + 1, *min(known[1:], (-int(n[b]), other)))
        columns = [list(best), [v[0] for v in best.values()], [v[2] for v in best.values()], [-v[1] for v in best.values()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "near", "near_n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            # The last list of a batch may go on in the next one.
            ended = np.flatnonzero(group != group[-1])
            cut = int(ended[-1]) + 1 if len(ended) else 0
            if cut or (waiting and group[0] != waiting[-1].column("group")[-1].as_py()):
                yield compare([*waiting, batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield compare(waiting)

    lists = _lists(words, limit)
    # Where the shared letters are mostly at the end, words are compared backwards.
    lists = lists.withColumn("turned", F.expr("size - high > low"))
    lists = lists.withColumn("group", F.xxhash64("size", "low", "high", "shared"))
    text = F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word"))
    dealt = lists.select("group", text.alias("text"), "word", "n", "size", "high", "turned").repartition("group").sortWithinPartitions("group", "text")
    found = dealt.select("word", "n", "size", "high", "group", "turned").mapInArrow(run, "word string, n_near long, near string, near_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    return best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, from ``word`` and ``form``.

    Every round doubles the steps taken, so a chain of k forms takes log2(k).
    Chains must end; they do where each form is more frequent than the word.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = LIST_WORDS) -> DataFrame:
    """Spelling variants among the words of all whole texts.

    Takes words of ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences or
    more. A word's form is the most frequent word one edit apart, if that is at
    least twice as frequent; its root is where the forms lead in the end.
    Returns ``word``, ``form`` (or null), ``root`` (the word itself without a
    form), ``n``, ``n_near`` (words one edit apart) and ``form_n`` (or null).
    """
    counted = count_words(docs, id_col, text_col)
    words = stored(counted.where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)))
    twice = F.col("near_n") >= 2 * F.col("n")
    found = words.join(near_words(words, limit), "word", "left").select(
        "word",
        F.when(twice, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(twice, F.col("near_n")).alias("form_n"),
    )
    found = stored(found)
    ends = roots(found.where(F.col("form").isNotNull()))
    rooted = found.join(ends, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
