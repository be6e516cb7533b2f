"""Remove byte strings that an earlier document has, by suffix order.

A string of ``LENGTH`` bytes goes if it also starts in a document with a smaller
id. Suffixes are never gathered in one place. Each such string holds an anchor,
its least ``GRAM``-byte piece by hash value, and equal strings hold equal
anchors, so the work is dealt out by anchor:

1. find the anchors that occur in two documents or more;
2. cut the texts into segments, one for each such anchor, with all strings that
   hold it; in each task sort the suffixes of its segments and compute how long
   a match each has in an earlier document (the longest previous factor);
3. join what is covered to the documents and cut it out.

Copies within a slab of text are joined before anything is sent, so a passage
that a third of all documents share is sent once for each slab and not for each
copy. Where it borders on different text in each document, many different
segments share an anchor. The strings of such crowded anchors are dealt out one
by one, by their own hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.documents import keyed_text, row_key, stored, table

LENGTH, GRAM = 50, 20
SPAN = LENGTH - GRAM + 1  # pieces that a string has
#: Bytes of text that are worked on at a time, and bytes of text for each task
#: that compares anchors or segments.
SLAB_BYTES, TASK_BYTES = 1 << 20, 12 << 20
#: Strings that a task sorts at a time, at least those of one anchor.
SORTED_STRINGS = 1 << 18
#: An anchor that more different segments share than this is crowded.
CROWD = 1 << 14
PLACE_BITS = np.uint64(28)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (b >> np.uint64(31)) ^ (b << np.uint64(17))) * MIX
    out ^= out >> np.uint64(32)
    return out


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of documents that stand one after another in ``text``.

    Returns for each its hash, its document's number, where its first string
    starts, and where its last string ends.
    """
    empty = np.empty(0, np.int64)
    if len(text) < LENGTH:
        return empty.astype(np.uint64), empty, empty, empty
    one = (text.astype(np.uint64) + np.uint64(1)) * MIX
    two = _joined(one[:-1], one[1:])
    four = _joined(two[:-2], two[2:])
    eight = _joined(four[:-4], four[4:])
    sixteen = _joined(eight[:-8], eight[8:])
    piece = _joined(sixteen[:-4], four[16:])
    # The place in the low bits makes the first of equal pieces the least.
    least = (piece >> PLACE_BITS << PLACE_BITS) | np.arange(len(piece), dtype=np.uint64)
    for step in (1, 2, 4, 8, SPAN - 16):
        least = np.minimum(least[:-step], least[step:])
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    doc = np.repeat(np.arange(len(ends)), np.diff(np.concatenate(([0], ends))))
    whole = np.flatnonzero(doc[: len(place)] == doc[LENGTH - 1 :])
    if not len(whole):
        return empty.astype(np.uint64), empty, empty, empty
    new = np.flatnonzero(np.concatenate(([True], (np.diff(place[whole]) != 0) | (np.diff(doc[whole]) != 0))))
    first, last = whole[new], whole[np.append(new[1:], len(whole)) - 1]
    return piece[place[first]], doc[first], first, last + LENGTH


def content_hashes(text: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of parts of ``text``, equal for equal parts."""
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(len(text), x, np.uint64))) for x in (MIX, pow(int(MIX), -1, 1 << 64)))
    total = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * power[:-1]))
    return (total[stop] - total[first]) * back[first]


def earlier_matches(strings: np.ndarray, docs: np.ndarray, enough: int) -> np.ndarray:
    """Longest previous factors: for each suffix (a row of ``strings``, cut to
    one length) how long a match it has in a document with a smaller number.

    In suffix order the best match is the nearest suffix of a smaller document
    before or after. Matches shorter than ``enough`` may be given too short.
    """
    size, width = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel(), kind="stable")
    sorted_, docs = strings[order], docs[order]
    differ = sorted_[1:] != sorted_[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    best = np.zeros(size, np.int64)
    for back in (False, True):
        d, match = (docs[::-1], np.append(0, common[::-1])) if back else (docs, np.append(0, common))
        near, match = np.arange(size) - 1, match.copy()
        todo = np.flatnonzero((near >= 0) & (match >= enough))
        while len(todo := todo[(near[todo] >= 0) & (match[todo] >= enough)]):
            todo = todo[d[near[todo]] >= d[todo]]
            via = near[todo]  # everything between it and its own nearest is no smaller
            match[todo], near[todo] = np.minimum(match[todo], match[via]), near[via]
        match[near < 0] = 0
        best = np.maximum(best, match[::-1] if back else match)
    out = np.empty(size, np.int64)
    out[order] = best
    return out


def _slabs(batches: Iterator[pa.RecordBatch], slab_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]]:
    """Texts joined into slabs: bytes, their ends, ids, where each starts in
    its document, and the third column.

    A text longer than a slab comes in pieces. They overlap so that each string
    lies in exactly one, and are the same whenever the text is read.
    """
    for batch in batches:
        parts, ids, offsets, more, size = [], [], [], [], 0
        for i in range(batch.num_rows):
            text = batch.column(1)[i].as_py().encode("utf-8", "surrogatepass")
            for at in range(0, max(1, len(text) - LENGTH + 1), slab_bytes):
                parts.append(text[at : at + slab_bytes + LENGTH - 1])
                ids.append(batch.column(0)[i].as_py())
                offsets.append(at)
                more.append(batch.column(2)[i] if batch.num_columns > 2 else None)
                size += len(parts[-1])
                if size >= slab_bytes:
                    yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(ids, np.int64), np.array(offsets), more
                    parts, ids, offsets, more, size = [], [], [], [], 0
        if parts:
            yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(ids, np.int64), np.array(offsets), more


def _by_task(task: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each task, with its part of each column as bytes."""
    order = np.argsort(task, kind="stable")
    names, starts = np.unique(task[order], return_index=True)
    for name, start, stop in zip(names.tolist(), starts, np.append(starts[1:], len(order))):
        part = order[start:stop]
        yield pa.RecordBatch.from_pydict({"task": pa.array([name], pa.int32())} | {k: [v[part].tobytes()] for k, v in columns.items()})


def _column(group: pa.Table, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(group[name].to_pylist()), dtype)


def shared_anchors(docs: DataFrame, tasks: int, crowd: int) -> DataFrame:
    """Places (``doc``, ``at``) of anchors that another document has too.

    Each anchor with more than about ``crowd`` different segments also gives a
    row with its hash as ``doc`` and -1 as ``at``.
    """
    slab_bytes = SLAB_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ends, ids, offsets, _ in _slabs(batches, slab_bytes):
            piece, doc, first, stop = anchors(text, ends)
            if not len(piece):
                continue
            at = (first - np.concatenate(([0], ends))[doc] + offsets[doc]).astype("i4")
            content = content_hashes(text, first, stop)
            order = np.lexsort((content, piece))
            new = (np.diff(piece[order]) != 0) | (np.diff(content[order]) != 0)
            order = np.lexsort((ids[doc], piece))
            piece, who, at = piece[order], ids[doc][order], at[order]
            start = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            count = np.diff(np.append(start, len(piece)))
            known = np.repeat(who[start] != who[start + count - 1], count)
            # Of anchors known to be shared, one place tells the other tasks, with
            # 1 + log2 of how many different segments there are. The others are -1.
            one = np.isin(np.arange(len(piece)), start, assume_unique=True)
            power = np.repeat(1 + np.ceil(np.log2(np.add.reduceat(np.append(1, new), start))), count)
            state = np.where(known, np.where(one, power, -1), 0)
            task = (piece % np.uint64(tasks)).astype("i4")
            spread = state == -1
            task[spread] = np.arange(spread.sum()) * tasks // max(1, spread.sum())
            yield from _by_task(task, piece=piece, doc=who, at=at, state=state.astype("i1"))

    def compare(group: pa.Table) -> pa.Table:
        piece, doc, at, state = (_column(group, *c) for c in (("piece", "u8"), ("doc", "i8"), ("at", "i4"), ("state", "i1")))
        asked = np.flatnonzero(state >= 0)
        order = asked[np.lexsort((doc[asked], piece[asked]))]
        shared, crowded = state == -1, piece[:0]
        if len(order):
            start = np.flatnonzero(np.concatenate(([True], piece[order][1:] != piece[order][:-1])))
            stop = np.append(start[1:], len(order))
            many = (doc[order[start]] != doc[order[stop - 1]]) | (np.maximum.reduceat(state[order], start) > 0)
            shared[order] = np.repeat(many, stop - start)
            segments = np.add.reduceat(np.int64(1) << np.maximum(state[order].astype(np.int64) - 1, 0), start)
            crowded = piece[order[start[many & (segments > crowd)]]]
        return pa.table({"doc": np.append(doc[shared], crowded.view("i8")), "at": np.append(at[shared], np.full(len(crowded), -1, "i4"))})

    sent = docs.mapInArrow(send, "task int, piece binary, doc binary, at binary, state binary")
    return sent.groupBy("task").applyInArrow(compare, "doc long, at int")


def later_copies(raw: bytes, first: np.ndarray, stop: np.ndarray, who: np.ndarray) -> np.ndarray:
    """Which of these parts of ``raw`` a document with a smaller id has too."""
    parts = [raw[a:b] for a, b in zip(first.tolist(), stop.tolist())]
    earliest: dict[bytes, int] = {}
    for s, d in zip(parts, who.tolist()):
        if earliest.setdefault(s, d) > d:
            earliest[s] = d
    return who > np.fromiter(map(earliest.__getitem__, parts), np.int64, len(parts))


def dealt_segments(docs: DataFrame, tasks: int, crowded: np.ndarray) -> DataFrame:
    """Segments of ``docs`` (``doc``, ``text`` and ``places`` of shared anchors)
    by the task that compares them. Anchors in ``crowded`` give single strings."""
    slab_bytes = SLAB_BYTES

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ends, ids, offsets, places in _slabs(batches, slab_bytes):
            piece, doc, first, stop = anchors(text, ends)
            base = np.concatenate(([0], ends[:-1])) - offsets  # where the document would start
            wanted = [(at := p.values.to_numpy())[(at >= offsets[i]) & (at < offsets[i] + slab_bytes)] + base[i] for i, p in enumerate(places) if len(p)]
            keep = np.isin(first, np.concatenate(wanted)) if wanted else np.zeros(len(first), bool)
            piece, doc, first, stop = piece[keep], doc[keep], first[keep], stop[keep]
            if not len(piece):
                continue
            raw = text.tobytes()
            # A later copy is covered whole: it needs no comparison.
            later = later_copies(raw, first, stop, ids[doc])
            single = np.isin(piece, crowded) & ~later
            if single.any():
                count = np.where(single, stop - first - LENGTH + 1, 1)
                inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                piece, doc, first, stop, later, single = (np.repeat(x, count) for x in (piece, doc, first, stop, later, single))
                first = first + inside
                stop[single] = first[single] + LENGTH
                piece[single] = [zlib.crc32(raw[a : a + LENGTH]) for a in first[single].tolist()]
                later[single] = later_copies(raw, first[single], stop[single], ids[doc[single]])
                # Later copies that touch are sent as one.
                new = np.flatnonzero(np.append(True, ~(later[1:] & later[:-1] & (doc[1:] == doc[:-1]) & (first[1:] <= stop[:-1]))))
                stop = np.maximum.reduceat(stop, new)
                piece, doc, first, later = (x[new] for x in (piece, doc, first, later))
            who = ids[doc]
            task = (piece % np.uint64(tasks)).astype("i4")
            task[later] = np.arange(later.sum()) * tasks // max(1, later.sum())
            held = np.empty(len(piece), object)
            held[:] = [b"" if gone else raw[a:b] for a, b, gone in zip(first.tolist(), stop.tolist(), later)]
            start, size = (first - base[doc]).astype("i4"), (stop - first).astype("i4")
            order = np.argsort(task, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
                columns = {"piece": piece, "doc": who, "start": start, "size": size, "later": later}
                yield pa.RecordBatch.from_pydict({"task": pa.array([task[part[0]]], pa.int32())} | {k: [v[part].tobytes()] for k, v in columns.items()} | {"text": [b"".join(held[part])]})

    return docs.mapInArrow(send, "task int, piece binary, doc binary, start binary, size binary, later binary, text binary")


def _covered(raw: bytes, piece: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans of the strings in some segments that an earlier document has.
    ``ends`` tells where each segment ends in ``raw``."""
    names: dict[bytes, int] = {}
    name = np.array([names.setdefault(raw[b - n : b], len(names)) for b, n in zip(ends.tolist(), size.tolist())], np.int64)
    earliest = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(earliest, name, doc)
    copy = doc > earliest[name]
    yield doc[copy], start[copy], start[copy] + size[copy]
    # Left are the first copies of different segments that share an anchor.
    segments, which = list(names), np.unique(name, return_index=True)[1]
    _, kin, many = np.unique(piece[which], return_inverse=True, return_counts=True)
    chosen = np.flatnonzero(many[kin] > 1)
    if not len(chosen):
        return
    lengths = np.array([len(segments[i]) for i in chosen])
    text = np.frombuffer(b"".join(segments[i] for i in chosen), np.uint8)
    strings = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(chosen)), strings)
    inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    at = np.repeat(np.cumsum(lengths) - lengths, strings) + inside
    rows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at]
    gone = earlier_matches(rows, earliest[chosen[owner]], LENGTH) >= LENGTH
    edge = np.flatnonzero(gone & ~(np.roll(gone, 1) & (inside > 0)))
    last = np.flatnonzero(gone & ~(np.roll(gone, -1) & (inside < strings[owner] - 1)))
    # Runs of covered strings, for every place where the segment stands first.
    runs: dict[int, list[tuple[int, int]]] = {}
    for o, a, b in zip(chosen[owner[edge]].tolist(), inside[edge].tolist(), inside[last].tolist()):
        runs.setdefault(o, []).append((a, b + LENGTH))
    first = np.flatnonzero(~copy & np.isin(name, list(runs)))
    found = [(doc[i], start[i] + a, start[i] + b) for i in first for a, b in runs[name[i]]]
    if found:
        yield tuple(np.array(found, np.int64).T)


def covered_spans(segments: DataFrame) -> DataFrame:
    """Spans (``doc``, ``start``, ``stop``) of strings that an earlier document
    has, from ``dealt_segments``."""

    def compare(group: pa.Table) -> pa.Table:
        piece, doc, start, size, later = (_column(group, *c) for c in (("piece", "u8"), ("doc", "i8"), ("start", "i4"), ("size", "i4"), ("later", "?")))
        raw = b"".join(group["text"].to_pylist())
        out = [(doc[later], start[later], start[later] + size[later])]
        piece, doc, start, size = (x[~later] for x in (piece, doc, start, size))
        ends = np.cumsum(size.astype(np.int64))
        # Equal strings have equal anchors, so a few anchors are compared at a time.
        order = np.argsort(piece, kind="stable")
        strings = np.cumsum(size[order].astype(np.int64) - LENGTH + 1)
        new = np.flatnonzero(np.diff(piece[order])) + 1
        cuts = new[np.flatnonzero(np.diff(strings[new - 1] // SORTED_STRINGS, prepend=0))] if len(new) else new
        for part in np.split(order, cuts):
            out += _covered(raw, *(x[part] for x in (piece, doc, start, size, ends)))
        doc, start, stop = (np.concatenate(x) for x in zip(*out))
        return pa.table({"doc": doc.astype("i8"), "start": start.astype("i4"), "stop": stop.astype("i4")})

    return segments.groupBy("task").applyInArrow(compare, "doc long, start int, stop int")


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that is covered by a string which an earlier document has.

    Ids must be integers; a null id comes before all others. Returns one row
    per document: ``doc``, ``n_bytes``, ``spans`` (byte offsets ``start`` to
    before ``stop`` of what was cut, merged) and ``kept`` (the other bytes; a
    character may be cut in the middle). Strings are judged on the input, so
    the order of cuts doesn't matter. A null text counts as empty; rows with
    the same id never match each other.
    """
    least = -(1 << 63)
    rows = keyed_text(docs, id_col, text_col)
    plain = rows.select(F.coalesce(F.col("doc").cast("long"), F.lit(least)).alias("doc"), "text")
    tasks = 1 + (plain.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // TASK_BYTES
    places = shared_anchors(plain, tasks, CROWD).groupBy("doc").agg(F.collect_list("at").alias("places"))
    places = stored(places)
    crowded = np.array([r.doc for r in places.where(F.array_contains("places", -1)).select("doc").collect()], np.int64).view(np.uint64)
    spans = covered_spans(dealt_segments(plain.join(places, "doc"), tasks, crowded))
    spans = stored(spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sizes, merged, kept = [], [], []
                for text, found in zip(part.column(1), part.column(2)):
                    raw, runs = text.as_py().encode("utf-8", "surrogatepass"), []
                    for s in found.as_py() or ():
                        if runs and s["start"] <= runs[-1]["stop"]:
                            runs[-1]["stop"] = max(runs[-1]["stop"], s["stop"])
                        else:
                            runs.append(s)
                    edges = [0, *(x for s in runs for x in (s["start"], s["stop"])), len(raw)]
                    sizes.append(len(raw))
                    merged.append(runs)
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(merged, span), pa.array(kept, pa.binary())], ["doc", "n_bytes", "spans", "kept"])

    joined = plain.withColumn("h", row_key()["h"]).dropDuplicates(["doc", "h"]).join(spans, "doc", "left").select("doc", "text", "spans")
    found = joined.mapInArrow(cut, "doc long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
    return found.withColumn("doc", F.when(F.col("doc") != least, F.col("doc")))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents have, and a digest of the rest."""
    found = remove_repeated_strings(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        F.col("doc").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
