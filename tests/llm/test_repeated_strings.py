"""Cut strings against a plain scan of every 50-byte string."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rowsmith.llm import repeated_strings
from rowsmith.llm.repeated_strings import earlier_matches, remove_repeated_strings, repeated_string_report


def plain(rows):
    first = {}
    for doc, text in rows:
        for i in range(len(text) - 49):
            s = text[i : i + 50]
            first[s] = min(first.get(s, doc), doc)
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = True
        spans = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        yield doc, len(text), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


def test_longest_previous_factors():
    rng = np.random.default_rng(2)
    strings, docs = rng.integers(97, 99, (300, 6)).astype(np.uint8), rng.integers(0, 40, 300)
    same = lambda a, b: next((i for i in range(6) if a[i] != b[i]), 6)
    want = [max([same(s, t) for t, e in zip(strings, docs) if e < d], default=0) for s, d in zip(strings, docs)]
    assert earlier_matches(strings, docs, 0).tolist() == want


def test_report_matches_plain_scan(spark, small_dir):
    docs = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = sorted(plain(docs))
    assert sorted(map(tuple, repeated_string_report(spark, small_dir).collect())) == want
    assert any(r[2] for r in want)


def test_random_overlaps_in_many_tasks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "SLAB_BYTES", 900)
    monkeypatch.setattr(repeated_strings, "TASK_BYTES", 20_000)
    monkeypatch.setattr(repeated_strings, "SORTED_STRINGS", 500)
    rng = random.Random(8)
    source = "".join(rng.choices("abcdé \n", k=1500))
    rows = []
    for i in range(150):
        parts = [source[a : a + rng.randrange(20, 120)] for a in (rng.randrange(1400) for _ in range(rng.randrange(5)))]
        rows.append((i, "".join(p + rng.choice(["", "x", "yz"]) for p in parts)))
    rows += [(150, "a" * 200), (151, "a" * 70), (152, "\0" * 60), (153, "\0" * 49), (154, ""), (155, "ab" * 99)]
    rows += [(157, source * 3), (158, source[700:] + source)]  # longer than a slab
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(156, None, 1), (150, "a" * 200, 1)], "doc_id long, text string, spans int").repartition(5)
    want = {d: (n, s, h) for d, n, _, s, h in plain([(i, t.encode()) for i, t in rows] + [(156, b"")])}
    for crowd in (repeated_strings.CROWD, 8, 0):
        monkeypatch.setattr(repeated_strings, "CROWD", crowd)
        got = {r.doc: (r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_strings(docs).collect()}
        assert got == want
    assert remove_repeated_strings(docs.limit(0)).count() == 0
    null = spark.createDataFrame([(None, "q" * 60), (1, "q" * 60)], "doc_id long, text string")
    assert {r.doc: len(r.kept) for r in remove_repeated_strings(null).collect()} == {None: 60, 1: 0}


def test_edges_of_a_common_passage_are_spread(spark, monkeypatch):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghij", k=n))
    passage = letters(60)
    rows = [(i, letters(60) + passage + letters(60)) for i in range(600)]
    sizes = []
    deal = repeated_strings.covered_spans

    def measured(segments):
        sizes.extend(r.n for r in segments.groupBy("task").agg(F.sum(F.octet_length("text")).alias("n")).collect())
        return deal(segments)

    monkeypatch.setattr(repeated_strings, "covered_spans", measured)
    monkeypatch.setattr(repeated_strings, "TASK_BYTES", 5_000)
    monkeypatch.setattr(repeated_strings, "CROWD", 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc: hashlib.sha256(r.kept).hexdigest() for r in remove_repeated_strings(docs).collect()}
    assert got == {d: h for d, *_, h in plain([(i, t.encode()) for i, t in rows])}
    assert len(sizes) > 15 and max(sizes) < 2 * np.mean(sizes)


def test_memory_does_not_follow_the_text():
    """A text of 60 MB, half of it two copies of one passage, in little memory."""
    text = random.Random(1).randbytes(15_000_000).hex()
    batch = pa.RecordBatch.from_pydict({"doc": [1], "text": [text + text]})
    tracemalloc.start()
    largest = 0
    for slab, *_ in repeated_strings._slabs([batch], repeated_strings.SLAB_BYTES):
        repeated_strings.anchors(slab, np.array([len(slab)]))
        largest = max(largest, len(slab))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert largest < 2 * repeated_strings.SLAB_BYTES
    assert peak < 2 * len(text + text) + 200_000_000


def test_segments_are_compared_in_bounded_parts(monkeypatch):
    """Different segments with few anchors each, as one task gets them."""
    rng = np.random.default_rng(5)
    count = 60_000
    passages = rng.integers(97, 123, (count // 2, 70)).astype("u1")
    text = np.concatenate([passages, passages])
    text[count // 2 :, -1] = 65  # all but one of their strings are repeated
    columns = {"piece": np.tile(np.arange(count // 2, dtype="u8"), 2), "doc": np.arange(count), "start": np.zeros(count, "i4"), "size": np.full(count, 70, "i4"), "later": np.zeros(count, "?")}
    group = pa.table({k: [v.tobytes()] for k, v in columns.items()} | {"text": [text.tobytes()]})

    class Dealt:  # stands in for the grouped table and hands over the function
        def groupBy(self, _):
            return self

        def applyInArrow(self, compare, _):
            return compare

    compare = repeated_strings.covered_spans(Dealt())
    tracemalloc.start()
    found = compare(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["doc"].to_pylist()) == list(range(count // 2, count))
    assert set(found["start"].to_pylist()) == {0} and set(found["stop"].to_pylist()) == {69}
    assert peak < 200_000_000
