"""Phrase search by FM-index against a plain scan of all windows."""

import hashlib
import random
import re

import numpy as np

from rowsmith.llm import decontamination
from rowsmith.llm.decontamination import contamination_report, find_test_passages
from rowsmith.llm.fm_index import FMIndex


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=13):
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            phrases.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    lengths = {len(p) for p in phrases}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if owners := phrases.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        yield doc, len(w), hit, sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    seq = rng.integers(1, 4, 500)
    phrases = np.array([[1, 2, 3], [2, 2, 2], [9, 1, 1], [3, 1, 3]])
    which, at = FMIndex(seq).find(phrases)
    want = {(p, i) for p, x in enumerate(phrases) for i in range(498) if (seq[i : i + 3] == x).all()}
    assert set(zip(which.tolist(), at.tolist())) == want and len(at) == len(want)


def test_report_matches_plain_scan(spark, small_dir):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{small_dir}/{name}.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in contamination_report(spark, small_dir).collect()}
    want = {
        doc: (n, len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= n)
        for doc, n, hit, found in plain(read("documents"), read("benchmark"))
    }
    assert got == want and any(x[-1] for x in want.values())


def test_short_items_many_blocks_and_odd_rows(spark, monkeypatch):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices("a b c É d".split(), k=rng.randrange(40)))) for i in range(60)] + [(60, None), (61, ""), (62, "A, b. C!")]
    items = [(1, "a b c"), (2, "a b"), (3, None), (4, "..."), (5, "c É d a b"), (10, "b a a"), (11, "zz")]
    repeated = [docs[0], docs[0], docs[60]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs + repeated], "doc_id long, text string, spans string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    want = {d: (n, sorted(h), f) for d, n, h, f in plain(docs, items, 3)}
    for block in (100, 2):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
        found = find_test_passages(frame, tests, phrase_words=3).collect()
        assert {r.doc: (r.n_words, [i for s in r.spans for i in range(s.start, s.stop)], r.items) for r in found} == want
        assert sorted(r.doc for r in found) == sorted(i for i, _ in docs + repeated)
    assert find_test_passages(frame.limit(0), tests).count() == 0
    assert all(not r.spans for r in find_test_passages(frame, tests.limit(0)).collect())


def test_an_item_without_an_id_is_named_by_an_empty_string(spark):
    docs = spark.createDataFrame([(1, "x a b c y")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b c"), (7, "a b c")], "item_id long, text string")
    assert find_test_passages(docs, items).first()["items"] == ["", "7"]
