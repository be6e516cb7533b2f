"""Ranked documents against scoring every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from rowsmith.llm import ranked_search
from rowsmith.llm.ranked_search import benchmark_search_report, build_index, search


def plain(docs, items, top=10):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    terms = lambda t: re.findall(r"(?:[0-9A-Za-z]|[^\x00-\x7f])+", lower(t))
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    for item, words in asked.items():
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * n // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t])
            scores.append((-s, (doc is not None, doc), s))
        scores.sort(key=lambda r: (r[0], r[1][0], r[1][1] or 0))
        for rank, (_, (_, doc), s) in enumerate([r for r in scores if r[2] > 0][:top], 1):
            yield item, rank, doc, s


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (str(r[0]), r[1]))


def test_report_matches_plain_scoring(spark, small_dir, monkeypatch):
    read = lambda name, *c: list(map(tuple, spark.read.parquet(f"{small_dir}/{name}.parquet").select(*c).collect()))
    want = ordered(plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text")))
    for chars in (ranked_search.SHARD_CHARS, 60_000):
        monkeypatch.setattr(ranked_search, "SHARD_CHARS", chars)
        assert ordered(benchmark_search_report(spark, small_dir).collect()) == want
    assert len(want) > 100


def test_ties_many_shards_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_CHARS", 300)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 6)
    rng = random.Random(6)
    words = ["a", "B", "c3", "É", "é", "中文", "d-e", "f"]
    docs = [(i, rng.choice([" ", ".", "_"]).join(rng.choices(words, range(8, 0, -1), k=rng.randrange(6)))) for i in range(300)]
    docs += [(7, "a B"), (7, "a B"), (None, "a B f"), (301, None), (302, "c3 " * 4000)]
    rng.shuffle(docs)
    items = [("x", "a É f"), ("y", None), ("z", "b"), ("z", "c3 c3"), (None, "中文 d"), ("w", "unknown"), ("v", "b é")]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = ordered(search(build_index(frame), asked).collect())
    assert got == ordered(plain(docs, items)) and len(got) == 40
    assert search(build_index(frame.limit(0)), asked).collect() == []
    assert search(build_index(frame), asked.limit(0)).collect() == []


def test_skipped_blocks_hold_none_of_the_best(monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 8)
    monkeypatch.setattr(ranked_search, "SHORT_LIST", 12)
    rng = np.random.default_rng(3)
    lengths = rng.integers(20, 400, 500).astype("i4")
    held = [np.sort(rng.choice(500, n, replace=False)).astype("i4") for n in (3, 9, 40, 200, 480, 12)]
    counts = [rng.integers(1, 9, len(h)).astype("i4") for h in held]
    names = pa.array([f"t{i}" for i in range(6)])
    asked = pa.array(["t4", "none", "t0", "t2", "t3", "t1"])
    weights = np.array([40, 900, 2500, 700, 300, 2000])
    lists = ranked_search.Lists(asked, lengths, names, np.array([len(h) for h in held], "i4"), np.concatenate(held), np.concatenate(counts), 500, int(lengths.sum()))
    want = np.zeros(500, np.int64)
    for term, weight in zip(asked.to_pylist(), weights.tolist()):
        if term != "none":
            for d, c in zip(held[int(term[1])].tolist(), counts[int(term[1])].tolist()):
                m = 10 + 90 * int(lengths[d]) * 500 // int(lengths.sum())
                want[d] += weight * (1_000_000_000 * c // (1000 * c + 8 * m))
    for top in (1, 10, 499, 600):
        places, scores = lists.best(np.arange(6), weights, 1, top)
        order = np.lexsort((places, -scores))[:top]
        best = np.lexsort((np.arange(500), -want))[:top]
        best = best[want[best] > 0]
        assert places[order].tolist() == best.tolist() and scores[order].tolist() == want[best].tolist()
