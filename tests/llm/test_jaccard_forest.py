"""Near-duplicates against a comparison of all pairs."""

import random
import re

from rowsmith.llm import jaccard_forest
from rowsmith.operators.components import connected_components
from rowsmith.llm.jaccard_forest import near_duplicate_report, near_duplicates, prefix_length, tree_count, trie_links


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """Class and number of links of each document."""
    sets = [(doc, grams(text)) for doc, text in rows]
    near = {doc: set() for doc, _ in rows}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and len(x & y) >= 0.8 * len(x | y):
                near[a].add(b)
                near[b].add(a)
    out = {}
    for doc in near:
        seen, todo = {doc}, [doc]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[doc] = (min(seen), len(near[doc]))
    return out


def test_documents_match_all_pairs(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_report(spark, small_dir).collect()}
    assert got == all_pairs(rows)


def test_large_group_in_parts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(jaccard_forest, "BLOCK_DOCS", 9)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):
        words = list(base)
        for k in rng.sample(range(150), i % 4):
            words[k] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(60, None), (61, ""), (62, "two words"), (63, "Two, words!"), (64, "...")]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, node binary")
    got = {r.doc: (r["class"], r.n_links) for r in near_duplicates(docs).collect()}
    assert got == all_pairs(rows)
    again = near_duplicates(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")).collect()
    assert sorted((r.doc or 0, r["class"], r.n_links) for r in again) == [(0, None, 1), (1, None, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_prefixes_shorten_until_recall_is_met():
    assert tree_count(32, 0.8, 0.999) == 32 and 1 - 0.9 ** tree_count(32, 0.1, 0.999) >= 0.999
    assert prefix_length(32, 8, 0.8, 0.999) == 7 and prefix_length(32, 8, 0.8, 0.99999) < 7


def test_recall_at_two_similarities(spark):
    rng = random.Random(12)
    rows, pairs = [], {0.5: set(), 0.8: set()}
    for i in range(0, 600, 2):
        words = [f"{i}w{k}" for k in range(120)]
        cut = rng.randrange(6, 40)  # the second text shares all but its end
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-cut] + [f"{i}x{k}" for k in range(cut)]))]
        x, y = grams(rows[-1][1]), grams(rows[-2][1])
        for least in pairs:
            if len(x & y) >= least * len(x | y):
                pairs[least].add(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least, want in pairs.items():
        got = {r.doc for r in near_duplicates(docs, similarity=least).collect() if r.n_links and r.doc % 2 == 0}
        assert len(want) > 30 and got <= want and len(got) >= 0.99 * len(want)


def test_a_common_prefix_is_linked_across_ranges(spark):
    rng = random.Random(3)
    entries = [(bytes([0, t]) + bytes(2 * 7) + rng.randbytes(2), rng.randbytes(4)) for t in range(2) for _ in range(500)]
    entries += [(bytes([0, 5]) + rng.randbytes(16), rng.randbytes(4)) for _ in range(200)]
    frame = spark.createDataFrame(entries, "signature binary, node binary").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = trie_links(frame, 7)
        roots = {bytes(r.node): bytes(r.root) for r in connected_components(links).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for t in range(2):
        assert len({roots[n] for s, n in entries if s[1] == t}) == 1
    assert all(roots.get(n, n) == n for s, n in entries if s[1] == 5)
