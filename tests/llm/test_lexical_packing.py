"""Packed pieces must give every document back, and neighbours must be alike."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from rowsmith.llm import lexical_packing
from rowsmith.llm.lexical_packing import TokenIndex, pack_documents, pack_shard, packing_report

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def plain_bm25(docs, seed):
    """BM25 by its formula, one document and token at a time."""
    n, average = len(docs), sum(map(len, docs)) / len(docs)
    out = []
    for d in docs:
        score = 0.0
        for t in set(docs[seed]):
            df = sum(t in x for x in docs)
            rarity, tf = math.log((n - df + 0.5) / (df + 0.5)), Counter(d)[t]
            if rarity > 0 and tf:
                score += rarity * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(d) / average))
        out.append(score)
    return out


def test_scores_match_formula():
    rng = random.Random(5)
    docs = [[rng.randrange(40) for _ in range(rng.randrange(1, 30))] for _ in range(25)]
    index = TokenIndex([np.array(d, "<u4") for d in docs])
    for seed in range(25):
        assert np.allclose(index.scores(seed), plain_bm25(docs, seed))


def check_pieces(pieces, lengths, window):
    """``pieces``: document, start, length, sequence, offset."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        by_doc[doc].append((start, length))
        by_sequence[sequence].append((offset, length))
    for doc, size in lengths.items():
        at = 0
        for start, length in sorted(by_doc[doc]):
            assert start == at
            at += length
        assert at == size
    used = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        used.append(at)
    assert all(u == window or u < window and u & (u - 1) == 0 for u in used)
    return used


def test_every_token_lies_in_one_piece():
    rng = random.Random(1)
    for _ in range(60):
        docs = [np.array([rng.randrange(50) for _ in range(rng.choice([1, 2, 7, 30, 200]))], "<u4") for _ in range(rng.randrange(1, 25))]
        pieces = list(pack_shard(docs, 64))
        used = check_pieces(pieces, {i: len(d) for i, d in enumerate(docs)}, 64)
        assert sum(u < 64 for u in used) <= 6


def test_a_seed_gets_its_neighbours():
    # Four subjects with words of their own, in mixed order.
    rng = random.Random(2)
    subject = [i % 4 for i in range(64)]
    docs = [np.array([100 * s + rng.randrange(30) for _ in range(16)], "<u4") for s in subject]
    together = defaultdict(set)
    for doc, _, _, sequence, _ in pack_shard(docs, 64):
        together[sequence].add(subject[doc])
    assert sum(len(s) == 1 for s in together.values()) >= 14


def test_report_and_odd_rows(spark, small_dir, monkeypatch):
    tokenizer = Tokenizer.from_file(FILE)
    want = {}
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        want[r.doc_id] = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
    rows = packing_report(spark, small_dir).collect()
    check_pieces([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in rows], {d: len(x) for d, x in want.items()}, 2048)
    for r in rows:
        assert r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start : r.start + r.length].tobytes())

    monkeypatch.setattr(lexical_packing, "SHARD_TOKENS", 5000)
    odd = [(1, "word " * 30_000, 0), (2, None, 0), (3, "", 0), (None, "a b", 0), (4, "a b", 0), (4, "a b", 0)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, sequence int")
    got = pack_documents(docs, FILE).collect()
    assert Counter(r.doc for r in got if r.start == 0) == Counter([1, 2, 3, None, 4, 4])
    assert sum(len(r.ids) // 4 for r in got) == 30_001 + 1 + 1 + 1 + 3 * 3
    assert pack_documents(docs.limit(0), FILE).count() == 0
