"""Near words and their roots against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np

from rowsmith.llm import spelling_variants
from rowsmith.llm.spelling_variants import group_variants, near_pairs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain(texts):
    count = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            count["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), words.get(form[w])


def made_up(rng, size):
    """Words of few letters, so that many are one edit apart."""
    return "".join(rng.choices("abÉ×z", k=size))


def test_scan_finds_all_pairs(monkeypatch):
    monkeypatch.setattr(spelling_variants, "SCAN_WORDS", 70)
    rng = random.Random(4)
    lists = [sorted({made_up(rng, rng.randrange(0, 8)) for _ in range(n)}) for n in (1, 200, 3, 90)]
    words, groups = [w for l in lists for w in l], np.repeat(range(4), [len(l) for l in lists])
    asked, found = near_pairs(words, groups)
    got = sorted(zip(asked.tolist(), found.tolist()))
    want = [(a, b) for a in range(len(words)) for b in range(len(words)) if groups[a] == groups[b] and one_edit(words[a], words[b])]
    assert got == want and len(got) > 500


def test_groups_match_all_pairs_and_odd_rows(spark):
    rng = random.Random(9)
    stems = [made_up(rng, rng.randrange(4, 9)) for _ in range(120)] + ["a" * 3000, "a" * 2999]
    texts = []
    for _ in range(400):
        words = rng.choices(stems, range(len(stems), 0, -1), k=6)
        cut = rng.randrange(6)
        words[cut] = words[cut][:2] + words[cut][3:]
        texts.append(rng.choice([" ", ", ", "1", "_\n"]).join(words).replace("a", rng.choice("aA")))
    texts += ["a" * 3000 + " " + "a" * 2999] * 3 + [None, "", "é", "12 34"]
    docs = spark.createDataFrame([(None if i % 9 == 0 else i % 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int").repartition(3)
    want = sorted(plain(texts), key=str)
    assert len({r for _, _, r, *_ in want}) < len(want) - 20
    # A short limit splits lists down to one letter.
    for limit in (spelling_variants.LIST_WORDS, 5):
        got = sorted(map(tuple, group_variants(docs, limit=limit).collect()), key=str)
        assert got == want
    assert group_variants(docs.limit(0)).collect() == []
