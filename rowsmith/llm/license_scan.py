"""Find licence notices in documents by patience alignment with templates.

Words that occur once in both the text and the template are anchors. The
longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way. The share of the template's words that find a
partner is its coverage, so changed names, dates and line breaks don't matter.
Words that tell licences apart, such as version numbers, must all be there.

Short names, such as "GPLv3", can't lack a word, so they are aligned without
gaps. They count only where the text is put under the licence: after words that
say so, joined to another notice by "or" or "and", or alone on a line.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontamination import words_of
from rowsmith.llm.documents import keyed_text, table
from rowsmith.llm.license_texts import GRANTS, NAMES, NOTICES, TELLING

COVERAGE = 0.8
#: Words that may stand between a grant and a name, between joined names, and
#: after a name that is alone on a line.
BETWEEN = frozenset(b"the a an either both of terms and conditions".split())
JOINING = frozenset(b"or and the a an either under license licence licenses".split())
ENDING = frozenset(b"license licence international unported generic universal".split())


class Notice(NamedTuple):
    license: str
    coverage: float
    #: The first word, and the word after the last.
    start: int
    stop: int
    #: How many of its words have a partner.
    aligned: int


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first number, whose second
    numbers increase."""
    ends, tops, before = [], [], []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before.append(tops[at - 1] if at else -1)
        if at == len(ends):
            ends.append(b)
            tops.append(k)
        else:
            ends[at], tops[at] = b, k
    run, k = [], tops[-1] if tops else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def patience(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Positions of aligned equal words of ``a`` and ``b``, ascending."""
    found = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = longest_increasing([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        found += anchors
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]) if anchors else []:
            todo.append((i + 1, k, j + 1, m))
    return sorted(found)


def numbered(word: bytes) -> bool:
    return any(48 <= c < 58 for c in word)


class Templates:
    """Templates with the words by which their places in a text are found."""

    def __init__(self, notices: list[tuple[str, str]], coverage: float):
        self.coverage = coverage
        self.all = [(name, words_of(text)) for name, text in notices]
        owners: dict[bytes, set[str]] = {}
        for name, words in self.all:
            for w in words:
                owners.setdefault(w, set()).add(name)
        self.seeds: dict[bytes, list[int]] = {}
        self.own: list[set[bytes]] = []
        #: Places of the words that a notice must have.
        self.needed: list[list[int]] = []
        for t, (_, words) in enumerate(self.all):
            self.own.append({w for w in words if len(owners[w]) == 1})
            self.needed.append([j for j, w in enumerate(words) if w.decode() in TELLING or numbered(w)])
            if needed := {words[j] for j in self.needed[t]}:
                seed = min(needed, key=lambda w: (words.count(w), w.isdigit(), len(owners[w]), -len(w), w))
                self.seeds.setdefault(seed, []).append(t)
                continue
            # A text that covers enough of the template can't lack all of
            # these; words of few licences, and long ones, are rarest.
            spare, count = len(words) * (1 - coverage), Counter(words)
            for w in sorted(count, key=lambda w: (len(owners[w]), -len(w), w)):
                self.seeds.setdefault(w, []).append(t)
                spare -= count[w]
                if spare < -1e-9:
                    break

    def complete(self, t: int, near: list[tuple[int, int]]) -> bool:
        """Whether aligned words have all that template ``t`` needs. A number
        must follow the same word as there, and so must ``general``, as other
        licences have a word before it. A template that is too short to lack a
        word must stand word for word."""
        words, at = self.all[t][1], {j: i for i, j in near}
        if len(words) * (1 - self.coverage) < 1 - 1e-9 and near[-1][0] - near[0][0] >= len(words):
            return False
        close = lambda j: j == 0 or at.get(j - 1) == at[j] - 1
        return all(j in at and (close(j) or not (numbered(words[j]) or words[j] == b"general")) for j in self.needed[t])

    def matches(self, words: list[bytes]) -> list[Notice]:
        """All notices that fit a template; they may overlap."""
        if self.seeds.keys().isdisjoint(words):
            return []
        have = set(words)
        able = {t for w in have & self.seeds.keys() for t in self.seeds[w]}
        able = {t for t in able if sum(map(have.__contains__, self.all[t][1])) / len(self.all[t][1]) >= self.coverage}
        able = {t for t in able if all(self.all[t][1][j] in have for j in self.needed[t])}
        places: dict[int, list[int]] = {}
        for i, w in enumerate(words) if able else ():
            for t in self.seeds.get(w, ()):
                if t in able:
                    places.setdefault(t, []).append(i)
        found = []
        for t, seeds in places.items():
            name, template = self.all[t]
            reach, done = len(template) + len(template) // 4, 0
            for seed in seeds:
                if seed < done:
                    continue
                start = max(done, seed - reach)
                pairs = patience(words[start : seed + reach], template)
                # Stray partners far from the notice don't belong to it.
                near = [(i, j) for i, j in pairs if abs((start + i - seed) - (j - template.index(words[seed]))) <= reach // 2 + 2]
                covered = len(near) / len(template)
                own = self.own[t]
                if covered >= self.coverage and 2 * len(own & {template[j] for _, j in near}) >= len(own) and self.complete(t, near):
                    first, done = start + near[0][0], start + near[-1][0] + 1
                    found.append(Notice(name, covered, first, done, len(near)))
        return found


class Names:
    """Short names of licences, and the words that grant them."""

    def __init__(self, names: list[tuple[str, str]], grants: list[str]):
        self.known = {tuple(words_of(text)): name for name, text in names}
        self.grants = {tuple(words_of(text)) for text in grants}
        self.lengths: dict[bytes, set[int]] = {}
        for words in self.known:
            self.lengths.setdefault(words[0], set()).add(len(words))

    def matches(self, words: list[bytes]) -> list[Notice]:
        """The longest name at each place, from left to right."""
        found, done = [], 0
        if self.lengths.keys().isdisjoint(words):
            return found
        for i in [i for i, w in enumerate(words) if w in self.lengths]:
            for n in sorted(self.lengths[words[i]], reverse=True) if i >= done else ():
                name = self.known.get(tuple(words[i : i + n])) if i + n <= len(words) else None
                # In "GPL 2.9" the name doesn't end after the 2.
                if name and not (numbered(words[i + n - 1]) and i + n < len(words) and len(words[i + n]) == 1 and words[i + n].isdigit()):
                    found.append(Notice(name, 1.0, i, done := i + n, n))
                    break
        return found

    def grant(self, words: list[bytes], first: int, stop: int) -> int | None:
        """Where the words begin that grant the name at ``first``, if any do."""
        at = first
        while at and words[at - 1] in BETWEEN:
            at -= 1
        if b"terms" in words[at:first] and words[at - 1 : at] in ([b"under"], [b"to"]):
            return at - 1
        # "is under MIT" may go on with "supervision".
        if is_word(words[first:stop]) and words[at - 2 : at - 1] != [b"licensed"] and words[at - 1 : at] == [b"under"]:
            return None
        return next((at - len(g) for g in self.grants if at >= len(g) and tuple(words[at - len(g) : at]) == g), None)


def is_word(name: list[bytes]) -> bool:
    """Whether a name may be a common word, as "mit" is in German."""
    return len(name) == 1 and name[0].isalpha()


def apart(found: list[Notice]) -> list[Notice]:
    """Of overlapping notices, those that explain most words, in text order."""
    kept: list[Notice] = []
    for n in sorted(found, key=lambda n: (-n.aligned * n.coverage, n.start, n.license)):
        if all(n.stop <= k.start or n.start >= k.stop for k in kept):
            kept.append(n)
    return sorted(kept, key=lambda n: n.start)


def scan(text: str, templates: Templates, names: Names) -> list[Notice]:
    """The notices of a whole text, in its order."""
    words = words_of(text)
    found, named = templates.matches(words), names.matches(words)
    for name in named:
        start = names.grant(words, name.start, name.stop)
        if start is not None:
            # A name that runs on past a notice says more: "version 3 or later".
            found = [n for n in found if not n.start <= name.start < n.stop < name.stop]
            found.append(name._replace(start=start, aligned=name.stop - start))
    kept = apart(found)
    if not named:
        return kept
    lines, at = {}, 0
    if any(not is_word(words[n.start : n.stop]) for n in named):
        for line in text.split("\n"):
            lines[at] = at + len(words_of(line))
            at = lines[at]
    ends = {n.stop: n for n in kept}
    for name in named:
        if any(name.start < k.stop and k.start < name.stop for k in kept):
            continue
        before = name.start
        while before and before not in ends and words[before - 1] in JOINING:
            before -= 1
        joined = before in ends and not {b"or", b"and"}.isdisjoint(words[before : name.start])
        alone = name.stop <= lines.get(name.start, 0) and ENDING.issuperset(words[name.stop : lines[name.start]])
        if joined or (alone and not is_word(words[name.start : name.stop])):
            kept.append(name)
            ends[name.stop] = name
    return sorted(kept, key=lambda n: n.start)


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    coverage: float = COVERAGE,
    names: list[tuple[str, str]] = NAMES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence notices of every whole text.

    Returns one row per input row: ``doc`` and ``licenses``, an array of
    ``license``, ``coverage`` of the template, ``start`` and ``stop`` (word
    positions). It is empty for texts without notices, empty texts and nulls.
    A text that only talks about a licence has no notice.
    """
    rows = keyed_text(docs, id_col, text_col)
    kind = rows.schema["doc"].dataType.simpleString()
    found = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]))
    templates, called = Templates(notices, coverage), Names(names, GRANTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = (scan(t.as_py(), templates, called) for t in batch.column(1))
            out = [[{"license": n, "coverage": c, "start": a, "stop": b} for n, c, a, b, _ in s] for s in scans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, found)], ["doc", "licenses"])

    return rows.mapInArrow(run, f"doc {kind}, licenses array<struct<license:string,coverage:double,start:int,stop:int>>")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = find_licenses(table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.size("licenses").cast("long").alias("n_licenses"), "licenses")
