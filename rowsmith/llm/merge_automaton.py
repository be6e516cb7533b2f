"""Byte-pair encoding and decoding with a deterministic token automaton.

The merges of a trained tokenizer are compiled, one by one, into an automaton
whose arcs are labelled with tokens and which accepts exactly the token
sequences that the tokenizer produces. It starts as one state with an arc for
every byte symbol. The gadget for a merge ``u v -> w`` does two things:

* after ``u``, a copy of the old state takes over, which lacks the arc ``v``
  (the merge would have joined the two);
* wherever ``u`` could start, an arc ``w`` now leads to where ``v`` led.

Encoding a word follows arcs whose labels spell it; the accepted path is
unique. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.documents import keyed_text, table

END = "</w>"
#: What the pre-tokenizer keeps of a normalised text: contractions, runs of
#: letters, single digits and runs of other characters.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words kept in a worker's memory before it starts afresh.
MEMO_WORDS = 400_000
MEMO_ARCS = 500_000
#: Characters of text that one output batch covers, at least one document.
BATCH_CHARS = 2_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, else the next free one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeAutomaton:
    """Automaton of a merge list. State 0 is the start; state k was made by
    the k-th merge, for the token ``owner[k]``, by taking one arc away."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.owner = [""]
        self.after: dict[str, int] = {}  # state that a token leads to
        self.entry: dict[str, int] = {}  # the same when the token was made
        self.cut: dict[tuple[str, str], int] = {}  # state in which an arc went missing
        self.made: dict[str, tuple[int, str]] = {}  # token: its merge's state and first part
        #: The arc table, filled as arcs are asked for.
        self.arcs: dict[tuple[int, str], bool] = {}
        for first, second in merges:
            self._add_gadget(first, second)
        #: Labels that some path has: the byte symbols and what merges make.
        self.labels = {t for t in vocab if t in self.made or len(t.removesuffix(END)) == 1}
        #: Length of the longest label that starts with two given symbols.
        self.reach: dict[str, int] = {}
        for label in self.labels:
            plain = label.removesuffix(END)
            self.reach[plain[:2]] = max(self.reach.get(plain[:2], 1), len(plain))

    def _add_gadget(self, first: str, second: str) -> None:
        before = self.after.get(first, 0)
        if not self._has_arc(before, second):
            return  # the pair never stands side by side
        target = self.after.get(second, 0)
        state = len(self.owner)
        self.owner.append(first)
        self.cut[first, second] = state
        self.after[first] = state
        joined = first + second
        self.made[joined] = (state, first)
        self.after[joined] = self.entry[joined] = target

    def _has_arc(self, state: int, token: str) -> bool:
        """Whether ``token`` may follow in ``state``. A merged token may where
        its first part could at the time of the merge."""
        until = len(self.owner)
        while True:
            at = state
            while at:
                owner = self.owner[at]
                if self.cut.get((owner, token), until + 1) <= min(at, until):
                    return False
                at = self.entry.get(owner, 0)
            if token not in self.made:
                return True
            until, token = self.made[token]

    def path(self, word: str) -> list[str]:
        """Labels of the accepted path that spells ``word`` and a word end.

        Longest labels are tried first. A position is given up once: the path
        to it is unique, so no other path can do better from there.
        """
        size, known, after, arcs, reach = len(word), self.labels, self.after, self.arcs, self.reach
        if len(arcs) > MEMO_ARCS:
            arcs.clear()
        labels: list[str] = []
        starts: list[int] = []
        at, state, dead = 0, 0, set()
        stop = size
        while at < size:
            found = ""
            for end in range(min(stop, at + reach.get(word[at : at + 2], 1)), at, -1):
                if end in dead:
                    continue
                label = word[at:end] if end < size else word[at:] + END
                if label not in known:
                    continue
                arc = arcs.get((state, label))
                if arc is None:
                    arc = arcs[state, label] = self._has_arc(state, label)
                if arc:
                    found = label
                    break
            if found:
                labels.append(found)
                starts.append(at)
                at, state, stop = end, after.get(found, 0), size
            else:
                if not labels:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                dead.add(at)
                stop, at = at - 1, starts.pop()
                labels.pop()
                state = after.get(labels[-1], 0) if labels else 0
        return labels


class WordEncoder:
    """Splits texts into words and encodes each; frequent words are kept."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(self.vocab, pairs)
        self.symbols = byte_symbols()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.ids: dict[str, bytes] = {}
        self.labels: dict[str, str] = {}

    def _keep(self, word: str, labels: list[str], ids: list[int]) -> None:
        self.ids[word] = np.array(ids, "<i4").tobytes()
        self.labels[word] = " ".join(labels)

    def _words(self, text: str) -> list[str]:
        # Lower case letter by letter: a sigma at a word's end is no exception.
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> tuple[bytes, str]:
        """Token ids as little-endian 32-bit integers, and the decoded text:
        the labels of all arcs, joined by spaces."""
        if len(self.ids) > MEMO_WORDS:
            self.ids.clear()
            self.labels.clear()
        if any(x in text for x in self.special):
            words = []
            for part in self.specials.split(text):
                if part in self.special:
                    self._keep(part, [part], [self.special[part]])
                    words.append(part)
                else:
                    words += self._words(part)
        else:
            words = self._words(text)
        for word in set(words).difference(self.ids):
            labels = self.automaton.path(word.encode().decode("latin-1").translate(self.symbols))
            self._keep(word, labels, [self.vocab[x] for x in labels])
        return b"".join(map(self.ids.__getitem__, words)), " ".join(map(self.labels.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text.

    Returns one row per input row: ``doc`` (the id, null if it was), ``ids``
    (array of token ids, empty for a null, empty or blank text) and
    ``decoded`` (the tokens joined by spaces). ``tokenizer_file`` must be
    readable on every executor.
    """
    rows = keyed_text(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)

        def batch(keys: list, ids: list[bytes], decoded: list[str]) -> pa.RecordBatch:
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype("i4")
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends), values)
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), lists, pa.array(decoded, pa.string())], ["doc", "ids", "decoded"])

        for rows in batches:
            key_type = rows.schema.field("doc").type
            keys, ids, decoded, chars = [], [], [], 0
            for key, text in zip(rows.column(0), rows.column(1)):
                text = text.as_py()
                a, b = encoder.encode(text)
                keys.append(key.as_py())
                ids.append(a)
                decoded.append(b)
                chars += len(text)
                if chars > BATCH_CHARS:
                    yield batch(keys, ids, decoded)
                    keys, ids, decoded, chars = [], [], [], 0
            if keys:
                yield batch(keys, ids, decoded)

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc {kind}, ids array<int>, decoded string")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text, to
    compare tokenizations between runs without keeping them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return encoded.select(
        F.col("doc").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
