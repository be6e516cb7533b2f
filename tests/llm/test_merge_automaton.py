"""The automaton must tokenize exactly as the tokenizers library does."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from rowsmith.llm.merge_automaton import MergeAutomaton, WordEncoder, encode_documents, token_digests

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts with odd characters, spaces and marks.
ODD = [
    "", " ", "\n\n", "  two  spaces ", "Tab\tand\nline", "It's we'll THEY'D 'S", "café café ́x",
    "ΟΔΟΣ ΣΣ", "İstanbul ß", "123 4.5%", "a<|endoftext|>b <|startoftext|>", " nbsp em\x85nel\x1cfs",
    "\U0001f600\U0001f600 ok", "x" * 3000, "ab" * 999 + "!" * 777, "中文文字", "\u0000 nul", "<|endoftext |>",
]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(FILE)
    t.no_truncation()
    t.no_padding()
    return t


def expected(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_same_as_library_on_odd_and_random_texts(library):
    encoder = WordEncoder(FILE)
    rng = random.Random(5)
    letters = "aeinorst'.,-éß 19AZ\n"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(3000)]
    for text in texts:
        ids, decoded = encoder.encode(text)
        want, label = expected(library, text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == want, text
        assert decoded == label


def test_repeated_symbol_merges_from_the_left():
    vocab = {x: i for i, x in enumerate(["a", "a</w>", "aa", "aaaa", "aaa</w>", "aa</w>"])}
    automaton = MergeAutomaton(vocab, [("a", "a"), ("aa", "aa")])
    assert automaton.path("aaaa") == ["aa", "a", "a</w>"]
    assert automaton.path("aaaaaa") == ["aaaa", "a", "a</w>"]


def test_documents_match_library(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    rows = {r.doc_id: r for r in token_digests(spark, small_dir).collect()}
    assert len(rows) == len(docs)
    for d in docs:
        ids, label = expected(library, d.text or "")
        row = rows[d.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(label.encode()).hexdigest()


def test_nulls_repeats_clashing_columns_and_empty_table(spark):
    schema = "doc_id long, text string, ids string, decoded int"
    docs = spark.createDataFrame([(1, None, "x", 1), (None, "the", "x", 1), (2, "the", None, 1), (2, "the", None, 1)], schema)
    got = sorted((r.doc or 0, len(r.ids), r.decoded) for r in encode_documents(docs, FILE).collect())
    assert got == [(0, 1, "the</w>"), (1, 0, ""), (2, 1, "the</w>"), (2, 1, "the</w>")]
    assert encode_documents(docs.limit(0), FILE).count() == 0
