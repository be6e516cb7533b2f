"""The token store must give back what the tokenizers library encodes."""

import os
import random
import zlib

from tokenizers import Tokenizer

from rowsmith.llm.byte_encoder import ByteEncoder
from rowsmith.llm.documents import scratch_path
from rowsmith.llm.token_store import read_document, read_tokens, stored_token_report, write_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def library_ids(tokenizer, text):
    return b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)


def test_pieces_match_library():
    tokenizer, encoder = Tokenizer.from_file(FILE), ByteEncoder(FILE)
    rng = random.Random(3)
    # Made-up texts with odd spaces and a special token's string.
    texts = ["", " ", "a  b", " a b", "a b ", "a \nb c", "x\n y z", "it's we'LL", "a <|endoftext|> b", "nbsp b\x85c \x1cd", "é 中文 \U0001f600", "b" * 200_000]
    texts += ["".join(rng.choices("abc  \n\t'.s1é", k=rng.randrange(1, 40))) for _ in range(3000)]
    for text in texts:
        assert encoder.ids(text).tobytes() == library_ids(tokenizer, text), repr(text)


def test_report_and_odd_rows(spark, small_dir):
    tokenizer = Tokenizer.from_file(FILE)
    at, want = 0, []
    for r in sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = library_ids(tokenizer, r.text or "") + bytes(4)
        want.append((r.doc_id, at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    assert sorted(map(tuple, stored_token_report(spark, small_dir).collect())) == want

    docs = spark.createDataFrame([(2, "the", 1), (None, "the", 1), (1, None, 1), (2, "the", 1)], "doc_id long, text string, shard int")
    for rows in (docs, docs.limit(0)):
        path = scratch_path(spark)
        write_tokens(rows, path, FILE)
        got = sorted((r.start, r.doc, len(r.ids)) for r in read_tokens(spark, path).collect())
        assert got == ([(0, None, 8), (2, 1, 4), (3, 2, 8), (5, 2, 8)] if rows is docs else [])


def test_one_document_is_read_alone(spark, tmp_path):
    texts = {i: f"entry {i} of the store " * (i % 5) for i in range(300)}
    write_tokens(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), str(tmp_path), FILE)
    tokenizer = Tokenizer.from_file(FILE)
    for doc in (0, 7, 299):
        (ids,) = read_document(spark, str(tmp_path), doc)
        assert ids.tobytes() == library_ids(tokenizer, texts[doc]) + bytes(4)
    assert read_document(spark, str(tmp_path), 300) == []
