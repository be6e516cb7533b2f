"""Line windows and exact copies against plain Python over the same rows."""

import hashlib
import re
from collections import defaultdict

from rowsmith.llm import block_naming
from rowsmith.llm.block_naming import exact_duplicate_report, exact_groups
from rowsmith.llm.line_windows import remove_repeated_windows, repeated_line_report

SCHEMA = "doc_id long, text string, removed string, name string, key int"


def table_of(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], SCHEMA)


def plain_windows(rows, size=3):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        plain = [x.strip(" \t\x0b\x0c\r") for x in lines]
        words = [max(len(re.split("[ \t\x0b\x0c\r]+", x)), -(-len(x) // 8)) for x in plain]
        gone = set()
        for i in range(len(lines)):
            for n in range(1, min(size, len(lines) - i) + 1):
                if n == size or sum(words[i : i + n]) > 50 or (n == len(lines) and any(plain)):
                    window = tuple(plain[i : i + n])
                    if window in seen:
                        gone |= set(range(i, i + n))
                    seen.add(window)
        out[doc] = (sorted(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_line_windows_match_plain_python(spark, small_dir):
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = plain_windows(docs)
    got = {r.doc_id: (r.removed, r.text) for r in repeated_line_report(spark, small_dir).collect()}
    assert got == want
    assert any(gone for gone, _ in want.values())


def test_line_windows_on_odd_rows(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb \nc"), (3, "a\na\na\na"), (4, None), (5, ""), (6, "b\nc"), (None, "q\nr\ns"), (7, "q\nr\ns\nt"), (7, "q\nr\ns\nt")]
    got = {r.doc: (r.removed, r.text) for r in remove_repeated_windows(table_of(spark, rows)).collect()}
    assert got[1] == ([], "a\nb\nc\nd")
    assert got[2] == ([1, 2, 3], "x")
    assert got[3] == ([1, 2, 3], "a")
    assert got[4] == got[5] == ([], "") and got[6] == ([], "b\nc")
    assert got[None] == ([], "q\nr\ns") and got[7] == ([0, 1, 2], "t")
    assert remove_repeated_windows(table_of(spark, rows).limit(0)).count() == 0
    ends = {r.doc: r.removed for r in remove_repeated_windows(table_of(spark, [(1, "a\nb\nc"), (2, "a\r\nb\t\r\nc\r")])).collect()}
    assert ends == {1: [], 2: [0, 1, 2]}


def test_short_texts_and_long_lines(spark):
    long, half, chinese = " ".join(f"w{i}" for i in range(51)), " ".join(f"v{i}" for i in range(26)), "".join(map(chr, range(0x4E00, 0x4E00 + 401)))
    rows = [(1, f"a\n{long}\nb\n{half}\n{half}x\nc\n{chinese}"), (2, f"d\n{long}\ne"), (3, f"f\n{half}\n{half}x\ng\n{half}"), (4, "one line"), (5, " one line"), (6, "two\nlines"), (7, "two\nlines"), (8, f"h\n{chinese}\ni"), (9, long)]
    got = {r.doc: r.removed for r in remove_repeated_windows(table_of(spark, rows)).collect()}
    assert got == {1: [], 2: [1], 3: [1, 2], 4: [], 5: [0], 6: [], 7: [0, 1], 8: [1], 9: [0]}


def plain_groups(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        plain = "".join(c for c in text if c not in " \t\n\x0b\x0c\r")
        groups[plain].append((-len(text), doc))
    out = {}
    for plain, members in groups.items():
        keep = min(members)[1]
        for _, doc in members:
            out[doc] = (keep, len(members), doc == keep, hashlib.sha256(plain.encode()).hexdigest())
    return out


def test_exact_groups_match_plain_python(spark, small_dir):
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicate_report(spark, small_dir).collect()}
    assert got == plain_groups(docs)


def test_exact_groups_on_many_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(block_naming.text_names, "__defaults__", (4,))
    rows = [(1, "abcdefghij" * 5), (2, "abcde fghij" * 5), (3, "abcdefghij" * 4 + "abcdefghiX"), (4, None), (5, " \n"), (6, "abcd"), (7, "abcdabcd"), (8, "é" * 9), (9, "é" * 9)]
    got = {r.doc: (r.keep, r.group_size, r.kept, r.text_sha256) for r in exact_groups(table_of(spark, rows)).collect()}
    assert got == plain_groups([(i, t or "") for i, t in rows])
    again = exact_groups(table_of(spark, [(1, "a"), (1, "a"), (None, "a")])).collect()
    assert sorted((r.doc or 0, r.group_size) for r in again) == [(0, 2), (1, 2)]
    assert exact_groups(table_of(spark, rows).limit(0)).count() == 0


def test_a_common_block_is_kept_once_per_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = [(i, "common" if i % 3 else f"own {i % 7}") for i in range(400)]
        blocks = table_of(spark, rows).repartition(2).selectExpr("doc_id", "cast(text as binary) block")
        shared = block_naming._shared_once(blocks)
        batches = shared.select("batch").distinct().count()
        assert shared.count() == 400 and batches >= 8
        assert shared.where("block = cast('common' as binary)").count() == batches
        got = {r.doc: (r.keep, r.group_size, r.kept, r.text_sha256) for r in exact_groups(table_of(spark, rows)).collect()}
        assert got == plain_groups(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
