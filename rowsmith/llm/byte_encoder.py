"""Byte-level byte-pair encoding of whole texts, for operators that store or
pack token ids."""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
import tiktoken

from rowsmith.llm.merge_automaton import byte_symbols

#: How texts are split before merging: contractions, letters, digits and other
#: characters with the space before them, and white space.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteEncoder:
    """Encodes as the tokenizer file says, special tokens in the text included.

    The file's ids must ascend in the order of its merges; they then serve as
    merge ranks.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        byte = {symbol: b for b, symbol in byte_symbols().items()}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.plain = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not any(x in text for x in self.special):
            return np.array(self.plain.encode_ordinary(text), "<u4")
        out: list[int] = []
        for part in self.specials.split(text):
            out += [self.special[part]] if part in self.special else self.plain.encode_ordinary(part)
        return np.array(out, "<u4")


@functools.cache
def byte_encoder(tokenizer_file: str) -> ByteEncoder:
    """One encoder for each worker process and file."""
    return ByteEncoder(tokenizer_file)
