"""Texts as arrays of code points, and lookup tables over all code points."""

from __future__ import annotations

import functools
import sys

import numpy as np


def code_points(text: str) -> np.ndarray:
    """Code points of ``text``; lone surrogates are kept."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@functools.cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is none."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table
