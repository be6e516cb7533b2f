"""An FM-index over a sequence of small integers, in NumPy.

It answers where given phrases occur without scanning the sequence: backward
search narrows a range of the suffix array by ranks in a wavelet matrix, and
positions come from suffixes sampled at every ``SAMPLE``-th place.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(seq: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    size = len(seq)
    rank = np.unique(seq, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(size, np.int64)
        after[: size - step] = rank[step:] + 1
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Ranks of symbols: how often a symbol stands before a position."""

    def __init__(self, seq: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (seq >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            zeros = len(seq) - int(before[-1])
            self.levels.append((bit, before, zeros))
            seq = np.concatenate((seq[ones == 0], seq[ones == 1]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol[i]`` before position ``at[i]``."""
        low = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            at = np.where(one, zeros + before[at], at - before[at])
            low = np.where(one, zeros + before[low], low - before[low])
        return at - low


class FMIndex:
    """Index of ``seq``, whose symbols are 1 or more (0 is its end mark)."""

    def __init__(self, seq: np.ndarray):
        seq = np.concatenate((seq, [0])).astype(np.int64)
        order = suffix_array(seq)
        self.last = seq[order - 1]  # the symbol before each suffix
        self.top = int(seq.max())
        self.ranks = WaveletMatrix(self.last, max(1, self.top.bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(seq, minlength=self.top + 1))))
        self.sampled = np.where(order % SAMPLE == 0, order, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of the rows of ``phrases``: row numbers and positions."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.flatnonzero((phrases <= self.top).all(axis=1))
        for column in phrases.T[::-1]:
            symbol = column[live]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        count = high[live] - low[live]
        which = np.repeat(live, count)
        row = np.repeat(low[live] - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Walk back through the text until a sampled suffix tells the place.
        place, steps = self.sampled[row], np.zeros(len(row), np.int64)
        while len(left := np.flatnonzero(place < 0)):
            symbol = self.last[row[left]]
            row[left] = self.first[symbol] + self.ranks.rank(symbol, row[left])
            steps[left] += 1
            place[left] = self.sampled[row[left]]
        return which, place + steps
