"""A full-text index over numbered words: find and locate phrases without scanning the text."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starting positions of all suffixes in order, by prefix doubling; a suffix that ends first comes first."""
    n, step = len(text), 1
    rank = text.astype(np.int64) + 1
    while True:
        key = rank * (max(n, int(rank.max(initial=0))) + 2)
        key[: max(0, n - step)] += rank[step:]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        changes = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) if n else ordered
        rank = np.empty(n, np.int64)
        rank[order] = changes + 1
        if n == 0 or changes[-1] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """For each level of a symbol's bits, how many zeros come before each position."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for level in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> level & 1).astype(bool)
            zeros = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((level, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the occurrences of ``symbol`` before ``at`` end on the lowest level."""
        for level, zeros in self.levels:
            below = zeros[at]
            at = np.where(symbol >> level & 1, zeros[-1] + at - below, below)
        return at

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and its place on the lowest level."""
        symbol = np.zeros(len(at), np.int64)
        for level, zeros in self.levels:
            below = zeros[at]
            one = zeros[at + 1] == below
            symbol |= one.astype(np.int64) << level
            at = np.where(one, zeros[-1] + at - below, below)
        return symbol, at


class FMIndex:
    """Burrows-Wheeler transform of a text of numbers below ``alphabet``, with every sixteenth position stored."""

    def __init__(self, text: np.ndarray, alphabet: int):
        text, alphabet = np.append(text + 1, 0), alphabet + 1  # 0 is the text's own end
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1].astype(np.int64), alphabet)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        self.lowest = self.tree.descend(np.arange(alphabet), np.zeros(alphabet, np.int64))
        self.size = len(text)
        self.sampled = order % SAMPLE_EVERY == 0
        self.slots = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.descend(symbol, at) - self.lowest[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of all rows of ``phrases`` at once: first and end of each one's range of suffixes.

        Phrases end in the last column; shorter ones have -1 in front.
        """
        first, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            open_ = np.flatnonzero((first < end) & (phrases[:, column] >= 0))
            symbol = phrases[open_, column] + 1
            first[open_], end[open_] = self._step(symbol, first[open_]), self._step(symbol, end[open_])
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest stored position."""
        found, at, walked = np.empty(len(rows), np.int64), rows.copy(), 0
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[at[open_]]
            found[open_[done]] = self.positions[self.slots[at[open_[done]]]] + walked
            open_ = open_[~done]
            symbol, place = self.tree.read(at[open_])
            at[open_] = self.before[symbol] + place - self.lowest[symbol]
            walked += 1
        return found
