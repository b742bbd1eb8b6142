"""An FM-index over sequences of word numbers, for exact phrase search.

The index keeps the Burrows-Wheeler transform of the text in a wavelet matrix. A phrase is
found from its last word to its first: each step narrows the range of suffixes that start
with what has been read, by two rank queries. Positions are kept for some suffixes only;
the others walk back through the text until they meet one. All phrases are searched at once
as numpy arrays.
"""

from __future__ import annotations

import numpy as np


class PhraseIndex:
    """Index of ``text``: word numbers from 1 up, with 0 before and after every sequence."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        text = text.astype(np.int64)
        self.size, breaks = len(text), int((text == 0).sum())
        order = self._suffix_order(text, breaks)
        before = text[order - 1]
        symbols = int(text.max(initial=0)) + 1
        counts = np.bincount(text, minlength=symbols)
        first = np.cumsum(counts) - counts
        self._levels = []
        column = before
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (column >> bit) & 1
            upto = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self._levels.append((bit, upto, self.size - int(upto[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self._shift = np.zeros(symbols, np.int64)
        self._shift = first - self._descend(np.arange(symbols), np.zeros(symbols, np.int64))
        self._before = before
        # a suffix after a break is always sampled: no walk crosses into another sequence
        kept = (order % sample == 0) | (before == 0)
        self._kept, self._rank, self._at = kept, np.cumsum(kept) - 1, order[kept]

    @staticmethod
    def _suffix_order(text: np.ndarray, breaks: int) -> np.ndarray:
        """Suffixes in order, by doubling; every break differs from the others, so runs end there."""
        rank = np.where(text == 0, np.cumsum(text == 0) - 1, text + breaks)
        width = 1
        while True:
            after = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(text)), np.int64)])
            pair = rank * (max(int(rank.max(initial=0)), len(text)) + 2) + after
            order = np.argsort(pair, kind="stable")
            ranked = np.cumsum(np.concatenate([[0], np.diff(pair[order]) > 0])[: len(text)])
            rank = np.empty_like(ranked)
            rank[order] = ranked
            if not len(text) or ranked[-1] == len(text) - 1:
                return order
            width *= 2

    def _descend(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self._levels:
            passed = ones[upto]
            upto = np.where((symbol >> bit) & 1, zeros + passed, upto - passed)
        return upto

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First suffix that puts ``symbol`` before one of the suffixes from ``row`` on."""
        return self._shift[symbol] + self._descend(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows of ``phrases``, padded with 0)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((column < lengths) & (low < high))
            symbol = phrases[on, column]
            known = symbol < len(self._shift)
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on], high[on] = self._step(symbol, low[on]), self._step(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the text of each suffix."""
        rows, position, walking, steps = rows.copy(), np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            there = self._kept[rows[walking]]
            position[walking[there]] = self._at[self._rank[rows[walking[there]]]] + steps
            walking = walking[~there]
            rows[walking] = self._step(self._before[rows[walking]], rows[walking])
            steps += 1
        return position
