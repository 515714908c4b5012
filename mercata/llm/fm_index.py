"""An FM-index over a sequence of integers, searched in numpy batches."""

from __future__ import annotations

import numpy as np


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order; the last symbol must be unique and smallest."""
    size = len(sequence)
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        following = np.zeros(size, dtype=np.int64)
        following[:-step] = rank[step:] + 1
        keys = rank * (size + 1) + following
        order = np.argsort(keys)
        ordered = keys[order]
        steps = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(size, dtype=np.int64)
        rank[order] = steps
        if steps[-1] == size - 1 or step >= size - 1:
            return order
        step *= 2


class WaveletRanks:
    """Counts of any symbol before any position, from one bit plane per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self.planes = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.planes.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def __call__(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each ``symbols[i]`` stands before ``positions[i]``."""
        start = np.zeros(len(positions), dtype=np.int64)
        for bit, before, zeros in self.planes:
            one = ((symbols >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            positions = np.where(one, zeros + before[positions], positions - before[positions])
        return positions - start


class FMIndex:
    """Backward search and location of patterns in a sequence of integers from 1 up."""

    def __init__(self, sequence: np.ndarray, sample_every: int = 8):
        sequence = np.append(sequence, 0)
        suffixes = suffix_array(sequence)
        self.transform = sequence[suffixes - 1]
        self.ranks = WaveletRanks(self.transform)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence))))
        sampled = suffixes % sample_every == 0
        self.sampled, self.samples = sampled, suffixes[sampled]
        self.sample_number = np.cumsum(sampled) - 1

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range ``[low, high)`` of each pattern; patterns are rows of a matrix, padded behind."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.transform), dtype=np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbols = patterns[live, column]
            known = symbols < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            first = self.smaller[symbols]
            low[live] = first + self.ranks(symbols, low[live])
            high[live] = first + self.ranks(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix at each row, walking back to a sampled one."""
        rows, walked = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbols = self.transform[rows[open_]]
            rows[open_] = self.smaller[symbols] + self.ranks(symbols, rows[open_])
            walked[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.sample_number[rows]] + walked
