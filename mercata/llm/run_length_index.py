"""A run-length compressed Burrows-Wheeler index that compares a text with itself."""

from __future__ import annotations

import numpy as np

from mercata.llm.fm_index import suffix_array

FACTOR = np.uint64(0xD6E8FEB86659FD93)


class RunLengthIndex:
    """The transform of a sequence of integers from 1 up, kept as runs with sampled ends.

    ``heads`` are the rows where a run begins.  For each, the suffix in front
    of it and that suffix's neighbour in the order are sampled: between two
    samples, the place where a match with the neighbour ends does not change.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = np.append(sequence, 0)
        self.suffixes = suffix_array(self.sequence)
        transform = self.sequence[self.suffixes - 1]
        self.heads = np.flatnonzero(np.concatenate(([True], transform[1:] != transform[:-1])))
        self.runs = transform[self.heads]
        rows = np.empty(len(self.suffixes), dtype=np.int64)
        rows[self.suffixes] = np.arange(len(rows))
        places = np.unique(self.suffixes[self.heads] - 1) % len(self.sequence)
        self.sampled = np.union1d(places, [len(self.sequence) - 1])
        self.neighbours = np.where(rows[self.sampled] > 0, self.suffixes[rows[self.sampled] - 1], -1)

    def _common(self, a: np.ndarray, b: np.ndarray, longest: int) -> np.ndarray:
        """Length of the common beginning of the suffixes at ``a`` and ``b``, by halving on hashes."""
        size = len(self.sequence)
        levels = [self.sequence.astype(np.uint64) * FACTOR + np.uint64(1)]
        while 2 ** len(levels) <= longest:
            last, step = levels[-1], 2 ** (len(levels) - 1)
            ahead = np.zeros(size, dtype=np.uint64)
            ahead[:-step] = last[step:]
            level = last * FACTOR + (ahead ^ (ahead >> np.uint64(31)))
            levels.append(level * FACTOR)
        common = np.zeros(len(a), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            step = 2**level
            x, y = a + common, b + common
            inside = np.flatnonzero((x + step <= size) & (y + step <= size))
            same = levels[level][x[inside]] == levels[level][y[inside]]
            common[inside[same]] += step
        return common

    def matching_statistics(self, longest: int) -> np.ndarray:
        """For every place, how far the sequence from there on also occurs elsewhere, up to about ``2 * longest``."""
        real = self.neighbours >= 0
        lengths = np.zeros(len(self.sampled), dtype=np.int64)
        lengths[real] = self._common(self.sampled[real], self.neighbours[real], longest)
        # Streamed from the right: a match ends where it did one place later, unless that place is sampled.
        places = np.arange(len(self.sequence))
        ends = (self.sampled + lengths)[np.searchsorted(self.sampled, places)]
        with_previous = (ends - places)[self.suffixes]
        best = np.maximum(with_previous, np.append(with_previous[1:], 0))
        found = np.empty(len(places), dtype=np.int64)
        found[self.suffixes] = best
        return found[:-1]
