"""Elias-Fano coding of ascending numbers, read back through select."""

from __future__ import annotations

import numpy as np

#: The upper bits are sampled once in so many bytes.
SAMPLE_BYTES = 64


def encode(values: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """``(low_bits, lower, upper, samples)`` of ascending non-negative numbers.

    Each number leaves its ``low_bits`` lowest bits in ``lower``; the rest is
    a one in ``upper`` at the place ``(number >> low_bits) + index``.
    ``samples`` counts the ones before every 64th byte of ``upper``.
    """
    values = np.asarray(values, dtype=np.int64)
    count = len(values)
    universe = int(values[-1]) + 1 if count else 1
    low_bits = max(0, (universe // max(count, 1)).bit_length() - 1)
    lower = np.packbits((values[:, None] >> np.arange(low_bits)) & 1) if low_bits else np.zeros(0, np.uint8)
    places = (values >> low_bits) + np.arange(count)
    size = int(places[-1]) + 1 if count else 0
    upper = np.zeros(-(-size // (8 * SAMPLE_BYTES)) * 8 * SAMPLE_BYTES, dtype=np.uint8)
    upper[places] = 1
    ones = upper.reshape(-1, 8 * SAMPLE_BYTES).sum(axis=1)
    samples = np.concatenate(([0], np.cumsum(ones)[:-1])) if len(ones) else np.zeros(0)
    return low_bits, lower.tobytes(), np.packbits(upper).tobytes(), samples.astype("<u4").tobytes()


class EliasFano:
    """Random access to numbers coded by :func:`encode`."""

    def __init__(self, low_bits: int, lower: bytes, upper: bytes, samples: bytes):
        self.low_bits = low_bits
        self.lower = np.frombuffer(lower, dtype=np.uint8)
        self.upper = np.frombuffer(upper, dtype=np.uint8).reshape(-1, SAMPLE_BYTES)
        self.samples = np.frombuffer(samples, dtype="<u4")

    def select(self, indexes: np.ndarray, chunk: int = 4096) -> np.ndarray:
        """The numbers at ``indexes``."""
        indexes = np.asarray(indexes, dtype=np.int64)
        return np.concatenate([np.zeros(0, np.int64), *(self._select(indexes[i:i + chunk]) for i in range(0, len(indexes), chunk))])

    def _select(self, indexes: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.samples, indexes, side="right") - 1
        blocks, row = np.unique(block, return_inverse=True)
        ones = np.cumsum(np.unpackbits(self.upper[blocks], axis=1), axis=1, dtype=np.int32)
        # The rows' counts follow one another once each starts where the last ended.
        width = ones.shape[1]
        offset = np.arange(len(blocks), dtype=np.int64) * (width + 1)
        wanted = offset[row] + indexes - self.samples[block] + 1
        place = np.searchsorted((ones + offset[:, None]).ravel(), wanted) - row * width
        high = block * width + place - indexes
        if not self.low_bits:
            return high
        bits = indexes[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.lower[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).astype(np.int64)
        return (high << self.low_bits) | (low << np.arange(self.low_bits)).sum(axis=1)
