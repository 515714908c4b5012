"""Polynomial hashes of any span of a byte buffer, with numpy.

``prefix_hashes`` sums ``value(byte) * BASE**position`` modulo 2**64 along the
buffer.  The difference of two prefix sums, divided by the power of its start,
hashes the span between them; equal spans hash alike wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _table(factor: int, size: int) -> np.ndarray:
    """``factor`` to the powers 0 .. size-1 at least; kept for later calls."""
    known = _powers.get(factor)
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 16), factor, dtype=np.uint64)
        known[0] = 1
        known = _powers[factor] = np.multiply.accumulate(known)
    return known


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with all their bits stirred, for comparing by size."""
    h = hashes ^ (hashes >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(buffer: np.ndarray) -> np.ndarray:
    """Hash sums before each byte of a uint8 buffer, and after the last."""
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(VALUES[buffer] * _table(BASE, len(buffer) + 1)[: len(buffer)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``starts[i]:ends[i]`` of the buffer behind ``sums``."""
    inverse = _table(pow(BASE, -1, 2**64), len(sums))
    return (sums[ends] - sums[starts]) * inverse[starts]
