"""SimHash fingerprints of word shingles, a batch of texts at a time."""

from __future__ import annotations

import numpy as np
import xxhash

#: For each byte, its eight bits spread over the eight bytes of a 64-bit lane.
SPREAD = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], dtype=np.uint64)
#: A lane's bytes count to 255 before they overflow.
LANE_ROWS = 255


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words`` words, repeats included.

    A text of fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    tokens = text.lower().split()
    if not tokens:
        return []
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(tokens), 42)]
    return [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(tokens[i:] for i in range(words))))]


def fingerprints(texts: list[bytes], words: int = 3) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; zero for a text without words."""
    hashes = [shingle_hashes(t, words) for t in texts]
    counts = np.array([len(h) for h in hashes], dtype=np.int64)
    result = np.zeros(len(texts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    sizes = counts[filled]
    flat = np.empty(int(sizes.sum()), dtype=np.uint64)
    at = 0
    for i in filled:
        flat[at:at + counts[i]] = hashes[i]
        at += counts[i]
    # Blocks of at most LANE_ROWS hashes, none crossing a text.
    blocks = -(-sizes // LANE_ROWS)
    first_block = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    within = np.arange(int(blocks.sum())) - np.repeat(first_block, blocks)
    starts = np.repeat(np.concatenate(([0], np.cumsum(sizes)[:-1])), blocks) + within * LANE_ROWS
    octets = flat.view(np.uint8).reshape(-1, 8)
    for octet in range(8):
        lanes = np.add.reduceat(SPREAD[octets[:, octet]], starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block, axis=0)
        for bit in range(8):
            over = 2 * ones[:, bit] > sizes
            result[filled] |= over.astype(np.uint64) << np.uint64(8 * octet + bit)
    return result
