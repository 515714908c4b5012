"""A tree over vectors that rules out whole branches by the distances kept at its split points.

Each node has several split points, and a vector belongs to the branch of the
nearest one.  For every split point the node also keeps the smallest and
largest distance to the vectors of each branch.  A search for vectors within a
ring around a query skips a branch as soon as one split point shows that none
of its vectors can lie in the ring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCHES = 8


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``points`` to each row of ``others``."""
    squares = (points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """``below`` holds a node or the number of a leaf for each branch; ``near`` and ``far`` are by split point and branch."""

    splits: np.ndarray
    below: list[Node | int]
    near: np.ndarray
    far: np.ndarray


class HyperplaneTree:
    """The tree that a sample of all vectors spans; ranges come from :meth:`set_range`.

    ``weight`` is the number of vectors that a sampled one stands for.
    Branches are split until they hold about ``leaf_rows`` vectors.
    """

    def __init__(self, sample: np.ndarray, weight: float, leaf_rows: int):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._grow(sample, weight, leaf_rows)

    def _grow(self, sample: np.ndarray, weight: float, leaf_rows: int) -> Node | int:
        chosen = [0]
        if len(sample) * weight > leaf_rows:
            # Split points far apart: each is the sampled vector farthest from those before it.
            gaps = distances(sample, sample[:1])[:, 0]
            while len(chosen) < BRANCHES and gaps.max() > 1e-6 * np.abs(sample).max():
                chosen.append(int(gaps.argmax()))
                gaps = np.minimum(gaps, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return self.leaves - 1
        splits, size = sample[chosen], len(chosen)
        node = Node(splits, [], np.full((size, size), np.inf), np.full((size, size), -np.inf))
        self.nodes.append(node)
        branch = distances(sample, splits).argmin(1)
        node.below = [self._grow(sample[branch == b], weight, leaf_rows) for b in range(size)]
        return node

    def descend(self, points: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Node, branch, places in ``points`` and their distances to the split points, for each branch that gets any."""
        numbers = {id(node): number for number, node in enumerate(self.nodes)}
        waiting = [(self.root, np.arange(len(points)))] if self.nodes else []
        while waiting:
            node, rows = waiting.pop()
            gaps = distances(points[rows], node.splits)
            branch = gaps.argmin(1)
            for b in np.unique(branch).tolist():
                inside = branch == b
                yield numbers[id(node)], b, rows[inside], gaps[inside]
                if isinstance(node.below[b], Node):
                    waiting.append((node.below[b], rows[inside]))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf of each point."""
        leaves = np.zeros(len(points), dtype=np.int64)
        for node, branch, rows, _ in self.descend(points):
            below = self.nodes[node].below[branch]
            if not isinstance(below, Node):
                leaves[rows] = below
        return leaves

    def set_range(self, node: int, branch: int, split: int, near: float, far: float) -> None:
        self.nodes[node].near[split, branch], self.nodes[node].far[split, branch] = near, far

    def reached(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which leaves may hold a vector whose distance to the query lies in ``[inner, outer]``, by query and leaf."""
        found = np.zeros((len(queries), self.leaves), dtype=bool)
        waiting = [(self.root, np.arange(len(queries)))]
        while waiting:
            node, rows = waiting.pop()
            if not isinstance(node, Node):
                found[rows, node] = True
                continue
            gap = distances(queries[rows], node.splits)[:, :, None]
            ring_in, ring_out = inner[rows, None, None], outer[rows, None, None]
            open_ = ((node.near <= gap + ring_out) & (node.far >= gap - ring_out) & (node.far >= ring_in - gap)).all(1)
            waiting += [(below, rows[open_[:, b]]) for b, below in enumerate(node.below) if open_[:, b].any()]
        return found
