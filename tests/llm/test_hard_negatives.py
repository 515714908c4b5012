import math
import random

import numpy as np
import pytest

from mercata.llm.hard_negatives import hard_negatives
from mercata.llm.hyperplane_tree import HyperplaneTree, distances

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank string"


def rows(seed, count, dimensions=6, copies=0):
    """Vectors around a few centres, some without a label or with unusable components, and copies of one."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions))
    made = []
    for i in range(count):
        vector = (centres[i % 5] + rng.normal(scale=0.3, size=dimensions)).astype("float32").tolist()
        made.append((i, vector, int(rng.integers(4)), "x", "y"))
    odd = [None, [], [None] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions]
    made += [(count + i, vector, 1, "x", "y") for i, vector in enumerate(odd)]
    made += [(count + 10, made[0][1], None, "x", "y"), (None, made[0][1], 1, "x", "y"), (count + 20, [0.0] * dimensions, 2, "x", "y")]
    made += [(count + 100 + i, made[3][1], i % 2, "x", "y") for i in range(copies)]
    random.Random(seed).shuffle(made)
    return made


def plain_negatives(made, every):
    usable = {k: (tuple(math.floor(256 * x) for x in v), y) for k, v, y, *_ in made
              if k is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in filter(lambda k: k % every == 0, usable):
        vector, label = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, y) for k, (v, y) in usable.items() if k != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            found += [(anchor, positive, rank, k, -minus, -score) for rank, (score, k, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("copies, block_rows, sample_rows", [(0, 16, 200), (150, 16, 60), (40, 10000, 4096)])
def test_equals_comparing_everything(spark, copies, block_rows, sample_rows):
    made = rows(copies, 300, copies=copies)
    found = hard_negatives(spark.createDataFrame(made, SCHEMA).repartition(3), "id % 20 = 0", block_rows=block_rows, sample_rows=sample_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain_negatives(made, 20)
    assert expected and sorted(tuple(r) for r in found.collect()) == expected


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame(rows(1, 40), SCHEMA)
    once, twice = (hard_negatives(d, "id % 20 = 0").select("anchor_id").distinct().collect() for d in (docs, docs.union(docs)))
    assert sorted(once) == sorted(twice) != []
    assert hard_negatives(docs.limit(0), "id % 20 = 0").collect() == []


def test_tree_skips_leaves_but_none_that_hold_a_match():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(loc=10 * c, size=(300, 5)) for c in range(6)])
    tree = HyperplaneTree(points[::7], 7, 100)
    for node, branch, _, gaps in tree.descend(points):
        for split in range(gaps.shape[1]):
            near, far = tree.nodes[node].near[split, branch], tree.nodes[node].far[split, branch]
            tree.set_range(node, branch, split, min(near, gaps[:, split].min()), max(far, gaps[:, split].max()))
    leaves, gaps = tree.leaf_of(points), distances(points[::50], points)
    reached = tree.reached(points[::50], np.full(len(gaps), 1.0), np.full(len(gaps), 3.0))
    for found, gap in zip(reached, gaps):
        assert found[leaves[(gap >= 1) & (gap <= 3)]].all()
    assert tree.leaves > 10 and reached.mean() < 0.5
