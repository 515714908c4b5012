"""Hard negatives for training: vectors of other labels that score close to an anchor's positives.

Scores are inner products of vectors rounded down to whole numbers, so they are
exact.  One more coordinate gives all vectors the same length; then a window of
scores is a ring around the anchor, and a tree rules out most of the vectors
that cannot lie in it (see :mod:`mercata.llm.hyperplane_tree`).  The leaves that
remain are compared in full.

Leaves are dealt to tasks in blocks of bounded size, vectors first, then the
anchors that need them; a vector repeated very often fills several blocks.
Rows without a label, and vectors that are null, empty or hold a null or
non-finite component, take no part.  All vectors must have the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.hyperplane_tree import HyperplaneTree

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Percentages of the positive's score between which a negative scores.
WINDOW = (30, 90)
#: Vectors that the tree's split points are taken from; they also tell each search how far it must look.
SAMPLE_ROWS = 4096
#: Vectors that one task compares at a time, and anchors at a time.
BLOCK_ROWS = 16384
QUERIES_AT_ONCE = 128
EXACT = 2.0**53

VECTORS = "id long, label long, vector binary, square double"
ROWS = "part long, is_query boolean, id long, positive_id long, positive_score long, label long, vector binary, lowest long, highest long"
FOUND = "id long, positive_id long, positive_score long, found_id long, score long"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers from a column of them in binary form."""
    return np.frombuffer(b"".join(vectors.to_pylist()), dtype="<i4").reshape(len(vectors), -1).astype(float)


def _batch(columns: list, schema: str = ROWS) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [c.cast(kinds[k]) if isinstance(c, pa.Array) else pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def whole_vectors(vectors: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``label`` and the components times ``scale``, rounded down, of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    source = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = np.floor(scale * batch.column(2).flatten().to_numpy(zero_copy_only=False)).reshape(len(batch), -1)
                squares = (values**2).sum(1)
                if squares.max() >= EXACT:
                    raise ValueError("vectors this long have no exact scores")
                whole = [row.tobytes() for row in values.astype("<i4")]
                yield _batch([batch.column(0), batch.column(1), whole, squares], VECTORS)

    return source.mapInArrow(run, VECTORS)


def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a coordinate that makes them all equally long; ``longest`` is the largest square length."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))])


class Search:
    """Finds the best-scoring vectors of a table within a window of scores."""

    def __init__(self, rows: DataFrame, block_rows: int = BLOCK_ROWS, sample_rows: int = SAMPLE_ROWS):
        self.rows, self.block_rows = rows, block_rows
        sample = rows.orderBy(F.xxhash64("id"), "id", "label", "vector").limit(sample_rows).toArrow()
        self.ids, self.labels = (sample.column(i).to_numpy() for i in (0, 1))
        self.sample = _matrix(sample.column(2)) if len(sample) else np.zeros((0, 1))
        size = rows.agg(F.count("*"), F.max("square")).first()
        self.longest = float(size[1] or 0)
        self.tree = HyperplaneTree(_raised(self.sample, self.longest), size[0] / max(1, len(sample)), block_rows) if len(sample) else None
        self.first_block = np.zeros(2, dtype=np.int64)
        if self.tree:
            self._measure(size[0])

    def _measure(self, rows: int) -> None:
        """Set the distance ranges of the tree and number the blocks of its leaves."""
        tree, longest = self.tree, self.longest

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    for node, branch, inside, gaps in tree.descend(_raised(_matrix(batch.column(2)), longest)):
                        size = gaps.shape[1]
                        yield pa.RecordBatch.from_pydict({
                            "node": [node] * size, "branch": [branch] * size, "split": list(range(size)),
                            "near": gaps.min(0), "far": gaps.max(0), "n": [len(inside)] * size})

        found = self.rows.mapInArrow(ranges, "node long, branch long, split long, near double, far double, n long")
        sizes = np.full(tree.leaves, rows if not tree.nodes else 0)
        for r in found.groupBy("node", "branch", "split").agg(F.min("near"), F.max("far"), F.sum("n")).collect():
            tree.set_range(*r[:5])
            below = tree.nodes[r[0]].below[r[1]]
            if isinstance(below, int):
                sizes[below] = r[5]
        self.first_block = np.append(0, np.cumsum(-(-sizes // self.block_rows)))

    def _dealt(self) -> DataFrame:
        """Every vector with the block of its leaf that it belongs to."""
        tree, longest, first = self.tree, self.longest, self.first_block

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    leaves = tree.leaf_of(_raised(_matrix(batch.column(2)), longest))
                    spread = batch.column(3).to_numpy() % np.maximum(first[leaves + 1] - first[leaves], 1)
                    none = pa.nulls(len(batch), pa.int64())
                    yield _batch([first[leaves] + spread, [False] * len(batch), batch.column(0), none, none, batch.column(1), batch.column(2), none, none])

        return self.rows.select("id", "label", "vector", F.xxhash64("id", "vector")).mapInArrow(run, ROWS)

    def _needed(self, queries: DataFrame, same: bool, wanted: int) -> DataFrame:
        """Every query once for each block that may hold one of its best vectors."""
        tree, first, longest = self.tree, self.first_block, self.longest
        ids, labels, sample = self.ids, self.labels, self.sample

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), QUERIES_AT_ONCE):
                    batch = whole.slice(start, QUERIES_AT_ONCE)
                    vectors = _matrix(batch.column("vector"))
                    own, label, lowest, highest = (batch.column(c).to_numpy()[:, None] for c in ("id", "label", "lowest", "highest"))
                    scores = vectors @ sample.T
                    fits = ((label == labels) == same) & (own != ids) & (scores >= lowest) & (scores <= highest)
                    floor = lowest[:, 0].astype(float)
                    if len(ids) >= wanted:
                        # The sample alone holds so many that score at least this much.
                        floor = np.maximum(floor, np.partition(np.where(fits, scores, -np.inf), -wanted)[:, -wanted])
                    length = (vectors**2).sum(1) + longest
                    slack = 1e-6 * np.sqrt(length) + 1e-3
                    inner, outer = (np.sqrt(np.maximum(length - 2 * np.clip(s, -EXACT, EXACT), 0)) for s in (highest[:, 0], floor))
                    reached = tree.reached(np.column_stack([vectors, np.zeros(len(vectors))]), inner - slack, outer + slack)
                    query, leaf = np.nonzero(reached & (highest >= lowest))
                    blocks = first[leaf + 1] - first[leaf]
                    query, leaf = np.repeat(query, blocks), np.repeat(leaf, blocks)
                    part = first[leaf] + np.arange(len(leaf)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                    yield _batch([part, [True] * len(part), *(batch.column(c).take(pa.array(query)) for c in batch.schema.names)])

        return queries.mapInArrow(run, ROWS)

    def best(self, queries: DataFrame, same: bool, wanted: int) -> DataFrame:
        """For each query the ``wanted`` best-scoring vectors between its ``lowest`` and ``highest`` score.

        They share the query's label (``same``) or have another one.  Best
        first; of equal scores the smaller id.  ``rank`` counts from 1.
        """
        queries = queries.select("id", "positive_id", "positive_score", "label", "vector", "lowest", "highest")
        if self.tree is None:
            found = queries.sparkSession.createDataFrame([], FOUND)
        else:
            both = self._dealt().union(self._needed(queries, same, wanted)).repartition("part")
            found = both.sortWithinPartitions("part", "is_query", "id").mapInArrow(_compare(same, wanted), FOUND)
        order = Window.partitionBy("id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def _compare(same: bool, wanted: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares sorted rows block by block: the vectors of a block are gathered, then its queries pass by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, gathered, block = None, [], None
        for batch in batches:
            parts, is_query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | (is_query[1:] != is_query[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                if start == stop:
                    continue
                rows = batch.slice(start, stop - start)
                if parts[start] != part:
                    part, gathered, block = parts[start], [], None
                if not is_query[start]:
                    gathered.append((rows.column(2).to_numpy(), rows.column(5).to_numpy(), _matrix(rows.column(6))))
                    continue
                if block is None and gathered:
                    block, gathered = [np.concatenate(c) for c in zip(*gathered)], []
                for first in range(0, len(rows) if block else 0, QUERIES_AT_ONCE):
                    yield _best_of(rows.slice(first, QUERIES_AT_ONCE), *block, same, wanted)

    return run


def _best_of(queries: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, wanted: int) -> pa.RecordBatch:
    """The best vectors of one block, which come by ascending id, for each query."""
    own, label, lowest, highest = (queries.column(c).to_numpy()[:, None] for c in (2, 5, 7, 8))
    scores = _matrix(queries.column(6)) @ vectors.T
    fits = ((labels == label) == same) & (ids != own) & (scores >= lowest) & (scores <= highest)
    query, found = [], []
    for number, (row, fit) in enumerate(zip(scores, fits)):
        places = np.flatnonzero(fit)
        if len(places) > wanted:
            least = np.partition(row[places], -wanted)[-wanted]
            above = places[row[places] > least]
            places = np.concatenate([above, places[row[places] == least][:wanted - len(above)]])
        query += [number] * len(places)
        found += places.tolist()
    kept = [queries.column(c).take(pa.array(query, pa.int64())) for c in (2, 3, 4)]
    return _batch([*kept, ids[found], scores[query, found].astype(np.int64)], FOUND)


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The best-scoring negatives within ``WINDOW`` of each anchor's best positives.

    ``anchors`` is a SQL condition on ``id``, the key.  An anchor's positives
    are the vectors of its label that score best with it, its own key aside.
    Of anchors that share a key, the one with the smallest label and vector counts.
    """
    rows = whole_vectors(vectors, key, label, vector, SCALE)
    search = Search(rows, block_rows, sample_rows)
    chosen = rows.filter(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    none, most = F.lit(None).cast("long"), 1 << 62
    everything = chosen.withColumns({"positive_id": none, "positive_score": none, "lowest": F.lit(-most), "highest": F.lit(most)})
    positives = search.best(everything, same=True, wanted=POSITIVES)
    low, high = (F.lit(percent) * F.col("score") for percent in WINDOW)
    windows = positives.join(chosen, "id").select(
        "id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), "label", "vector",
        ((low + F.pmod(-low, F.lit(100))) / 100).cast("long").alias("lowest"), ((high - F.pmod(high, F.lit(100))) / 100).cast("long").alias("highest"),
    )
    return search.best(windows, same=False, wanted=NEGATIVES).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
