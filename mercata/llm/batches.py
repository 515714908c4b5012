"""Run a function over the texts of a DataFrame, Arrow batch by Arrow batch.

The text operators that need numpy share this step: the columns to keep pass
through untouched, the text arrives as UTF-8 bytes, and the function returns
one array per result column.  A batch is handed over in slices of bounded
size, so memory in a task follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string array whose texts add up to about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop
        start = stop


def map_texts(
    docs: DataFrame,
    function: Callable[..., list],
    results: T.StructType,
    keep: list[str],
    text: str = "text",
    rows: bool = False,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the columns ``results`` beside them.

    ``function`` gets a list of texts (a null text is empty), with ``rows``
    also the kept columns as an Arrow batch, and returns one sequence per
    result column.  A kept column that has the name of a result column gives
    way to it.
    """
    names = {f.name.lower() for f in results.fields}
    keep = [c for c in keep if c.lower() not in names]
    source = docs.select(*keep, *([] if text in keep else [text]))
    place = source.columns.index(text)
    schema = T.StructType([source.schema[c] for c in keep] + list(results.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in results.fields]
        for batch in batches:
            for start, stop in text_slices(batch.column(place)):
                part = batch.slice(start, stop - start)
                texts = pc.fill_null(part.column(place).cast(pa.binary()), b"").to_pylist()
                kept = part.select(list(range(len(keep))))
                found = function(texts, kept) if rows else function(texts)
                columns = [*kept.columns, *(pa.array(values, type=kind) for values, kind in zip(found, kinds))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
