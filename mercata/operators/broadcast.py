"""Broadcast a join side only after checking its size.

A broadcast copies a table to every executor, so it is only safe for a side
whose size is known to be small.  :func:`broadcast_if_small` counts the rows
(one cheap job over an already reduced table) and leaves the join to a
shuffle when the side is larger than the limit; :func:`broadcast_all_if_small`
checks several sides in a single job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  The sides broadcast here are period
# calendars and per-(region, day) lookups of under a dozen short columns,
# roughly 100 bytes a row, so the cap keeps a broadcast near 100 MB.  They
# stay far below it (regions x days); anything larger is shuffled instead.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_all_if_small(
    *frames: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> list[DataFrame]:
    """Each frame broadcast when it has at most ``max_rows`` rows, checked in one job.

    Counting stops early: each frame contributes at most ``max_rows + 1`` rows
    to the count.
    """
    counts = [
        df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, df in enumerate(frames)
    ]
    sizes = {r.i: r.n for r in reduce(DataFrame.unionByName, counts).collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(frames)]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return broadcast_all_if_small(df, max_rows=max_rows)[0]
