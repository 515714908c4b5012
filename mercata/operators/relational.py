"""Small relational building blocks: filters, flags, sorts and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_in(df: DataFrame, selections: Mapping[str, Sequence | None] | None) -> DataFrame:
    """AND of IN-lists.  ``None`` or an empty list means no filter on that column.

    A ``None`` inside a list matches NULL values, so the option lists (which
    keep NULL) can be passed back unchanged.
    """
    for column, values in (selections or {}).items():
        if not values:
            continue
        present = [v for v in values if v is not None]
        cond = F.col(column).isin(present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | F.col(column).isNull()
        df = df.where(cond)
    return df


def filter_flag(df: DataFrame, column: str, value: bool | None) -> DataFrame:
    """Three-state flag filter: ``None`` keeps all rows, else rows equal to ``value``."""
    return df if value is None else df.where(F.col(column) == F.lit(value))


def match_flag(c: Column | str) -> Column:
    """TRUE when an outer join found a partner (the column is non-NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull()


def ordered(df: DataFrame, first: Sequence[Column], then: Iterable[str] = ()) -> DataFrame:
    """Sort by ``first``, then ascending by ``then`` with NULLs last (a total order)."""
    return df.orderBy(*first, *[F.col(c).asc_nulls_last() for c in then])


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the highest ``measure`` (NULLs last), ties ascending.

    Planned as a single ``TakeOrderedAndProject``: each task keeps its own
    top ``k`` and only those reach the final merge.
    """
    return ordered(df, [F.col(measure).desc_nulls_last()], tie_break).limit(k)


def distinct_values(df: DataFrame, column: str, drop_null: bool = False) -> DataFrame:
    """Sorted distinct values of a column, NULL last unless dropped."""
    out = df.select(column)
    if drop_null:
        out = out.where(F.col(column).isNotNull())
    return out.distinct().orderBy(F.col(column).asc_nulls_last())


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(DataFrame.unionByName, frames)


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """One row of string labels followed by ``NB_ROWS`` (a bigint count)."""
    return df.agg(F.count(F.lit(1)).alias("NB_ROWS")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "NB_ROWS"
    )
