"""Matching dated events to validity periods.

The central join of the product: an event matches a period row when the keys
are equal and the event date lies in ``[START_DATE, END_DATE]``, both ends
inclusive; a NULL key or date matches nothing.

Spark has no range join, and a plain ``key = key AND date BETWEEN`` join
tests every event against every period of its key - with five regions that
is a handful of huge tasks.  Instead each period is exploded into the days
it covers (:func:`period_days`), turning the match into an exact equi-join on
``(key, day)``.  Periods last days to weeks, so the calendar is small and has
no duplicates for a given event: an event has one date, so no pair repeats.

For aggregated reports the events are first reduced to one row per
``(key, day)`` (:func:`daily_totals`).  That table is bounded by keys x
calendar days whatever the event volume, and partial aggregation collapses a
hot key (one region with a third of the ledger) before the shuffle.  Each
pair count is then recovered arithmetically: a day with ``N`` events matching
``k`` period rows contributes ``N * k`` pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.numeric import exact

MATCH_DATE = "MATCH_DATE"
COPIES = "COPIES"
EVENTS = "N"
AMOUNT_SUM = "AMOUNT_SUM"


def period_days(
    periods: DataFrame,
    start: str = "START_DATE",
    end: str = "END_DATE",
    day: str = MATCH_DATE,
) -> DataFrame:
    """One row per period row and calendar day it covers, both ends inclusive.

    Rows with a NULL or reversed period cover no day and disappear.
    """
    s, e = F.col(start), F.col(end)
    return periods.where(s <= e).withColumn(day, F.explode(F.sequence(s, e)))


def group_copies(df: DataFrame, columns: Sequence[str], copies: str = COPIES) -> DataFrame:
    """Merge identical rows over ``columns`` and count the copies.

    Grouping treats NULLs as equal, so repeated rows with NULL fields merge.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))


def daily_totals(
    events: DataFrame,
    keys: Sequence[str],
    amount: str = "AMOUNT",
    count_as: str = EVENTS,
    sum_as: str = AMOUNT_SUM,
) -> DataFrame:
    """Event count and exact amount sum per ``keys`` (NULL keys form groups)."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_as),
        F.sum(exact(amount)).alias(sum_as),
    )


def non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-NULL (those that can match a period)."""
    cond: Column | None = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def at_least_one(c: Column | str) -> Column:
    """``max(c, 1)`` with NULL as 0: the number of rows an outer join keeps."""
    col = F.col(c) if isinstance(c, str) else c
    return F.greatest(F.coalesce(col, F.lit(0)), F.lit(1)).cast("long")
