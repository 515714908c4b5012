"""Row rules of the cleaning jobs, as Column predicates and DataFrame filters.

A rule whose value is unknown (a NULL key, an unparsable number, a missing
date) counts as failed, so a rule is always TRUE or FALSE and its negation
selects exactly the rejected rows.  Key checks stay plain ``IS NOT NULL``
conjuncts, which Spark pushes down to the Parquet reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_present(key: Column | str) -> Column:
    """The identifier is not NULL (it is not trimmed: a blank ID is present)."""
    return _col(key).isNotNull()


def positive(value: Column | str, allow_zero: bool = False) -> Column:
    """The parsed value is above zero (at least zero with ``allow_zero``)."""
    v = _col(value)
    return F.coalesce(v >= 0 if allow_zero else v > 0, F.lit(False))


def ordered_period(start: Column | str, end: Column | str) -> Column:
    """Both dates are known and the start is not after the end."""
    return F.coalesce(_col(start) <= _col(end), F.lit(False))


def all_of(*rules: Column) -> Column:
    """All rules hold."""
    return reduce(lambda a, b: a & b, rules)


def require_key(df: DataFrame, key: Column | str) -> DataFrame:
    return df.where(key_present(key))


def require_positive(df: DataFrame, value: Column | str, allow_zero: bool = False) -> DataFrame:
    return df.where(positive(value, allow_zero))


def require_ordered(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    return df.where(ordered_period(start, end))
