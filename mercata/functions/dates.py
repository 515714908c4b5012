"""Calendar expressions used by the marts and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: str | _dt.date | Column | None) -> Column:
    """The reference date of a mart: a given date, or today when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def year_of(c: Column | str) -> Column:
    return F.year(_col(c)).cast("long")


def month_of(c: Column | str) -> Column:
    return F.month(_col(c)).cast("long")


def weekday_of(c: Column | str) -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """End minus start in days, so a one-day period gives 0."""
    return F.datediff(_col(end), _col(start)).cast("long")


def age_years(dob: Column | str, as_of: Column) -> Column:
    """Difference of calendar years between the birth date and ``as_of``."""
    return (F.year(as_of) - F.year(_col(dob))).cast("long")


def is_active(start: Column | str, end: Column | str, as_of: Column) -> Column:
    """``as_of`` lies in the inclusive period."""
    return as_of.between(_col(start), _col(end))


def period_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` with a zero-padded month; NULL if either part is NULL."""
    y, m = _col(year), _col(month)
    return F.when(
        y.isNotNull() & m.isNotNull(),
        F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0")),
    )
