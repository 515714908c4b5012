"""Exact money arithmetic and rounding.

Measures are DOUBLE in the tables, but every reported sum, mean and ratio is
computed on exact decimals and only then rounded half away from zero, so the
result does not depend on summation order or binary rounding (1.005 rounds to
1.01).  A DOUBLE converts to its shortest decimal text, so 14.11 stays 14.11.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Exact type for money and rates: 28 integer digits, 10 decimals.
EXACT = DecimalType(38, 10)
BEYOND_RANGE = "a measure of 10^28 or more cannot be counted exactly"
# Exact type for row counts used as multipliers.
COUNT = DecimalType(20, 0)
QUOTIENT = DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A DOUBLE as an exact decimal; a value of 10^28 or more fails the job.

    Such an amount cannot be counted exactly, and leaving it out of a sum
    unnoticed would be worse than stopping.
    """
    value = _col(c)
    number = value.try_cast(EXACT)
    return F.when(number.isNull() & value.isNotNull(), F.raise_error(F.lit(BEYOND_RANGE))).otherwise(number)


def times(value: Column | str, count: Column | str) -> Column:
    """Exact product of a decimal measure and a row count."""
    return _col(value) * _col(count).cast(COUNT)


def round_to(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returned as DOUBLE."""
    return F.round(_col(c), places).cast("double")


def r2(c: Column | str) -> Column:
    return round_to(c, 2)


def r0(c: Column | str) -> Column:
    return round_to(c, 0)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` cut (not rounded) after six decimals, NULL when ``b`` is 0 or NULL.

    Cutting keeps a quotient just under a half below it, so the report's own
    rounding is the only one.  The cut needs the product of quotient and
    divisor exactly: divisors under 10^9 with up to ten decimals, or under
    10^17 with up to two.
    """
    a, b = _col(a), _col(b)
    quotient = F.try_divide(a, b).cast(QUOTIENT)
    short, fine, wide = quotient.try_cast(DecimalType(18, 6)), b.try_cast(DecimalType(19, 10)), b.try_cast(DecimalType(19, 2))
    product = F.coalesce(short * fine, F.when(wide == b, short * wide))
    step = F.signum(quotient).cast(DecimalType(1, 0)) * F.lit(Decimal("0.000001"))
    return F.when(F.abs(product) > F.abs(a), (quotient - step).cast(QUOTIENT)).otherwise(quotient)


def pct(part: Column | str, whole: Column | str) -> Column:
    """r2(100 x part / whole), NULL when ``whole`` is 0."""
    return r2(safe_ratio(_col(part).cast(COUNT) * F.lit(100), _col(whole).cast(COUNT)))


def roi_pct(revenue: Column | str, budget: Column | str) -> Column:
    """r2((revenue - budget) / budget x 100), NULL without revenue or budget."""
    rev, bud = _col(revenue), _col(budget)
    return r2(safe_ratio((rev - bud) * F.lit(100), bud))


def cost_per_acquisition(budget: Column | str, reach: Column | str, rate: Column | str) -> Column:
    """r2(budget / (reach x rate)) when that product is positive, else NULL.

    The product of a whole reach and a rate keeps all ten decimals.  A reach
    with decimals of its own leaves room for six.
    """
    people, share = exact(reach), exact(rate)
    whole = people.try_cast(DecimalType(18, 0))
    fine = F.when(whole == people, whole * share.try_cast(DecimalType(19, 10)))

    def per(buyers: Column) -> Column:
        return F.when(buyers > 0, r2(safe_ratio(exact(budget), buyers)))

    return F.when(fine.isNotNull(), per(fine)).otherwise(per(people * share))
