"""Attributing sales to the promotions and campaigns of their region and day.

A sale (a clean ledger row of type ``SALE``) matches a promotion or campaign
row when REGION is equal and TRANSACTION_DATE lies in its inclusive period.
These helpers build the pieces every analysis shares:

* :func:`sales_by_day` - sale count and exact amount per (REGION, day);
* :func:`promotion_days` / :func:`campaign_days` - identical period rows
  merged with a copy count, exploded to the days they cover;
* :func:`day_pairs` - each sale day crossed with the period rows covering it,
  carrying the pair arithmetic (``N`` sales x ``COPIES`` rows).

The analyses then aggregate these small tables; the ledger itself is read
once and reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.periods import (
    COPIES,
    MATCH_DATE,
    daily_totals,
    group_copies,
    non_null,
    period_days,
)

SALE = "SALE"
DAY_KEYS = ["REGION", "TRANSACTION_DATE"]

PROMOTION_COLUMNS = [
    "PROMOTION_ID", "PRODUCT_CATEGORY", "PROMOTION_TYPE", "DISCOUNT_PERCENTAGE",
    "START_DATE", "END_DATE", "REGION",
]
CAMPAIGN_COLUMNS = [
    "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "PRODUCT_CATEGORY", "TARGET_AUDIENCE",
    "START_DATE", "END_DATE", "REGION", "BUDGET", "REACH", "CONVERSION_RATE",
]


def sales_only(tx: DataFrame) -> DataFrame:
    """Clean ledger rows of type SALE (applied before any outer join)."""
    return tx.where(F.col("TRANSACTION_TYPE") == SALE)


def sales_by_day(tx: DataFrame, extra_keys: list[str] | None = None, matchable: bool = False) -> DataFrame:
    """Sale count ``N`` and exact ``AMOUNT_SUM`` per (REGION, TRANSACTION_DATE).

    NULL region or date rows form their own groups unless ``matchable``, in
    which case only rows that can match a period are kept.
    """
    sales = sales_only(tx)
    if matchable:
        sales = non_null(sales, DAY_KEYS)
    return daily_totals(sales, DAY_KEYS + list(extra_keys or []))


def _days(periods: DataFrame, columns: list[str]) -> DataFrame:
    """Identical period rows merged (``COPIES``), one row per covered day."""
    return period_days(group_copies(periods, columns)).withColumnRenamed(
        MATCH_DATE, "TRANSACTION_DATE"
    )


def promotion_days(promos: DataFrame) -> DataFrame:
    return _days(promos, PROMOTION_COLUMNS)


def campaign_days(campaigns: DataFrame) -> DataFrame:
    return _days(campaigns, CAMPAIGN_COLUMNS)


def day_pairs(daily: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Sale days joined to the period rows covering them.

    Adds ``PAIRS`` (sale x period-row pairs, or the sales alone when
    unmatched) and ``MATCHED``.  With ``how="left"`` every sale day is kept.
    """
    joined = daily.join(days, DAY_KEYS, how)
    copies = F.coalesce(F.col(COPIES), F.lit(1)).cast("long")
    return joined.withColumns(
        {
            "MATCHED": F.col(COPIES).isNotNull(),
            "PAIRS": F.col("N") * copies,
            "PAIR_COPIES": copies,
        }
    )


def period_totals(daily: DataFrame, days: DataFrame, columns: list[str]) -> DataFrame:
    """Per distinct period row: ``COPIES``, matched sales ``N_SALES`` and ``AMOUNT_SUM``.

    Every period row is kept; without sales ``N_SALES`` is 0 and the sum NULL.
    """
    joined = days.join(non_null(daily, DAY_KEYS), DAY_KEYS, "left")
    return joined.groupBy(*columns, COPIES).agg(
        F.coalesce(F.sum("N"), F.lit(0)).cast("long").alias("N_SALES"),
        F.sum("AMOUNT_SUM").alias("AMOUNT_SUM"),
    )
