"""The time dimension: every day with its sales, running promotions and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.dates import month_of, weekday_of, year_of
from mercata.functions.numeric import exact, r2
from mercata.operators.periods import period_days
from mercata.plans.attribution import sales_only

#: 52 weeks: the same weekday of last year.
YEAR_OF_WEEKS = 364


def _running(periods: DataFrame, key: str, count: str) -> DataFrame:
    """Distinct ``key`` values whose period holds each day."""
    return period_days(periods, day="JOUR").groupBy("JOUR").agg(F.count_distinct(key).alias(count))


def sales_calendar(tx: DataFrame, promos: DataFrame, campaigns: DataFrame, start: str = "2021-01-01", end: str = "2024-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` without gaps.

    The year to date and last year's sales also count days before ``start``.
    Sales are reduced to days first; all that follows is as long as the calendar.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    reach = F.least(F.trunc(first, "year"), F.date_sub(first, YEAR_OF_WEEKS))
    days = tx.sparkSession.range(1).select(F.explode(F.sequence(reach, last)).alias("JOUR"))
    sales = sales_only(tx).groupBy(F.col("TRANSACTION_DATE").alias("JOUR")).agg(F.count("*").alias("_n"), F.sum(exact("AMOUNT")).alias("_amount"))
    daily = days.join(sales, "JOUR", "left").fillna(0, ["_n", "_amount"])
    year = Window.partitionBy(F.year("JOUR")).orderBy("JOUR")
    every_day = Window.partitionBy(F.lit(0)).orderBy("JOUR")  # a calendar, a few thousand rows
    told = daily.select(
        "JOUR", year_of("JOUR").alias("ANNEE"), F.quarter("JOUR").cast("long").alias("TRIMESTRE"), month_of("JOUR").alias("MOIS"),
        weekday_of("JOUR").alias("JOUR_SEMAINE"), F.col("_n").cast("long").alias("NB_TRANSACTIONS"), r2("_amount").alias("TOTAL_VENTES"),
        r2(F.sum("_amount").over(year)).alias("CUMUL_ANNEE"), r2(F.lag("_amount", YEAR_OF_WEEKS).over(every_day)).alias("VENTES_AN_DERNIER"))
    counted = told.where(F.col("JOUR") >= first).join(_running(promos, "PROMOTION_ID", "NB_PROMOTIONS"), "JOUR", "left")
    return counted.join(_running(campaigns, "CAMPAIGN_ID", "NB_CAMPAGNES"), "JOUR", "left").fillna(0, ["NB_PROMOTIONS", "NB_CAMPAGNES"])
