"""Promotion impact analyses.

Sales are attributed to the promotions of their region whose period contains
the sale date (the product category plays no part in matching).  As for
campaigns, measures are over (sale, promotion row) pairs, computed from day
totals: a day with ``N`` sales covered by a promotion row with ``COPIES``
identical copies contributes ``N * COPIES`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.bands import discount_band_fraction
from mercata.functions.dates import days_between, month_of, year_of
from mercata.functions.numeric import COUNT, exact, r2, safe_ratio, times
from mercata.operators.periods import at_least_one, daily_totals
from mercata.operators.relational import ordered, top_k
from mercata.plans.attribution import (
    DAY_KEYS,
    PROMOTION_COLUMNS,
    day_pairs,
    promotion_days,
    sales_by_day,
    sales_only,
)


def promotion_pairs(tx: DataFrame, promos: DataFrame, how: str = "inner") -> DataFrame:
    """Sale days crossed with the promotion rows covering them."""
    daily = sales_by_day(tx, matchable=(how == "inner"))
    return day_pairs(daily, promotion_days(promos), how)


def _pair_measures(*names: str) -> list:
    """Pair-weighted measures by name: NB_TRANSACTIONS, TOTAL_VENTES, PANIER_MOYEN, AVG_DISCOUNT_PCT."""
    n = F.sum("PAIRS")
    amount = F.sum(times("AMOUNT_SUM", "PAIR_COPIES"))
    disc = F.sum(times(exact("DISCOUNT_PERCENTAGE") * 100, "PAIRS"))
    weight = F.sum(F.when(F.col("DISCOUNT_PERCENTAGE").isNotNull(), F.col("PAIRS")))
    measures = {
        "NB_TRANSACTIONS": n.cast("long"),
        "TOTAL_VENTES": r2(amount),
        "PANIER_MOYEN": r2(safe_ratio(amount, n.cast(COUNT))),
        "AVG_DISCOUNT_PCT": r2(safe_ratio(disc, weight.cast(COUNT))),
    }
    return [measures[name].alias(name) for name in names]


BASKET = ("NB_TRANSACTIONS", "TOTAL_VENTES", "PANIER_MOYEN")


def promo_vs_none(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Sales during a matching promotion against sales outside any promotion.

    A sale in two promotions counts twice on the ``AVEC PROMOTION`` side.
    """
    pairs = promotion_pairs(tx, promos, "left")
    label = F.when(F.col("MATCHED"), "AVEC PROMOTION").otherwise("SANS PROMOTION")
    out = pairs.groupBy(label.alias("PERIODE")).agg(*_pair_measures(*BASKET))
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["PERIODE"])


def promo_vs_none_entity(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Promoted against unpromoted sales, each sale counted once."""
    covered = promotion_days(promos).select(*DAY_KEYS).distinct().withColumn("_covered", F.lit(True))
    daily = sales_by_day(tx).join(covered, DAY_KEYS, "left")
    label = F.when(F.col("_covered"), "AVEC PROMOTION").otherwise("SANS PROMOTION")
    out = daily.groupBy(label.alias("PERIODE")).agg(
        F.sum("N").cast("long").alias("NB_TRANSACTIONS"),
        r2(F.sum("AMOUNT_SUM")).alias("TOTAL_VENTES"),
        r2(safe_ratio(F.sum("AMOUNT_SUM"), F.sum("N").cast(COUNT))).alias("PANIER_MOYEN"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["PERIODE"])


def promo_by_category(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Promoted sales per promotion product category."""
    pairs = promotion_pairs(tx, promos)
    out = pairs.groupBy("PRODUCT_CATEGORY").agg(*_pair_measures(*BASKET, "AVG_DISCOUNT_PCT"))
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["PRODUCT_CATEGORY"])


def promo_by_discount_band(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Promoted sales per discount band of the promotion's fraction."""
    pairs = promotion_pairs(tx, promos)
    out = pairs.groupBy(discount_band_fraction("DISCOUNT_PERCENTAGE").alias("TRANCHE_REMISE")).agg(
        *_pair_measures(*BASKET)
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["TRANCHE_REMISE"])


def promo_by_region_type(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Promoted sales per region and promotion type."""
    pairs = promotion_pairs(tx, promos)
    out = pairs.groupBy("REGION", "PROMOTION_TYPE").agg(*_pair_measures(*BASKET, "AVG_DISCOUNT_PCT"))
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["REGION", "PROMOTION_TYPE"])


def promo_top_revenue(tx: DataFrame, promos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` promotions that drew the most sales revenue.

    Identical promotion rows merge into one group that counts each sale
    once per copy.
    """
    pairs = promotion_pairs(tx, promos)
    grouped = pairs.groupBy(*PROMOTION_COLUMNS).agg(
        F.sum("PAIRS").cast("long").alias("NB_TRANSACTIONS"),
        r2(F.sum(times("AMOUNT_SUM", "PAIR_COPIES"))).alias("TOTAL_VENTES"),
    )
    out = grouped.select(
        "PROMOTION_ID", "PROMOTION_TYPE", "PRODUCT_CATEGORY", "REGION",
        r2(exact("DISCOUNT_PERCENTAGE") * 100).alias("DISCOUNT_PCT"),
        "START_DATE", "END_DATE",
        days_between("START_DATE", "END_DATE").alias("DURATION_DAYS"),
        "NB_TRANSACTIONS", "TOTAL_VENTES",
    )
    return top_k(out, "TOTAL_VENTES", k, [c for c in out.columns if c != "TOTAL_VENTES"])


def promo_monthly(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Monthly promoted sales and mean discount; months without pairs are absent."""
    pairs = promotion_pairs(tx, promos)
    out = pairs.groupBy(
        year_of("TRANSACTION_DATE").alias("ANNEE"), month_of("TRANSACTION_DATE").alias("MOIS")
    ).agg(*_pair_measures("NB_TRANSACTIONS", "TOTAL_VENTES", "AVG_DISCOUNT_PCT"))
    return ordered(out, [], ["ANNEE", "MOIS"])


def reviews_vs_sales(reviews: DataFrame, tx: DataFrame) -> DataFrame:
    """Review ratings per product category beside sales booked under the same account code.

    The account code is only a proxy for the category; categories without
    such sales have NULL sales measures.
    """
    rated = reviews.where(F.col("PRODUCT_CATEGORY").isNotNull()).groupBy("PRODUCT_CATEGORY").agg(
        F.avg(exact("RATING_3")).alias("_rating"),
        F.count("REVIEW_ID").alias("NB_AVIS"),
    )
    sold = daily_totals(sales_only(tx), ["ACCOUNT_CODE"]).withColumnRenamed(
        "ACCOUNT_CODE", "PRODUCT_CATEGORY"
    )
    joined = rated.join(sold, "PRODUCT_CATEGORY", "left")
    out = joined.select(
        "PRODUCT_CATEGORY",
        r2("_rating").alias("AVG_RATING"),
        "NB_AVIS",
        F.col("N").cast("long").alias("NB_TRANSACTIONS"),
        r2("AMOUNT_SUM").alias("TOTAL_VENTES"),
        "_rating",
    )
    return ordered(out, [F.col("_rating").desc_nulls_last()], ["PRODUCT_CATEGORY"]).drop("_rating")


def _yearly_service(service: DataFrame) -> DataFrame:
    return (
        service.where(F.col("INTERACTION_DATE").isNotNull())
        .groupBy(year_of("INTERACTION_DATE").alias("ANNEE"))
        .agg(
            F.count(F.lit(1)).alias("_m"),
            F.avg(exact("CUSTOMER_SATISFACTION")).alias("_satisfaction"),
        )
    )


def _yearly_sales(tx: DataFrame) -> DataFrame:
    return daily_totals(
        sales_only(tx).withColumn("ANNEE", year_of("TRANSACTION_DATE")), ["ANNEE"]
    )


def satisfaction_vs_sales(tx: DataFrame, service: DataFrame) -> DataFrame:
    """Yearly satisfaction beside sales, every sale crossed with every interaction of its year.

    A year with ``n`` sales and ``m >= 1`` interactions reports ``n x m``
    transactions; the pairs are counted, never built.
    """
    joined = _yearly_sales(tx).join(_yearly_service(service), "ANNEE", "left")
    weight = at_least_one("_m")
    out = joined.select(
        "ANNEE",
        r2("_satisfaction").alias("AVG_SATISFACTION"),
        (F.col("N") * weight).cast("long").alias("NB_TRANSACTIONS"),
        r2(times("AMOUNT_SUM", weight)).alias("TOTAL_VENTES"),
    )
    return ordered(out, [], ["ANNEE"])


def satisfaction_vs_sales_entity(tx: DataFrame, service: DataFrame) -> DataFrame:
    """Yearly satisfaction beside the year's sales, each sale counted once."""
    joined = _yearly_sales(tx).join(_yearly_service(service), "ANNEE", "left")
    out = joined.select(
        "ANNEE",
        r2("_satisfaction").alias("AVG_SATISFACTION"),
        F.col("N").cast("long").alias("NB_TRANSACTIONS"),
        r2("AMOUNT_SUM").alias("TOTAL_VENTES"),
    )
    return ordered(out, [], ["ANNEE"])

