"""The three marts and the one-row-per-sale variant of the sales mart.

* :func:`sales_enriched` (VENTES_ENRICHIES): every sale crossed with its
  matching promotions, campaigns and same-day shipments of its region.
* :func:`promotion_kpis` (PROMOTIONS_ACTIVES): every promotion with the
  sales and reviews of its region/category and period.
* :func:`customers_enriched` (CLIENTS_ENRICHIS): customers with age and
  income bands and the service measures of their region.
* :func:`sales_one_row`: the sales mart at one row per sale.

Join strategy.  Promotion and campaign calendars (one row per period row
and covered day) are small and are broadcast after a size check, so the
ledger is never shuffled to attach them.  Shipments grow with the data and
are joined by a shuffle on (region, day).  The sales mart's size is inherent (sales x promotions x campaigns x
shipments of the day); reports over it use the weighted facts in
:mod:`mercata.plans.dashboards` instead of rebuilding it.

The mart is many times larger than its sources, so nothing may sort or shuffle
its rows.  Its sales are sorted before they multiply and the joins keep that
order: the rows go to their folders as they come, and the alike rows of a day
stand together, where Parquet stores them in a fraction of the space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.bands import age_band, income_band, satisfaction_segment
from mercata.functions.dates import (
    age_years,
    as_of_date,
    days_between,
    is_active,
    month_of,
    weekday_of,
    year_of,
)
from mercata.functions.numeric import COUNT, exact, r2, safe_ratio, times
from mercata.operators.broadcast import broadcast_all_if_small, broadcast_if_small
from mercata.operators.duplicates import keep_first
from mercata.operators.partitioning import ensure_parallelism
from mercata.operators.periods import COPIES, MATCH_DATE, at_least_one, non_null, period_days
from mercata.plans.attribution import (
    DAY_KEYS,
    PROMOTION_COLUMNS,
    promotion_days,
    sales_by_day,
    sales_only,
)

SALE_COLUMNS = [
    "TRANSACTION_ID", "TRANSACTION_DATE", "ANNEE", "MOIS", "JOUR_SEMAINE", "TRANSACTION_TYPE",
    "AMOUNT", "PAYMENT_METHOD", "ENTITY", "REGION", "ACCOUNT_CODE",
]
PROMO_PART = ["PROMOTION_ID", "PROMOTION_TYPE", "PROMO_PRODUCT_CATEGORY", "DISCOUNT_PERCENTAGE", "IS_PROMO"]
CAMPAIGN_PART = [
    "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE", "CAMPAIGN_BUDGET",
    "CAMPAIGN_REACH", "CAMPAIGN_CONVERSION_RATE", "IS_CAMPAIGN",
]
SHIPMENT_PART = [
    "SHIPMENT_ID", "SHIPPING_METHOD", "SHIPPING_STATUS", "SHIPPING_COST", "CARRIER",
    "DESTINATION_REGION", "ESTIMATED_LEAD_DAYS",
]
SALES_MART_COLUMNS = SALE_COLUMNS + PROMO_PART + CAMPAIGN_PART + SHIPMENT_PART


def _dated(periods: DataFrame) -> DataFrame:
    return period_days(periods).withColumnRenamed(MATCH_DATE, "TRANSACTION_DATE")


def promotion_lookup(promos: DataFrame) -> DataFrame:
    """Promotion columns of the sales mart, one row per promotion row and day."""
    return _dated(promos).select(
        *DAY_KEYS, "PROMOTION_ID", "PROMOTION_TYPE",
        F.col("PRODUCT_CATEGORY").alias("PROMO_PRODUCT_CATEGORY"), "DISCOUNT_PERCENTAGE",
        F.col("START_DATE").alias("_start"), F.col("END_DATE").alias("_end"),
    )


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """Campaign columns of the sales mart, one row per campaign row and day."""
    return _dated(campaigns).select(
        *DAY_KEYS, "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE",
        F.col("BUDGET").alias("CAMPAIGN_BUDGET"), F.col("REACH").alias("CAMPAIGN_REACH"),
        F.col("CONVERSION_RATE").alias("CAMPAIGN_CONVERSION_RATE"),
        F.col("PRODUCT_CATEGORY").alias("_category"),
        F.col("START_DATE").alias("_start"), F.col("END_DATE").alias("_end"),
    )


def shipment_lookup(shipments: DataFrame) -> DataFrame:
    """Shipment columns of the sales mart, keyed by destination region and ship date."""
    return non_null(shipments, ["DESTINATION_REGION", "SHIP_DATE"]).select(
        F.col("DESTINATION_REGION").alias("REGION"),
        F.col("SHIP_DATE").alias("TRANSACTION_DATE"),
        "SHIPMENT_ID", "SHIPPING_METHOD", F.col("STATUS").alias("SHIPPING_STATUS"),
        "SHIPPING_COST", "CARRIER", "DESTINATION_REGION",
        days_between("SHIP_DATE", "ESTIMATED_DELIVERY").alias("ESTIMATED_LEAD_DAYS"),
        F.col("ORDER_ID").alias("_order"), F.col("ESTIMATED_DELIVERY").alias("_delivery"),
        F.col("DESTINATION_COUNTRY").alias("_country"),
    )


def _sale_part(tx: DataFrame) -> DataFrame:
    d = F.col("TRANSACTION_DATE")
    return ensure_parallelism(sales_only(tx)).withColumns(
        {"ANNEE": year_of(d), "MOIS": month_of(d), "JOUR_SEMAINE": weekday_of(d)}
    )


def _flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "IS_PROMO": F.col("PROMOTION_ID").isNotNull(),
            "IS_CAMPAIGN": F.col("CAMPAIGN_ID").isNotNull(),
        }
    ).select(*SALES_MART_COLUMNS)


def sales_enriched(
    tx: DataFrame, promos: DataFrame, campaigns: DataFrame, shipments: DataFrame, folders: str = "ANNEE"
) -> DataFrame:
    """The sales fact mart, 31 columns.

    One row per (sale, matching promotion row or none, matching campaign row
    or none, shipment to the sale's region on the sale's day or none).  A
    sale without any match gives one row with NULL right-hand columns.  This
    is the documented multiplication of the mart; :func:`sales_one_row`
    gives one row per sale.  Each task's rows come sorted by ``folders``, ANNEE
    or TRANSACTION_DATE, ready to be stored in one folder for each of its values.
    """
    promo = promotion_lookup(promos).select(*DAY_KEYS, *PROMO_PART[:-1])
    campaign = campaign_lookup(campaigns).select(*DAY_KEYS, *CAMPAIGN_PART[:-1])
    shipment = shipment_lookup(shipments).select(*DAY_KEYS, *SHIPMENT_PART).withColumn("ANNEE", year_of("TRANSACTION_DATE"))
    keys = list(dict.fromkeys([folders, "TRANSACTION_DATE", "REGION"]))
    promo, campaign = broadcast_all_if_small(promo, campaign)
    # With a number of its own Spark keeps all tasks; it would merge them by the size of the sales, not of the mart.
    tasks = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    enriched = (
        # Shipments first: their shuffle then carries each sale once, not once per match.
        # A merge join sorts by its keys in their order.
        _sale_part(tx).repartition(tasks, *keys)
        .join(shipment.select(*keys, *SHIPMENT_PART).hint("merge"), keys, "left")
        .join(promo, DAY_KEYS, "left")
        .join(campaign, DAY_KEYS, "left")
    )
    return _flags(enriched)


def _first_per_day(lookup: DataFrame, order: list[tuple[str, str]], payload: list[str]) -> DataFrame:
    """The first row per (REGION, day) by ``order`` (NULLs last), keeping ``payload``.

    Lookups are calendars or per-day tables, small at any scale, so they are
    not spread first.
    """
    return keep_first(lookup, DAY_KEYS, order, spread=False).select(*DAY_KEYS, *payload)


def _ascending(*columns: str) -> list[tuple[str, str]]:
    return [(c, "asc") for c in columns]


def sales_one_row(
    tx: DataFrame, promos: DataFrame, campaigns: DataFrame, shipments: DataFrame
) -> DataFrame:
    """The sales mart at its documented grain: exactly one row per sale.

    Among matching promotions the latest START_DATE wins, then the lowest
    PROMOTION_ID, then the lowest remaining values; campaigns likewise.
    Among same-day shipments of the region the lowest SHIPMENT_ID wins,
    then the lowest remaining values.  Row count and amount total equal
    those of the sales.
    """
    promo = _first_per_day(
        promotion_lookup(promos),
        [("_start", "desc")]
        + _ascending("PROMOTION_ID", "PROMO_PRODUCT_CATEGORY", "PROMOTION_TYPE", "DISCOUNT_PERCENTAGE", "_end"),
        ["PROMOTION_ID", "PROMOTION_TYPE", "PROMO_PRODUCT_CATEGORY", "DISCOUNT_PERCENTAGE"],
    )
    campaign = _first_per_day(
        campaign_lookup(campaigns),
        [("_start", "desc")]
        + _ascending("CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "_category", "TARGET_AUDIENCE", "_end",
                     "CAMPAIGN_BUDGET", "CAMPAIGN_REACH", "CAMPAIGN_CONVERSION_RATE"),
        ["CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE", "CAMPAIGN_BUDGET",
         "CAMPAIGN_REACH", "CAMPAIGN_CONVERSION_RATE"],
    )
    shipment = _first_per_day(
        shipment_lookup(shipments),
        _ascending("SHIPMENT_ID", "_order", "_delivery", "SHIPPING_METHOD", "SHIPPING_STATUS", "SHIPPING_COST",
                   "_country", "CARRIER", "DESTINATION_REGION", "ESTIMATED_LEAD_DAYS"),
        ["SHIPMENT_ID", "SHIPPING_METHOD", "SHIPPING_STATUS", "SHIPPING_COST", "CARRIER",
         "DESTINATION_REGION", "ESTIMATED_LEAD_DAYS"],
    )
    promo, campaign, shipment = broadcast_all_if_small(promo, campaign, shipment)
    enriched = (
        _sale_part(tx)
        .join(promo, DAY_KEYS, "left")
        .join(campaign, DAY_KEYS, "left")
        .join(shipment, DAY_KEYS, "left")
    )
    return _flags(enriched)


PROMOTION_MART_COLUMNS = [
    "PROMOTION_ID", "PROMOTION_TYPE", "PRODUCT_CATEGORY", "REGION", "START_DATE", "END_DATE",
    "DISCOUNT_PCT", "DURATION_DAYS", "NB_TRANSACTIONS", "TOTAL_VENTES", "PANIER_MOYEN",
    "AVG_RATING", "NB_AVIS", "IS_ACTIVE",
]


def _promotion_matches(tx: DataFrame, promos: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct promotion row: copies, matched sales (n, S) and reviews (m, ratings)."""
    days = promotion_days(promos)
    sales = sales_by_day(tx, matchable=True)
    rated = (
        non_null(reviews, ["PRODUCT_CATEGORY", "REVIEW_DATE"])
        .groupBy("PRODUCT_CATEGORY", F.col("REVIEW_DATE").alias("TRANSACTION_DATE"))
        .agg(
            F.count(F.lit(1)).alias("_reviews"),
            F.sum(exact("RATING_3")).alias("_rating_sum"),
            F.count("RATING_3").alias("_rated"),
        )
    )
    joined = days.join(sales, DAY_KEYS, "left").join(
        rated, ["PRODUCT_CATEGORY", "TRANSACTION_DATE"], "left"
    )
    return joined.groupBy(*PROMOTION_COLUMNS, COPIES).agg(
        F.coalesce(F.sum("N"), F.lit(0)).cast("long").alias("_n"),
        F.sum("AMOUNT_SUM").alias("_amount"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("_m"),
        F.sum("_rating_sum").alias("_rating_sum"),
        F.sum("_rated").alias("_rated"),
    )


def _promotion_mart(matches: DataFrame, as_of, n: Column, amount: Column, m: Column) -> DataFrame:
    today = as_of_date(as_of)
    return matches.select(
        "PROMOTION_ID", "PROMOTION_TYPE", "PRODUCT_CATEGORY", "REGION", "START_DATE", "END_DATE",
        r2(exact("DISCOUNT_PERCENTAGE") * 100).alias("DISCOUNT_PCT"),
        days_between("START_DATE", "END_DATE").alias("DURATION_DAYS"),
        n.cast("long").alias("NB_TRANSACTIONS"),
        r2(amount).alias("TOTAL_VENTES"),
        r2(safe_ratio("_amount", F.col("_n").cast(COUNT))).alias("PANIER_MOYEN"),
        r2(safe_ratio("_rating_sum", F.col("_rated").cast(COUNT))).alias("AVG_RATING"),
        m.cast("long").alias("NB_AVIS"),
        is_active("START_DATE", "END_DATE", today).alias("IS_ACTIVE"),
    )


def promotion_kpis(tx: DataFrame, promos: DataFrame, reviews: DataFrame, as_of=None) -> DataFrame:
    """The promotion mart: every clean promotion with its sales and review measures.

    Identical promotion rows merge into one group.  Per promotion row the
    matching sales and the matching reviews (same category, date in period)
    are crossed, as the mart has always done: with ``n`` sales of total
    ``S`` and ``m`` reviews, a row reports ``n x max(m, 1)`` transactions,
    ``S x max(m, 1)`` revenue and ``m x max(n, 1)`` reviews; means are
    unaffected.  :func:`promotion_kpis_entity` counts each once.
    """
    matches = _promotion_matches(tx, promos, reviews)
    cross_m = at_least_one("_m") * F.col(COPIES)
    cross_n = at_least_one("_n") * F.col(COPIES)
    return _promotion_mart(
        matches,
        as_of,
        n=F.col("_n") * cross_m,
        amount=times("_amount", cross_m),
        m=F.col("_m") * cross_n,
    )


def promotion_kpis_entity(tx: DataFrame, promos: DataFrame, reviews: DataFrame, as_of=None) -> DataFrame:
    """The promotion mart counting each matching sale and review once per promotion."""
    matches = _promotion_matches(tx, promos, reviews)
    return _promotion_mart(matches, as_of, n=F.col("_n"), amount=F.col("_amount"), m=F.col("_m"))


CUSTOMER_MART_COLUMNS = [
    "CUSTOMER_ID", "NAME", "DATE_OF_BIRTH", "AGE", "TRANCHE_AGE", "GENDER", "REGION", "COUNTRY",
    "CITY", "MARITAL_STATUS", "ANNUAL_INCOME", "TRANCHE_REVENU", "NB_INTERACTIONS",
    "AVG_SATISFACTION", "NB_RESOLVED", "NB_ESCALATED", "NB_FOLLOW_UP", "SEGMENT_SATISFACTION",
]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def region_service_measures(service: DataFrame) -> DataFrame:
    """Service measures per non-NULL REGION of the clean interactions."""
    return non_null(service, ["REGION"]).groupBy("REGION").agg(
        F.count_distinct("INTERACTION_ID").alias("NB_INTERACTIONS"),
        r2(F.avg(exact("CUSTOMER_SATISFACTION"))).alias("AVG_SATISFACTION"),
        _count_if(F.col("RESOLUTION_STATUS") == "RESOLVED").alias("NB_RESOLVED"),
        _count_if(F.col("RESOLUTION_STATUS") == "ESCALATED").alias("NB_ESCALATED"),
        _count_if(F.col("FOLLOW_UP_REQUIRED") == "YES").alias("NB_FOLLOW_UP"),
    )


def customers_enriched(customers: DataFrame, service: DataFrame, as_of=None) -> DataFrame:
    """The customer mart: demographics, age and income bands, regional service measures.

    Interactions carry no customer key, so each customer gets the measures of
    their region (all NULL, segment ``INCONNU``, when the region has none).
    The per-region table is tiny and is broadcast after a size check.
    """
    today = as_of_date(as_of)
    measures = broadcast_if_small(region_service_measures(service))
    joined = customers.join(measures, "REGION", "left")
    age = age_years("DATE_OF_BIRTH", today)
    return joined.withColumns(
        {
            "AGE": age,
            "TRANCHE_AGE": age_band(age),
            "TRANCHE_REVENU": income_band("ANNUAL_INCOME"),
            "SEGMENT_SATISFACTION": satisfaction_segment("AVG_SATISFACTION"),
        }
    ).select(*CUSTOMER_MART_COLUMNS)
