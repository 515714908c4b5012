"""Filterable dashboard reports: sales, marketing ROI and promotions.

Each report returns the table behind one dashboard panel.  Filters are
lists (``None`` or empty means all; a ``None`` inside a list matches NULL)
and a three-state promotion flag.

The sales and ROI reports are defined over the rows of the sales mart,
where a sale repeats once per matching promotion, campaign and same-day
shipment.  Rebuilding that mart for every panel would cost sales x
shipments-per-day rows, so the reports read a *fact*: rows that each stand
for ``MART_ROWS`` mart rows with amount ``AMOUNT_TOTAL``.

* :func:`sales_fact` / :func:`campaign_fact` build the fact from the clean
  tables at day grain: a day with ``N`` sales covered by ``NP`` promotion
  rows, ``NC`` campaign rows and ``NS`` shipments stands for
  ``N x max(NP,1) x max(NC,1) x max(NS,1)`` mart rows.
* :func:`mart_sales_fact` / :func:`mart_campaign_fact` read a stored mart
  (one row each), so the same reports run on the written table.

The promotion reports read the promotion mart, which has one row per
promotion and is small.

Both sides of every join here are day-level aggregates (regions x days), so
no explicit broadcast is needed: adaptive execution measures the shuffled
sides at run time and broadcasts the smaller one when it is under its limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.bands import discount_band_percent
from mercata.functions.dates import month_of, period_label, year_of
from mercata.functions.numeric import COUNT, exact, r2, roi_pct, safe_ratio, times
from mercata.operators.broadcast import broadcast_if_small
from mercata.operators.periods import COPIES, at_least_one, non_null
from mercata.operators.relational import (
    distinct_values,
    filter_flag,
    filter_in,
    ordered,
    top_k,
)
from mercata.plans.attribution import (
    CAMPAIGN_COLUMNS,
    DAY_KEYS,
    campaign_days,
    promotion_days,
    sales_by_day,
    sales_only,
)

# ---------------------------------------------------------------- facts


def day_weights(promos: DataFrame, campaigns: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per (REGION, day): promotion rows ``NP``, campaign rows ``NC``, shipments ``NS``.

    Bounded by regions x calendar days, whatever the volume of shipments.
    """
    p = promotion_days(promos).groupBy(*DAY_KEYS).agg(F.sum(COPIES).alias("NP"))
    c = campaign_days(campaigns).groupBy(*DAY_KEYS).agg(F.sum(COPIES).alias("NC"))
    s = (
        non_null(shipments, ["DESTINATION_REGION", "SHIP_DATE"])
        .groupBy(F.col("DESTINATION_REGION").alias("REGION"), F.col("SHIP_DATE").alias("TRANSACTION_DATE"))
        .agg(F.count(F.lit(1)).alias("NS"))
    )
    return p.join(c, DAY_KEYS, "full").join(s, DAY_KEYS, "full")


def sales_fact(
    tx: DataFrame,
    promos: DataFrame,
    campaigns: DataFrame,
    shipments: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sales mart rows summarised per (REGION, day) with their multiplicity.

    With more columns ``by`` a day has almost as many groups as sales, so each
    sale stands for itself and meets the small table of days where it is.
    """
    weights = day_weights(promos, campaigns, shipments)
    if by:
        sales = sales_only(tx).select(*DAY_KEYS, *by, F.lit(1).cast("long").alias("N"), exact("AMOUNT").alias("AMOUNT_SUM"))
        joined = sales.join(broadcast_if_small(weights), DAY_KEYS, "left")
    else:
        joined = sales_by_day(tx).join(weights, DAY_KEYS, "left")
    weight = at_least_one("NP") * at_least_one("NC") * at_least_one("NS")
    return joined.select(
        year_of("TRANSACTION_DATE").alias("ANNEE"),
        month_of("TRANSACTION_DATE").alias("MOIS"),
        "REGION",
        *by,
        F.coalesce(F.col("NP") > 0, F.lit(False)).alias("IS_PROMO"),
        F.coalesce(F.col("NC") > 0, F.lit(False)).alias("IS_CAMPAIGN"),
        (F.col("N") * weight).alias("MART_ROWS"),
        times("AMOUNT_SUM", weight).alias("AMOUNT_TOTAL"),
    )


def mart_sales_fact(mart: DataFrame) -> DataFrame:
    """The stored sales mart as a fact (each row stands for itself)."""
    return mart.select(
        "ANNEE", "MOIS", "REGION", "ENTITY", "IS_PROMO", "IS_CAMPAIGN",
        F.lit(1).cast("long").alias("MART_ROWS"),
        exact("AMOUNT").alias("AMOUNT_TOTAL"),
    )


CAMPAIGN_FACT_COLUMNS = [
    "ANNEE", "MOIS", "REGION", "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE",
    "TARGET_AUDIENCE", "CAMPAIGN_BUDGET", "MART_ROWS", "AMOUNT_TOTAL", "BUDGET_TOTAL",
    "RATE_TOTAL", "RATE_ROWS",
]


def campaign_fact(
    tx: DataFrame, promos: DataFrame, campaigns: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Campaign rows of the sales mart summarised per (sale day, campaign row)."""
    weights = day_weights(promos, campaigns, shipments).select(*DAY_KEYS, "NP", "NS")
    joined = (
        campaign_days(campaigns)
        .join(sales_by_day(tx, matchable=True), DAY_KEYS)
        .join(weights, DAY_KEYS, "left")
    )
    copies = F.col(COPIES) * at_least_one("NP") * at_least_one("NS")
    rows = F.col("N") * copies
    return joined.select(
        year_of("TRANSACTION_DATE").alias("ANNEE"),
        month_of("TRANSACTION_DATE").alias("MOIS"),
        "REGION", "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE",
        F.col("BUDGET").alias("CAMPAIGN_BUDGET"),
        rows.alias("MART_ROWS"),
        times("AMOUNT_SUM", copies).alias("AMOUNT_TOTAL"),
        times(exact("BUDGET"), rows).alias("BUDGET_TOTAL"),
        times(exact("CONVERSION_RATE") * 100, rows).alias("RATE_TOTAL"),
        F.when(F.col("CONVERSION_RATE").isNotNull(), rows).alias("RATE_ROWS"),
    )


def mart_campaign_fact(mart: DataFrame) -> DataFrame:
    """Campaign rows (IS_CAMPAIGN) of the stored sales mart as a fact."""
    rate = F.col("CAMPAIGN_CONVERSION_RATE")
    return mart.where(F.col("IS_CAMPAIGN")).select(
        "ANNEE", "MOIS", "REGION", "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE",
        "TARGET_AUDIENCE", "CAMPAIGN_BUDGET",
        F.lit(1).cast("long").alias("MART_ROWS"),
        exact("AMOUNT").alias("AMOUNT_TOTAL"),
        exact("CAMPAIGN_BUDGET").alias("BUDGET_TOTAL"),
        (exact(rate) * 100).alias("RATE_TOTAL"),
        F.when(rate.isNotNull(), F.lit(1).cast("long")).alias("RATE_ROWS"),
    )


# ------------------------------------------------------------ sales panels


def _sales_filter(fact: DataFrame, years=None, regions=None, promo: bool | None = None) -> DataFrame:
    return filter_flag(filter_in(fact, {"ANNEE": years, "REGION": regions}), "IS_PROMO", promo)


def _rows() -> Column:
    return F.sum("MART_ROWS")


def _amount() -> Column:
    return F.sum("AMOUNT_TOTAL")


def _basket() -> Column:
    return r2(safe_ratio(_amount(), _rows().cast(COUNT)))


def sales_year_options(fact: DataFrame) -> DataFrame:
    """Years of the sales mart, NULL included and last."""
    return distinct_values(fact, "ANNEE")


def sales_region_options(fact: DataFrame) -> DataFrame:
    """Regions of the sales mart, NULL included and last."""
    return distinct_values(fact, "REGION")


def sales_summary(fact: DataFrame, years=None, regions=None, promo=None) -> DataFrame:
    """Mart rows, revenue, mean amount and distinct regions (0, NULL, NULL, 0 when empty)."""
    return _sales_filter(fact, years, regions, promo).agg(
        F.coalesce(_rows(), F.lit(0)).cast("long").alias("NB_TRANSACTIONS"),
        r2(_amount()).alias("TOTAL_VENTES"),
        _basket().alias("PANIER_MOYEN"),
        F.count_distinct("REGION").alias("NB_REGIONS"),
    )


def sales_monthly(fact: DataFrame, years=None, regions=None, promo=None) -> DataFrame:
    """Monthly revenue with a ``YYYY-MM`` label, chronological."""
    out = _sales_filter(fact, years, regions, promo).groupBy("ANNEE", "MOIS").agg(
        r2(_amount()).alias("TOTAL_VENTES")
    ).withColumn("PERIODE", period_label("ANNEE", "MOIS"))
    return ordered(out, [], ["ANNEE", "MOIS"])


def sales_by_region(fact: DataFrame, years=None, regions=None, promo=None) -> DataFrame:
    """Mart rows and revenue per region, by revenue."""
    out = _sales_filter(fact, years, regions, promo).groupBy("REGION").agg(
        _rows().cast("long").alias("NB_TRANSACTIONS"), r2(_amount()).alias("TOTAL_VENTES")
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["REGION"])


def sales_promo_split(fact: DataFrame, years=None, regions=None, promo=None) -> DataFrame:
    """Mart rows with and without a promotion."""
    label = F.when(F.col("IS_PROMO"), "Avec promotion").otherwise("Sans promotion")
    out = _sales_filter(fact, years, regions, promo).groupBy(label.alias("PERIODE")).agg(
        _rows().cast("long").alias("NB_TRANSACTIONS"),
        r2(_amount()).alias("TOTAL_VENTES"),
        _basket().alias("PANIER_MOYEN"),
    )
    return ordered(out, [], ["PERIODE"])


def sales_top_entities(fact: DataFrame, years=None, regions=None, promo=None, k: int = 10) -> DataFrame:
    """The ``k`` entities with the highest revenue (``fact`` must carry ENTITY)."""
    out = _sales_filter(fact, years, regions, promo).groupBy("ENTITY").agg(
        r2(_amount()).alias("TOTAL_VENTES")
    )
    return top_k(out, "TOTAL_VENTES", k, ["ENTITY"])


# -------------------------------------------------------------- ROI panels


def _roi_filter(fact: DataFrame, types=None, audiences=None) -> DataFrame:
    return filter_in(fact, {"CAMPAIGN_TYPE": types, "TARGET_AUDIENCE": audiences})


def _budget() -> Column:
    return F.sum("BUDGET_TOTAL")


def _conversion() -> Column:
    return r2(safe_ratio(F.sum("RATE_TOTAL"), F.sum("RATE_ROWS").cast(COUNT)))


def roi_type_options(fact: DataFrame) -> DataFrame:
    return distinct_values(fact, "CAMPAIGN_TYPE", drop_null=True)


def roi_audience_options(fact: DataFrame) -> DataFrame:
    return distinct_values(fact, "TARGET_AUDIENCE", drop_null=True)


def roi_summary(fact: DataFrame, types=None, audiences=None) -> DataFrame:
    """Campaigns, spend, revenue, conversion and global ROI (0 and NULLs when empty)."""
    return _roi_filter(fact, types, audiences).agg(
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES"),
        r2(_budget()).alias("TOTAL_BUDGET"),
        r2(_amount()).alias("TOTAL_VENTES"),
        _conversion().alias("AVG_CONVERSION"),
        roi_pct(_amount(), _budget()).alias("ROI_GLOBAL"),
    )


def roi_by_type(fact: DataFrame, types=None, audiences=None) -> DataFrame:
    """Spend, revenue, conversion and ROI per campaign type, by ROI."""
    out = _roi_filter(fact, types, audiences).groupBy("CAMPAIGN_TYPE").agg(
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES"),
        r2(_budget()).alias("TOTAL_BUDGET"),
        r2(_amount()).alias("TOTAL_VENTES"),
        _conversion().alias("AVG_CONVERSION"),
        roi_pct(_amount(), _budget()).alias("ROI_PCT"),
    )
    return ordered(out, [F.col("ROI_PCT").desc_nulls_last()], ["CAMPAIGN_TYPE"])


def roi_by_audience(fact: DataFrame, types=None, audiences=None) -> DataFrame:
    """Revenue, conversion and ROI per target audience, by revenue."""
    out = _roi_filter(fact, types, audiences).groupBy("TARGET_AUDIENCE").agg(
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES"),
        r2(_amount()).alias("TOTAL_VENTES"),
        _conversion().alias("AVG_CONVERSION"),
        roi_pct(_amount(), _budget()).alias("ROI_PCT"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["TARGET_AUDIENCE"])


def roi_top_campaigns(fact: DataFrame, types=None, audiences=None, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the best ROI, each budget counted once."""
    grouped = _roi_filter(fact, types, audiences).groupBy(
        "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE", "REGION", "CAMPAIGN_BUDGET"
    ).agg(_amount().alias("_revenue"), _conversion().alias("CONVERSION_PCT"))
    out = grouped.select(
        "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE", "REGION",
        r2(exact("CAMPAIGN_BUDGET")).alias("BUDGET"),
        r2("_revenue").alias("TOTAL_VENTES"),
        "CONVERSION_PCT",
        roi_pct("_revenue", exact("CAMPAIGN_BUDGET")).alias("ROI_PCT"),
    )
    return top_k(out, "ROI_PCT", k, [c for c in out.columns if c != "ROI_PCT"])


def roi_monthly(fact: DataFrame, types=None, audiences=None) -> DataFrame:
    """Monthly campaign revenue, spend and ROI, chronological."""
    out = _roi_filter(fact, types, audiences).groupBy("ANNEE", "MOIS").agg(
        r2(_amount()).alias("TOTAL_VENTES"),
        r2(_budget()).alias("TOTAL_BUDGET"),
        roi_pct(_amount(), _budget()).alias("ROI_PCT"),
    ).withColumn("PERIODE", period_label("ANNEE", "MOIS"))
    return ordered(out, [], ["ANNEE", "MOIS"])


# -------------------------------------------------------- promotion panels


def _promo_filter(kpis: DataFrame, categories=None, regions=None) -> DataFrame:
    return filter_in(kpis, {"PRODUCT_CATEGORY": categories, "REGION": regions})


def _mean(c: str) -> Column:
    return r2(F.avg(exact(c)))


def promo_category_options(kpis: DataFrame) -> DataFrame:
    return distinct_values(kpis, "PRODUCT_CATEGORY")


def promo_region_options(kpis: DataFrame) -> DataFrame:
    return distinct_values(kpis, "REGION")


def promo_kpi_summary(kpis: DataFrame, categories=None, regions=None) -> DataFrame:
    """Headline figures; means are unweighted over promotions."""
    return _promo_filter(kpis, categories, regions).agg(
        F.count(F.lit(1)).alias("NB_PROMOTIONS"),
        _mean("DISCOUNT_PCT").alias("AVG_DISCOUNT"),
        r2(F.sum(exact("TOTAL_VENTES"))).alias("TOTAL_VENTES"),
        _mean("PANIER_MOYEN").alias("AVG_PANIER"),
        F.sum("NB_TRANSACTIONS").cast("long").alias("NB_TRANSACTIONS"),
    )


def promo_kpi_by_category(kpis: DataFrame, categories=None, regions=None) -> DataFrame:
    out = _promo_filter(kpis, categories, regions).groupBy("PRODUCT_CATEGORY").agg(
        F.count(F.lit(1)).alias("NB_PROMOTIONS"),
        _mean("DISCOUNT_PCT").alias("AVG_DISCOUNT"),
        r2(F.sum(exact("TOTAL_VENTES"))).alias("TOTAL_VENTES"),
        _mean("AVG_RATING").alias("AVG_RATING"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["PRODUCT_CATEGORY"])


def promo_kpi_by_region(kpis: DataFrame, categories=None, regions=None) -> DataFrame:
    out = _promo_filter(kpis, categories, regions).groupBy("REGION").agg(
        F.count(F.lit(1)).alias("NB_PROMOTIONS"),
        r2(F.sum(exact("TOTAL_VENTES"))).alias("TOTAL_VENTES"),
        _mean("DISCOUNT_PCT").alias("AVG_DISCOUNT"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["REGION"])


def promo_kpi_top(kpis: DataFrame, categories=None, regions=None, k: int = 10) -> DataFrame:
    out = _promo_filter(kpis, categories, regions).select(
        "PROMOTION_ID", "PROMOTION_TYPE", "PRODUCT_CATEGORY", "REGION", "DISCOUNT_PCT",
        "NB_TRANSACTIONS", "TOTAL_VENTES", "DURATION_DAYS",
    )
    return top_k(out, "TOTAL_VENTES", k, [c for c in out.columns if c != "TOTAL_VENTES"])


def promo_kpi_by_discount_band(kpis: DataFrame, categories=None, regions=None) -> DataFrame:
    out = _promo_filter(kpis, categories, regions).groupBy(
        discount_band_percent("DISCOUNT_PCT").alias("TRANCHE_REMISE")
    ).agg(
        F.count(F.lit(1)).alias("NB_PROMOTIONS"),
        r2(F.sum(exact("TOTAL_VENTES"))).alias("TOTAL_VENTES"),
        _mean("PANIER_MOYEN").alias("AVG_PANIER"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["TRANCHE_REMISE"])


# ------------------------------------------- ROI panels, each sale once


def campaign_matches(tx: DataFrame, campaigns: DataFrame, types=None, audiences=None) -> DataFrame:
    """Each distinct campaign row (with ``COPIES``) and each sale day it covers, with that day's sales.

    The campaign-type and audience filters apply to the campaigns.
    """
    filtered = filter_in(campaigns, {"CAMPAIGN_TYPE": types, "TARGET_AUDIENCE": audiences})
    d = F.col("TRANSACTION_DATE")
    return (
        campaign_days(filtered)
        .join(sales_by_day(tx, matchable=True), DAY_KEYS)
        .withColumns({"ANNEE": year_of(d), "MOIS": month_of(d)})
    )


def _entity_measures(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: each matched sale once and each matched campaign row once.

    Sales are distinct sale days of the group (a day's sales counted once
    however many of the group's campaigns cover it); campaign rows are
    distinct rows with their copies.  Without keys the result is one row.
    """
    keys = list(keys)
    sale_cols = list(dict.fromkeys(keys + DAY_KEYS + ["N", "AMOUNT_SUM"]))
    row_cols = list(dict.fromkeys(keys + CAMPAIGN_COLUMNS + [COPIES]))
    rate = exact("CONVERSION_RATE") * 100
    sale_aggs = [F.sum("N").cast("long").alias("_n"), F.sum("AMOUNT_SUM").alias("_revenue")]
    row_aggs = [
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES"),
        F.sum(times(exact("BUDGET"), COPIES)).alias("_budget"),
        F.sum(times(rate, COPIES)).alias("_rate_sum"),
        F.sum(F.when(F.col("CONVERSION_RATE").isNotNull(), F.col(COPIES))).alias("_rate_n"),
    ]
    sales = matches.select(*sale_cols).distinct()
    rows = matches.select(*row_cols).distinct()
    if not keys:
        joined = sales.agg(*sale_aggs).withColumn("_all", F.lit(0)).join(
            rows.agg(*row_aggs).withColumn("_all", F.lit(0)), "_all"
        )
    else:
        renamed = sales.groupBy(*[F.col(k).alias(f"_s_{k}") for k in keys]).agg(*sale_aggs)
        cond = None
        for k in keys:
            eq = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
            cond = eq if cond is None else cond & eq
        joined = rows.groupBy(*keys).agg(*row_aggs).join(renamed, cond, "left")
    return joined.withColumn(
        "_conversion", r2(safe_ratio("_rate_sum", F.col("_rate_n").cast(COUNT)))
    )


def roi_summary_entity(matches: DataFrame) -> DataFrame:
    """Headline campaign figures counting each sale and each campaign row once."""
    m = _entity_measures(matches, [])
    return m.select(
        F.coalesce(F.col("NB_CAMPAGNES"), F.lit(0)).alias("NB_CAMPAGNES"),
        r2("_budget").alias("TOTAL_BUDGET"),
        r2("_revenue").alias("TOTAL_VENTES"),
        F.col("_conversion").alias("AVG_CONVERSION"),
        roi_pct("_revenue", "_budget").alias("ROI_GLOBAL"),
    )


def roi_by_type_entity(matches: DataFrame) -> DataFrame:
    """Spend, revenue, conversion and ROI per campaign type, each sale and campaign once."""
    m = _entity_measures(matches, ["CAMPAIGN_TYPE"])
    out = m.select(
        "CAMPAIGN_TYPE", "NB_CAMPAGNES",
        r2("_budget").alias("TOTAL_BUDGET"),
        r2("_revenue").alias("TOTAL_VENTES"),
        F.col("_conversion").alias("AVG_CONVERSION"),
        roi_pct("_revenue", "_budget").alias("ROI_PCT"),
    )
    return ordered(out, [F.col("ROI_PCT").desc_nulls_last()], ["CAMPAIGN_TYPE"])


def roi_by_audience_entity(matches: DataFrame) -> DataFrame:
    """Revenue, conversion and ROI per audience, each sale and campaign once."""
    m = _entity_measures(matches, ["TARGET_AUDIENCE"])
    out = m.select(
        "TARGET_AUDIENCE", "NB_CAMPAGNES",
        r2("_revenue").alias("TOTAL_VENTES"),
        F.col("_conversion").alias("AVG_CONVERSION"),
        roi_pct("_revenue", "_budget").alias("ROI_PCT"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["TARGET_AUDIENCE"])


def roi_top_campaigns_entity(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the best ROI, each of their sales counted once."""
    keys = ["CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE", "REGION", "BUDGET"]
    m = _entity_measures(matches, keys)
    out = m.select(
        "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "TARGET_AUDIENCE", "REGION",
        r2(exact("BUDGET")).alias("BUDGET"),
        r2("_revenue").alias("TOTAL_VENTES"),
        F.col("_conversion").alias("CONVERSION_PCT"),
        roi_pct("_revenue", exact("BUDGET")).alias("ROI_PCT"),
    )
    return top_k(out, "ROI_PCT", k, [c for c in out.columns if c != "ROI_PCT"])


def roi_monthly_entity(matches: DataFrame) -> DataFrame:
    """Monthly campaign revenue, spend and ROI, each sale and campaign row once per month."""
    m = _entity_measures(matches, ["ANNEE", "MOIS"])
    out = m.select(
        "ANNEE", "MOIS",
        r2("_revenue").alias("TOTAL_VENTES"),
        r2("_budget").alias("TOTAL_BUDGET"),
        roi_pct("_revenue", "_budget").alias("ROI_PCT"),
        period_label("ANNEE", "MOIS").alias("PERIODE"),
    )
    return ordered(out, [], ["ANNEE", "MOIS"])
