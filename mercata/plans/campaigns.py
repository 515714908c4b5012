"""Campaign performance analyses.

Inputs are the clean ledger and clean campaigns.  Measures are taken over
*pairs*: each campaign row with each sale of its region and period (or once
alone), or each sale with each matching campaign (or once alone), so a
budget is added once per matched sale and a sale in two campaigns counts
twice.  This is the documented behaviour of the reports; the ``*_entity``
variants count each sale and each campaign once instead.

Pairs are never materialised.  Sales are reduced to day totals and each
campaign row to its matched count ``n`` and amount ``S``; a campaign row then
stands for ``max(n, 1)`` pairs, which gives every pair-weighted sum and mean
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.dates import month_of, year_of
from mercata.functions.numeric import (
    COUNT,
    cost_per_acquisition,
    exact,
    r0,
    r2,
    roi_pct,
    safe_ratio,
    times,
)
from mercata.operators.periods import COPIES, at_least_one, non_null
from mercata.operators.relational import ordered, top_k
from mercata.plans.attribution import (
    CAMPAIGN_COLUMNS,
    DAY_KEYS,
    campaign_days,
    day_pairs,
    period_totals,
    sales_by_day,
)


def campaign_totals(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per distinct campaign row: copies, matched sales, revenue and pair count.

    ``PAIRS`` is the number of (campaign row, sale) pairs the row stands for,
    counting an unmatched row once; ``SALE_PAIRS`` only those with a sale.
    """
    totals = period_totals(sales_by_day(tx, matchable=True), campaign_days(campaigns), CAMPAIGN_COLUMNS)
    return totals.withColumns(
        {
            "PAIRS": F.col(COPIES) * at_least_one("N_SALES"),
            "SALE_PAIRS": F.col(COPIES) * F.col("N_SALES"),
            "REVENUE": times("AMOUNT_SUM", COPIES),
        }
    )


def _pair_sum(value, pairs: str = "PAIRS"):
    return F.sum(times(value, pairs))


def _pair_mean(value, pairs: str = "PAIRS"):
    """Mean of ``value`` over pairs, NULL values skipped."""
    weight = F.when(value.isNotNull(), F.col(pairs))
    return safe_ratio(F.sum(times(value, pairs)), F.sum(weight).cast(COUNT))


def _dimension(tx: DataFrame, campaigns: DataFrame, key: str) -> DataFrame:
    """Pair-weighted campaign measures per value of ``key`` (NULL is a group)."""
    totals = campaign_totals(tx, campaigns)
    budget_sum = _pair_sum(exact("BUDGET"))
    revenue = F.sum("REVENUE")
    return totals.groupBy(key).agg(
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES"),
        r2(budget_sum).alias("TOTAL_BUDGET"),
        r0(_pair_sum(exact("REACH"))).alias("TOTAL_REACH"),
        r2(_pair_mean(exact("CONVERSION_RATE") * 100)).alias("AVG_CONVERSION_PCT"),
        r0(_pair_mean(exact("REACH"))).alias("AVG_REACH"),
        F.sum("SALE_PAIRS").cast("long").alias("NB_TRANSACTIONS"),
        r2(revenue).alias("TOTAL_CA"),
        r2(safe_ratio(revenue, budget_sum)).alias("RATIO_CA_BUDGET"),
    )


def campaign_by_channel(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, reach, conversion and attributed revenue per campaign type, by ratio."""
    out = _dimension(tx, campaigns, "CAMPAIGN_TYPE").select(
        "CAMPAIGN_TYPE", "NB_CAMPAGNES", "TOTAL_BUDGET", "AVG_CONVERSION_PCT", "AVG_REACH",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("RATIO_CA_BUDGET").desc_nulls_last()], ["CAMPAIGN_TYPE"])


def campaign_by_region(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, reach, conversion and attributed revenue per region, by budget.

    Despite its historical title this reports totals; it computes no correlation.
    """
    out = _dimension(tx, campaigns, "REGION").select(
        "REGION", "NB_CAMPAGNES", "TOTAL_BUDGET", "TOTAL_REACH", "AVG_CONVERSION_PCT",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("TOTAL_BUDGET").desc_nulls_last()], ["REGION"])


def campaign_by_audience(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Conversion, reach and attributed revenue per target audience, by revenue."""
    out = _dimension(tx, campaigns, "TARGET_AUDIENCE").select(
        "TARGET_AUDIENCE", "NB_CAMPAGNES", "AVG_CONVERSION_PCT", "AVG_REACH",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("TOTAL_CA").desc_nulls_last()], ["TARGET_AUDIENCE"])


def campaign_by_category(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, conversion and attributed revenue per campaign product category.

    The category plays no part in matching sales.
    """
    out = _dimension(tx, campaigns, "PRODUCT_CATEGORY").select(
        "PRODUCT_CATEGORY", "NB_CAMPAGNES", "TOTAL_BUDGET", "AVG_CONVERSION_PCT",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("TOTAL_CA").desc_nulls_last()], ["PRODUCT_CATEGORY"])


ROI_RANKING_GROUP = [
    "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "PRODUCT_CATEGORY", "REGION",
    "TARGET_AUDIENCE", "BUDGET", "REACH", "CONVERSION_RATE",
]


def campaign_roi_ranking(tx: DataFrame, campaigns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` campaigns with the best return on investment.

    Campaign rows are grouped by every column except the dates, so a
    campaign listed for two periods counts its budget once.  Campaigns
    without sales have NULL revenue and ROI and sort last.
    """
    totals = campaign_totals(tx, campaigns)
    grouped = totals.groupBy(*ROI_RANKING_GROUP).agg(
        F.sum("SALE_PAIRS").cast("long").alias("NB_TRANSACTIONS"),
        F.sum("REVENUE").alias("_revenue"),
    )
    out = grouped.select(
        "CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_TYPE", "PRODUCT_CATEGORY", "REGION",
        "TARGET_AUDIENCE",
        r2(exact("BUDGET")).alias("BUDGET"),
        F.col("REACH"),
        r2(exact("CONVERSION_RATE") * 100).alias("CONVERSION_PCT"),
        "NB_TRANSACTIONS",
        r2("_revenue").alias("CA_GENERE"),
        roi_pct("_revenue", exact("BUDGET")).alias("ROI_PCT"),
        cost_per_acquisition("BUDGET", "REACH", "CONVERSION_RATE").alias("COST_PER_ACQUISITION"),
    )
    rest = [c for c in out.columns if c != "ROI_PCT"]
    return top_k(out, "ROI_PCT", k, rest)


def _sale_pairs(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every sale day crossed with its campaign rows (or alone)."""
    return day_pairs(sales_by_day(tx), campaign_days(campaigns), "left")


def campaign_vs_none(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sales made during a matching campaign against sales outside any campaign.

    A sale in two campaigns counts twice on the ``AVEC CAMPAGNE`` side.
    """
    pairs = _sale_pairs(tx, campaigns)
    amount = F.sum(times("AMOUNT_SUM", "PAIR_COPIES"))
    n = F.sum("PAIRS")
    out = pairs.groupBy(
        F.when(F.col("MATCHED"), "AVEC CAMPAGNE").otherwise("SANS CAMPAGNE").alias("PERIODE")
    ).agg(
        n.cast("long").alias("NB_TRANSACTIONS"),
        r2(amount).alias("TOTAL_VENTES"),
        r2(safe_ratio(amount, n.cast(COUNT))).alias("PANIER_MOYEN"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["PERIODE"])


def campaign_monthly_roi(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly campaign budget, revenue and ROI across all sales.

    Revenue includes sales outside any campaign; budgets are summed once per
    matched sale.  Sales without a date form the (NULL, NULL) month.
    """
    pairs = _sale_pairs(tx, campaigns)
    budget = F.sum(times(exact("BUDGET"), "PAIRS"))
    revenue = F.sum(times("AMOUNT_SUM", "PAIR_COPIES"))
    out = pairs.groupBy(
        year_of("TRANSACTION_DATE").alias("ANNEE"), month_of("TRANSACTION_DATE").alias("MOIS")
    ).agg(
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES_ACTIVES"),
        r2(budget).alias("TOTAL_BUDGET"),
        F.sum("PAIRS").cast("long").alias("NB_TRANSACTIONS"),
        r2(revenue).alias("TOTAL_CA"),
        roi_pct(revenue, budget).alias("ROI_PCT"),
    )
    return ordered(out, [], ["ANNEE", "MOIS"])


def _dimension_entity(tx: DataFrame, campaigns: DataFrame, key: str) -> DataFrame:
    """Campaign measures per ``key`` with each campaign row and each sale counted once.

    Campaign measures are over the clean campaign rows of the group; sales
    are those matching at least one campaign of the group, each once.
    """
    rows = campaigns.groupBy(key).agg(
        F.count_distinct("CAMPAIGN_ID").alias("NB_CAMPAGNES"),
        F.sum(exact("BUDGET")).alias("_budget"),
        F.sum(exact("REACH")).alias("_reach_sum"),
        F.avg(exact("CONVERSION_RATE") * 100).alias("_rate"),
        F.avg(exact("REACH")).alias("_reach"),
    )
    covered = campaign_days(campaigns).select(F.col(key).alias("_key"), *DAY_KEYS).distinct()
    daily = sales_by_day(tx, matchable=True)
    sales = covered.join(daily, DAY_KEYS).groupBy("_key").agg(
        F.sum("N").cast("long").alias("_n"),
        F.sum("AMOUNT_SUM").alias("_revenue"),
    )
    joined = rows.join(sales, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(
        key,
        "NB_CAMPAGNES",
        r2("_budget").alias("TOTAL_BUDGET"),
        r0("_reach_sum").alias("TOTAL_REACH"),
        r2("_rate").alias("AVG_CONVERSION_PCT"),
        r0("_reach").alias("AVG_REACH"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("NB_TRANSACTIONS"),
        r2("_revenue").alias("TOTAL_CA"),
        r2(safe_ratio("_revenue", "_budget")).alias("RATIO_CA_BUDGET"),
    )


def campaign_by_channel_entity(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign type, spend and revenue with each campaign and each sale counted once."""
    out = _dimension_entity(tx, campaigns, "CAMPAIGN_TYPE").select(
        "CAMPAIGN_TYPE", "NB_CAMPAGNES", "TOTAL_BUDGET", "AVG_CONVERSION_PCT", "AVG_REACH",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("RATIO_CA_BUDGET").desc_nulls_last()], ["CAMPAIGN_TYPE"])


def campaign_by_region_entity(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per region, spend, reach and revenue with each campaign and each sale counted once."""
    out = _dimension_entity(tx, campaigns, "REGION").select(
        "REGION", "NB_CAMPAGNES", "TOTAL_BUDGET", "TOTAL_REACH", "AVG_CONVERSION_PCT",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("TOTAL_BUDGET").desc_nulls_last()], ["REGION"])


def campaign_by_audience_entity(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per audience, conversion, reach and revenue with each campaign and each sale counted once."""
    out = _dimension_entity(tx, campaigns, "TARGET_AUDIENCE").select(
        "TARGET_AUDIENCE", "NB_CAMPAGNES", "AVG_CONVERSION_PCT", "AVG_REACH",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("TOTAL_CA").desc_nulls_last()], ["TARGET_AUDIENCE"])


def campaign_by_category_entity(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign category, spend and revenue with each campaign and each sale counted once."""
    out = _dimension_entity(tx, campaigns, "PRODUCT_CATEGORY").select(
        "PRODUCT_CATEGORY", "NB_CAMPAGNES", "TOTAL_BUDGET", "AVG_CONVERSION_PCT",
        "NB_TRANSACTIONS", "TOTAL_CA", "RATIO_CA_BUDGET",
    )
    return ordered(out, [F.col("TOTAL_CA").desc_nulls_last()], ["PRODUCT_CATEGORY"])


def campaign_vs_none_entity(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sales during at least one matching campaign against the others, each sale once."""
    covered = campaign_days(campaigns).select(*DAY_KEYS).distinct().withColumn("_covered", F.lit(True))
    daily = sales_by_day(tx).join(covered, DAY_KEYS, "left")
    label = F.when(F.col("_covered"), "AVEC CAMPAGNE").otherwise("SANS CAMPAGNE")
    n = F.sum("N")
    out = daily.groupBy(label.alias("PERIODE")).agg(
        n.cast("long").alias("NB_TRANSACTIONS"),
        r2(F.sum("AMOUNT_SUM")).alias("TOTAL_VENTES"),
        r2(safe_ratio(F.sum("AMOUNT_SUM"), n.cast(COUNT))).alias("PANIER_MOYEN"),
    )
    return ordered(out, [F.col("TOTAL_VENTES").desc_nulls_last()], ["PERIODE"])


def campaign_monthly_roi_entity(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly ROI with each sale and each matched campaign row counted once per month."""
    daily = sales_by_day(tx)
    month = [year_of("TRANSACTION_DATE").alias("ANNEE"), month_of("TRANSACTION_DATE").alias("MOIS")]
    sales = daily.groupBy(*month).agg(
        F.sum("N").cast("long").alias("NB_TRANSACTIONS"),
        F.sum("AMOUNT_SUM").alias("_revenue"),
    )
    matched = (
        campaign_days(campaigns)
        .join(non_null(daily, DAY_KEYS), DAY_KEYS)
        .select(*month, *CAMPAIGN_COLUMNS, COPIES)
        .distinct()
    )
    spend = matched.groupBy(F.col("ANNEE").alias("_y"), F.col("MOIS").alias("_m")).agg(
        F.count_distinct("CAMPAIGN_ID").alias("_active"),
        F.sum(times(exact("BUDGET"), COPIES)).alias("_budget"),
    )
    cond = F.col("ANNEE").eqNullSafe(F.col("_y")) & F.col("MOIS").eqNullSafe(F.col("_m"))
    joined = sales.join(spend, cond, "left")
    out = joined.select(
        "ANNEE",
        "MOIS",
        F.coalesce(F.col("_active"), F.lit(0)).cast("long").alias("NB_CAMPAGNES_ACTIVES"),
        r2("_budget").alias("TOTAL_BUDGET"),
        "NB_TRANSACTIONS",
        r2("_revenue").alias("TOTAL_CA"),
        roi_pct("_revenue", "_budget").alias("ROI_PCT"),
    )
    return ordered(out, [], ["ANNEE", "MOIS"])
