"""Sharing sales among the campaigns that can claim them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.numeric import exact
from mercata.operators.periods import period_days
from mercata.plans.attribution import DAY_KEYS, sales_by_day


def campaign_credit(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign its budget, matching sales and fair share of their revenue, with the return on that share.

    A sale is split equally among the campaigns of its region that run on its
    day.  That is each one's Shapley value, if a group of campaigns is worth
    the sales that any of them matches.  So the shares add up to the revenue of
    all sales with a campaign.  Rows with one CAMPAIGN_ID are one campaign, and
    repeated rows count once.  Without sales the amounts are NULL.

    All sales of a region and day have the same claimants, so the ledger is
    reduced to days first.
    """
    rows = campaigns.distinct()
    budgets = rows.groupBy("CAMPAIGN_ID").agg(F.sum(exact("BUDGET")).cast("double").alias("BUDGET"))
    days = period_days(rows, day="TRANSACTION_DATE").select("CAMPAIGN_ID", *DAY_KEYS).distinct()
    claimed = days.withColumn("_claimants", F.count("*").over(Window.partitionBy(*DAY_KEYS)))
    # Exact sums by number of claimants leave a single division for each.
    sums = claimed.join(sales_by_day(tx, matchable=True), DAY_KEYS).groupBy("CAMPAIGN_ID", "_claimants").agg(
        F.sum("N").alias("_n"), F.sum("AMOUNT_SUM").alias("_amount"))
    credit = sums.groupBy("CAMPAIGN_ID").agg(
        F.sum("_n").alias("NB_TRANSACTIONS"), F.sum("_amount").cast("double").alias("TOTAL_CA"),
        F.sum(F.col("_amount").cast("double") / F.col("_claimants")).alias("CA_CREDITE"))
    return budgets.join(credit, "CAMPAIGN_ID", "left").select(
        "CAMPAIGN_ID", "BUDGET", F.coalesce("NB_TRANSACTIONS", F.lit(0)).alias("NB_TRANSACTIONS"), "TOTAL_CA", "CA_CREDITE",
        ((F.col("CA_CREDITE") - F.col("BUDGET")) / F.col("BUDGET") * 100).alias("ROI_PCT"))
