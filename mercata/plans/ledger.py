"""Ledger-wide sales reports: per-entity trends, top entities, revenue alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.dates import month_of, year_of
from mercata.functions.numeric import exact, r2
from mercata.operators.relational import ordered, top_k
from mercata.plans.attribution import sales_only


def entity_monthly_sales(tx: DataFrame) -> DataFrame:
    """Sales count and revenue per (ENTITY, year, month) over the whole ledger.

    One entity may hold a large share of the ledger; partial aggregation
    collapses it per task before the shuffle.
    """
    d = F.col("TRANSACTION_DATE")
    out = sales_only(tx).groupBy("ENTITY", year_of(d).alias("ANNEE"), month_of(d).alias("MOIS")).agg(
        F.count(F.lit(1)).alias("NB_TRANSACTIONS"),
        r2(F.sum(exact("AMOUNT"))).alias("TOTAL_VENTES"),
    )
    return ordered(out, [], ["ENTITY", "ANNEE", "MOIS"])


def sales_top_entities_approx(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities with the highest sales, from binary floating-point sums.

    Summing DOUBLEs instead of exact decimals keeps the aggregation buffer a
    primitive, which is markedly cheaper on a very large ledger; the
    relative error of a double sum of positive amounts is bounded by
    ``n x 2^-53`` (far below 1%), so the ranking and totals stay within the
    1% tolerance that this report promises.
    """
    out = sales_only(tx).groupBy("ENTITY").agg(F.round(F.sum("AMOUNT"), 2).alias("TOTAL_VENTES"))
    return top_k(out, "TOTAL_VENTES", k, ["ENTITY"])


def revenue_anomaly_alerts(
    tx: DataFrame, history: int = 12, min_history: int = 3, threshold: float = 2.0
) -> DataFrame:
    """Flag months whose revenue in a region is unexpectedly low.

    Monthly sales revenue per region is compared with the mean and standard
    deviation of the same region's previous ``history`` months.  A month is
    flagged when at least ``min_history`` earlier months exist and its
    revenue lies more than ``threshold`` deviations below that mean.  Sales
    without a region or date are left out: they belong to no period.

    The window runs over the monthly totals (regions x months rows), never
    over the ledger itself.
    """
    d = F.col("TRANSACTION_DATE")
    monthly = (
        sales_only(tx)
        .where(d.isNotNull() & F.col("REGION").isNotNull())
        .groupBy("REGION", year_of(d).alias("ANNEE"), month_of(d).alias("MOIS"))
        .agg(F.count(F.lit(1)).alias("NB_TRANSACTIONS"), F.sum(exact("AMOUNT")).alias("_revenue"))
        .withColumn("_revenue", F.col("_revenue").cast("double"))
    )
    # Every calendar month between a region's first and last sale counts, one without sales as zero.
    month = F.make_date("ANNEE", "MOIS", F.lit(1))
    spans = monthly.groupBy("REGION").agg(F.explode(F.sequence(F.min(month), F.max(month), F.expr("interval 1 month"))).alias("_month"))
    calendar = spans.select("REGION", year_of("_month").alias("ANNEE"), month_of("_month").alias("MOIS"))
    monthly = calendar.join(monthly, ["REGION", "ANNEE", "MOIS"], "left").fillna(0, ["NB_TRANSACTIONS", "_revenue"])
    w = (
        Window.partitionBy("REGION")
        .orderBy("ANNEE", "MOIS")
        .rowsBetween(-history, -1)
    )
    scored = monthly.select(
        "REGION", "ANNEE", "MOIS", "NB_TRANSACTIONS", "_revenue",
        F.count("_revenue").over(w).alias("HISTORY_MONTHS"),
        F.avg("_revenue").over(w).alias("_mean"),
        F.stddev_samp("_revenue").over(w).alias("_std"),
    )
    z = F.try_divide(F.col("_revenue") - F.col("_mean"), F.col("_std"))
    out = scored.select(
        "REGION", "ANNEE", "MOIS", "NB_TRANSACTIONS",
        F.round("_revenue", 2).alias("TOTAL_VENTES"),
        F.round("_mean", 2).alias("EXPECTED_VENTES"),
        F.round(z, 2).alias("Z_SCORE"),
        "HISTORY_MONTHS",
        F.coalesce(
            (F.col("HISTORY_MONTHS") >= min_history) & (z < -threshold), F.lit(False)
        ).alias("IS_ALERT"),
    )
    return ordered(out, [], ["REGION", "ANNEE", "MOIS"])
