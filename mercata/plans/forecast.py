"""Monthly sales per region and product category: what was sold, and what to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.numeric import exact, r2
from mercata.plans.attribution import sales_only

KNOWN_MONTHS, FUTURE_MONTHS = 12, 3
#: Months that the level and the season are measured over, and years that a season is averaged over.
LEVEL_MONTHS, SEASON_YEARS = 12, 3


def demand_forecast(tx: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Sales of the last twelve months and a forecast for each of them and the next three.

    A forecast is the series' mean month over the year before, times the season:
    how the same calendar month of earlier years compared with its own year
    before, in all series together, since one series alone is mostly chance.
    Every forecast uses only months before its own, as it would have been made
    then, so the known months are a backtest.  ``as_of`` is the last day of a month.

    The ledger is reduced to months first; the rest is series times months.
    """
    keys = ["REGION", "ACCOUNT_CODE"]
    last = F.trunc(F.lit(as_of).cast("date"), "month")
    sales = sales_only(tx).where(F.col("TRANSACTION_DATE") <= F.lit(as_of).cast("date"))
    monthly = sales.groupBy(*keys, F.trunc("TRANSACTION_DATE", "month").alias("MOIS")).agg(F.sum(exact("AMOUNT")).alias("_amount"))

    span = F.sequence(F.add_months(last, -KNOWN_MONTHS * (SEASON_YEARS + 2)), F.add_months(last, FUTURE_MONTHS), F.expr("interval 1 month"))
    series = monthly.select(*keys).distinct()
    grid = series.select(*keys, F.explode(span).alias("MOIS"))
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"g.{k}")) for k in (*keys, "MOIS")]
    filled = grid.alias("g").join(monthly.alias("m"), same, "left").select("g.*", F.coalesce("_amount", F.lit(0)).alias("_amount"))

    month = (F.year("MOIS") * 12 + F.month("MOIS")).cast("int")
    known = F.when(F.col("MOIS") <= last, F.col("_amount").cast("double"))
    own = Window.partitionBy(*keys).orderBy("_month")
    everyone = Window.partitionBy(F.lit(0)).orderBy("_month")  # one row a month

    def year_before(c: str, over) -> Column:
        return F.avg(c).over(over.rangeBetween(-LEVEL_MONTHS, -1))

    told = filled.withColumns({"_month": month, "_known": known})
    total = told.groupBy("_month").agg(F.sum("_known").alias("_total")).withColumn("_usual", year_before("_total", everyone))
    # A year before with months without any sale says nothing about the season.
    full = F.min("_total").over(everyone.rangeBetween(-LEVEL_MONTHS, -1)) > 0
    ratio = total.withColumn("_ratio", F.when(full, F.col("_total") / F.col("_usual")))
    earlier = [F.lag("_ratio", 12 * years).over(everyone) for years in range(1, SEASON_YEARS + 1)]
    season = ratio.select("_month", F.coalesce(_mean(earlier), F.lit(1.0)).alias("_season"))
    level = told.withColumns({"_level": year_before("_known", own), "_last_year": F.lag("_amount", 12).over(own)})
    return level.join(F.broadcast(season), "_month").where(F.col("MOIS") > F.add_months(last, -KNOWN_MONTHS)).select(
        *keys, "MOIS", F.when(F.col("MOIS") <= last, r2("_amount")).alias("TOTAL_VENTES"), r2("_last_year").alias("VENTES_AN_DERNIER"),
        F.round(F.coalesce(F.col("_level") * F.col("_season"), F.lit(0.0)), 2).alias("PREVISION"))


def _mean(values: list[Column]) -> Column:
    """The mean of the values that are not NULL."""
    known = F.filter(F.array(*values), lambda v: v.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, v: a + v) / F.size(known))
