"""What customers buy together, and which campaign came before a purchase."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.dates import days_between
from mercata.operators.broadcast import broadcast_if_small
from mercata.operators.periods import non_null

BASKET_COLUMNS = "PREMISSES array<string>, SUITE string, NB_PANIERS bigint, SUPPORT double, CONFIANCE double, LIFT double"


def purchase_basket_categories(purchases: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Sets of categories that one customer buys in a month, in at least ``min_support`` of all baskets.

    One row for each category of a set: how often it comes with the others.
    A basket is what a customer buys in a calendar month, so it holds no more
    than all categories, however much is bought.  Frequent sets come from
    parallel FP-growth, and their exact counts give confidence and lift.
    """
    bought = non_null(purchases, ["CUSTOMER_ID", "PURCHASE_DATE", "PRODUCT_CATEGORY"])
    baskets = bought.groupBy("CUSTOMER_ID", F.trunc("PURCHASE_DATE", "month")).agg(F.collect_set("PRODUCT_CATEGORY").alias("items"))
    total = baskets.count()
    if not total:
        return purchases.sparkSession.createDataFrame([], BASKET_COLUMNS)
    least = max(1, int((Decimal(str(min_support)) * total).to_integral_value(ROUND_CEILING)))
    # Half a basket below the least count, so that rounding cannot lose a set.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets.select("items"))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))
    others = sets.select(F.col("items").alias("PREMISSES"), F.col("n").alias("_others"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("SUITE"), F.col("n").alias("_single"))
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("SUITE"))
    rules = rules.withColumn("PREMISSES", F.array_remove("items", F.col("SUITE")))
    confidence = F.col("n") / F.col("_others")
    return rules.join(others, "PREMISSES").join(single, "SUITE").select(
        "PREMISSES", "SUITE", F.col("n").alias("NB_PANIERS"), (F.col("n") / F.lit(total)).alias("SUPPORT"),
        confidence.alias("CONFIANCE"), (confidence / (F.col("_single") / F.lit(total))).alias("LIFT"))


def with_customer_region(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """The purchases with their customer's REGION: the lowest one, if the customer has several.

    Purchases without a customer skip the join, where they would all meet in one task.
    """
    regions = non_null(customers, ["CUSTOMER_ID", "REGION"]).groupBy("CUSTOMER_ID").agg(F.min("REGION").alias("REGION"))
    known = purchases.where(F.col("CUSTOMER_ID").isNotNull()).join(broadcast_if_small(regions), "CUSTOMER_ID", "left")
    unknown = purchases.where(F.col("CUSTOMER_ID").isNull()).withColumn("REGION", F.lit(None).cast("string"))
    return known.unionByName(unknown)


def last_campaign_before_purchase(purchases: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every purchase with the latest campaign for its category that had begun in the customer's region.

    Each region and category has a timeline: for every date on which campaigns
    began, the one that counts from then on.  A purchase is joined with its
    timeline by equality and takes the last entry up to its own date, so no
    purchase is ever compared with another or sorted.
    """
    market = ["REGION", "PRODUCT_CATEGORY"]
    begun = non_null(campaigns, [*market, "START_DATE"]).groupBy(*market, "START_DATE").agg(
        F.min(F.struct((-F.unix_date("END_DATE")).alias("later"), "CAMPAIGN_ID", "END_DATE")).alias("c"))
    timelines = begun.groupBy(*market).agg(F.sort_array(F.collect_list(F.struct("START_DATE", "c.CAMPAIGN_ID", "c.END_DATE"))).alias("_timeline"))
    last = F.try_element_at(F.filter("_timeline", lambda c: c.START_DATE <= F.col("PURCHASE_DATE")), F.lit(-1))
    found = with_customer_region(purchases, customers).join(broadcast_if_small(timelines), market, "left").withColumn("_last", last)
    return found.select(
        "PURCHASE_ID", "CUSTOMER_ID", "PURCHASE_DATE", "PRODUCT_CATEGORY", "AMOUNT", "REGION", "_last.CAMPAIGN_ID",
        days_between("_last.START_DATE", "PURCHASE_DATE").alias("JOURS_DEPUIS_DEBUT"),
        (F.col("PURCHASE_DATE") <= F.col("_last.END_DATE")).alias("EN_COURS"))
