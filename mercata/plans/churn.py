"""Which customers will stop buying, learned from their own purchase history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.dates import days_between
from mercata.operators.periods import non_null
from mercata.operators.relational import ordered

FEATURES = ["DAYS_SINCE_LAST", "TENURE_DAYS", "MONTHLY_PURCHASES", "RECENT_SHARE", "LOG_AMOUNT", "LOG_INCOME"]


def _history(purchases: DataFrame, incomes: DataFrame, as_of: Column, horizon: int) -> DataFrame:
    """Per customer who bought in the year before ``as_of``: what was known of them on that day."""
    day = F.col("PURCHASE_DATE")
    past = purchases.where(day <= as_of).groupBy("CUSTOMER_ID").agg(
        days_between(F.max(day), as_of).alias("DAYS_SINCE_LAST"), days_between(F.min(day), as_of).alias("TENURE_DAYS"), F.count("*").alias("_n"),
        F.count_if(day > F.date_sub(as_of, horizon)).alias("_recent"), F.log1p(F.avg("AMOUNT")).alias("LOG_AMOUNT"),
    ).where("DAYS_SINCE_LAST < 365")
    rates = past.withColumns({"MONTHLY_PURCHASES": F.col("_n") * 30 / (F.col("TENURE_DAYS") + 30), "RECENT_SHARE": F.col("_recent") / F.col("_n")})
    return rates.join(incomes, "CUSTOMER_ID", "left").fillna(0.0, ["LOG_INCOME"]).select("CUSTOMER_ID", *FEATURES)


def churn_prediction(purchases: DataFrame, customers: DataFrame, horizon: int = 90) -> DataFrame:
    """Each active customer's probability of buying nothing in the next ``horizon`` days.

    The model learns from the same customers one horizon ago, when it is known
    who went on to buy.  The last day is that by which 99.9% of purchases were
    made, so a few wrong dates do not move it.  Without customers who stopped
    and customers who stayed there is nothing to learn, and no row.
    """
    bought = non_null(purchases, ["CUSTOMER_ID", "PURCHASE_DATE"])
    last = bought.agg(F.percentile_approx(F.unix_date("PURCHASE_DATE"), 0.999, 10000)).first()[0]
    incomes = non_null(customers, ["CUSTOMER_ID"]).groupBy("CUSTOMER_ID").agg(F.log1p(F.max("ANNUAL_INCOME")).alias("LOG_INCOME"))
    today = F.date_from_unix_date(F.lit(last or 0).cast("int"))
    before = F.date_sub(today, horizon)
    stayed = bought.where((F.col("PURCHASE_DATE") > before) & (F.col("PURCHASE_DATE") <= today)).select("CUSTOMER_ID", F.lit(0.0).alias("label")).distinct()
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = vector.transform(_history(bought, incomes, before, horizon).join(stayed, "CUSTOMER_ID", "left").fillna(1.0, ["label"]))
    current = vector.transform(_history(bought, incomes, today, horizon))
    if known.select("label").distinct().count() < 2:
        scored = current.limit(0).withColumn("CHURN_PROBABILITY", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(regParam=0.01).fit(known)
        scored = model.transform(current).withColumn("CHURN_PROBABILITY", F.round(vector_to_array("probability")[1], 4))
    out = scored.select("CUSTOMER_ID", "CHURN_PROBABILITY", "DAYS_SINCE_LAST", "TENURE_DAYS", F.round("MONTHLY_PURCHASES", 2).alias("MONTHLY_PURCHASES"))
    return ordered(out, [F.col("CHURN_PROBABILITY").desc_nulls_last()], ["CUSTOMER_ID"])
