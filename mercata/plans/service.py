"""What staff and customers say about service and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.dates import year_of
from mercata.functions.numeric import COUNT, exact, pct, r2, safe_ratio
from mercata.operators.periods import non_null

DISSATISFIED_BELOW = 3


def staff_renewal_vs_satisfaction(employees: DataFrame, service: DataFrame) -> DataFrame:
    """Share of newly hired staff per region and year beside that year's service satisfaction.

    An employee counts from the year of the earliest hire date on, and as newly
    hired in the year of every hire date.  Equal interaction rows count once.
    """
    market = ["REGION", "ANNEE"]
    rated = non_null(service, ["REGION", "INTERACTION_DATE"]).distinct().groupBy("REGION", year_of("INTERACTION_DATE").alias("ANNEE")).agg(
        F.count("*").alias("NB_INTERACTIONS"), F.sum(exact("CUSTOMER_SATISFACTION")).alias("_sum"), F.count("CUSTOMER_SATISFACTION").alias("_rated"),
        F.count_if(F.col("RESOLUTION_STATUS") == "ESCALATED").alias("_escalated"))
    hires = non_null(employees, ["REGION", "HIRE_DATE"]).select("REGION", "EMPLOYEE_ID", year_of("HIRE_DATE").alias("ANNEE")).distinct()
    hired = hires.groupBy(*market).agg(F.count("*").alias("NB_EMBAUCHES"))
    first = hires.groupBy("REGION", "EMPLOYEE_ID").agg(F.min("ANNEE").alias("_since")).groupBy("REGION", "_since").agg(F.count("*").alias("_joined"))
    staff = rated.select(*market).join(first, "REGION").where("_since <= ANNEE").groupBy(*market).agg(F.sum("_joined").alias("NB_EMPLOYES"))
    both = rated.join(staff, market, "left").join(hired, market, "left").fillna(0, ["NB_EMPLOYES", "NB_EMBAUCHES"])
    return both.select(
        *market, "NB_EMPLOYES", "NB_EMBAUCHES", pct("NB_EMBAUCHES", "NB_EMPLOYES").alias("RENOUVELLEMENT_PCT"), "NB_INTERACTIONS",
        r2(safe_ratio("_sum", F.col("_rated").cast(COUNT))).alias("AVG_SATISFACTION"), pct("_escalated", "NB_INTERACTIONS").alias("ESCALATED_PCT"))


def review_complaint_words(reviews: DataFrame) -> DataFrame:
    """How much more often each word stands in a category's dissatisfied reviews than in its others.

    A review counts once for a word however often it says it, and equal reviews
    count once.  Words are runs of letters and their marks, in lower case.
    """
    category = "PRODUCT_CATEGORY"
    rated = reviews.where(F.col("RATING_3").isNotNull()).distinct()
    unhappy = F.col("RATING_3") < DISSATISFIED_BELOW
    text = F.concat_ws(" ", "REVIEW_TITLE", "REVIEW_TEXT")
    said = rated.select(category, unhappy.alias("_unhappy"), F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}]+"))).alias("MOT"))
    words = said.where("MOT != ''").groupBy(category, "MOT").agg(
        F.count_if("_unhappy").alias("NB_INSATISFAITS"), F.count_if(~F.col("_unhappy")).alias("NB_AUTRES"))
    totals = rated.groupBy(F.col(category).alias("_category")).agg(F.count_if(unhappy).alias("_unhappy"), F.count_if(~unhappy).alias("_others"))
    share = lambda part, whole: F.try_divide(F.col(part) * 100.0, F.col(whole))
    return words.join(totals, F.col(category).eqNullSafe(F.col("_category"))).select(
        category, "MOT", "NB_INSATISFAITS", "NB_AUTRES", (share("NB_INSATISFAITS", "_unhappy") - share("NB_AUTRES", "_others")).alias("ECART_PTS"))
