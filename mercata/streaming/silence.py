"""Alerts for customers who have gone silent, as purchases land.

The stream keeps one date per customer, that of the latest purchase, and
replaces the alerts table after every batch.  A purchase that arrives later,
however old its batch, corrects or withdraws the alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.functions.dates import as_of_date, days_between
from mercata.operators.periods import non_null
from mercata.plans.cleaning import clean_purchases
from mercata.streaming.ledger import StreamFolders, replace_totals


def silent_customers(purchases: DataFrame, silence: int = 90, as_of: str | None = None) -> DataFrame:
    """Customers whose latest purchase lies more than ``silence`` days before ``as_of`` (None: the current day).

    Purchases dated later than ``as_of`` are taken for mistakes.
    """
    today = as_of_date(as_of)
    bought = non_null(clean_purchases(purchases), ["CUSTOMER_ID", "PURCHASE_DATE"]).where(F.col("PURCHASE_DATE") <= today)
    last = bought.groupBy("CUSTOMER_ID").agg(F.max("PURCHASE_DATE").alias("DERNIER_ACHAT"))
    return last.withColumn("JOURS_SANS_ACHAT", days_between("DERNIER_ACHAT", today)).where(F.col("JOURS_SANS_ACHAT") > silence)


def inactivity_alerts_stream(
    purchases: DataFrame, folders: StreamFolders, silence: int = 90, as_of: str | None = None, once: bool = True
) -> StreamingQuery:
    """Keep the alerts table up to date with the raw purchases that arrive."""
    return replace_totals(silent_customers(purchases, silence, as_of), folders, once)
