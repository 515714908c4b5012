"""Distinct customers of any period, from one small summary per region and day.

A summary is a HyperLogLog sketch.  Sketches merge without counting a customer
twice, so the purchases are read once and every later question is answered
from the stored summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.periods import non_null
from mercata.operators.relational import filter_in
from mercata.plans.baskets import with_customer_region

#: 2^13 registers: a standard error of about 0.9%, at most 8 KB a summary.
LOG_REGISTERS = 13


def daily_customers(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """REGION, JOUR and a sketch CLIENTS of the customers who bought that day."""
    bought = with_customer_region(non_null(purchases, ["CUSTOMER_ID", "PURCHASE_DATE"]), customers)
    return bought.groupBy("REGION", F.col("PURCHASE_DATE").alias("JOUR")).agg(F.hll_sketch_agg("CUSTOMER_ID", F.lit(LOG_REGISTERS)).alias("CLIENTS"))


def distinct_customers(summaries: DataFrame, start: str, end: str, regions: Sequence[str | None] | None = None) -> int:
    """How many different customers bought from ``start`` to ``end`` (dates, both included) in ``regions`` (None: all)."""
    asked = filter_in(summaries, {"REGION": regions}).where(F.col("JOUR").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return asked.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("CLIENTS")), F.lit(0))).first()[0]


def active_customers(summaries: DataFrame) -> DataFrame:
    """Distinct customers of the week, four weeks and year up to each day, per region.

    Only summaries are sorted and merged: regions times days, however many purchases there are.
    """
    up_to = Window.partitionBy("REGION").orderBy(F.unix_date("JOUR"))

    def active(days: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("CLIENTS").over(up_to.rangeBetween(1 - days, 0))).alias(f"CLIENTS_{days}J")

    return summaries.select("REGION", "JOUR", active(7), active(28), active(365))
