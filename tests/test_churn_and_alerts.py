"""Learned churn and revenue alerts on histories made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from mercata.plans.churn import churn_prediction
from mercata.plans.ledger import revenue_anomaly_alerts

START = dt.date(2022, 1, 1)


def test_customers_who_fade_out_rank_above_regular_ones(spark):
    rng = random.Random(5)
    rows, leaving = [], set()
    for i in range(400):
        stop = rng.choice([None, 640, 1000])  # the last group is about to leave and buys ever more rarely
        day = rng.randrange(60)
        while day < (stop or 1095):
            rows.append((f"C{i}", START + dt.timedelta(days=day), 20.0 + rng.random()))
            day += rng.randrange(5, 25) if stop is None or day < stop - 200 else rng.randrange(40, 90)
        if stop == 1000:
            leaving.add(f"C{i}")
    rows += [(None, START, 5.0), ("C1", None, 5.0)]
    purchases = spark.createDataFrame(rows, "CUSTOMER_ID string, PURCHASE_DATE date, AMOUNT double")
    customers = spark.createDataFrame([("C1", 50000.0), (None, 1.0)], "CUSTOMER_ID string, ANNUAL_INCOME double")
    found = churn_prediction(purchases, customers).collect()
    top = [r.CUSTOMER_ID in leaving for r in found[:50]]
    assert sum(top) >= 40 and all(0 <= r.CHURN_PROBABILITY <= 1 for r in found)
    assert churn_prediction(purchases.limit(0), customers).count() == 0


def test_a_month_without_sales_raises_an_alert(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 5) for m in range(20) if m != 15]
    tx = spark.createDataFrame([("SALE", "NORTH", d, 1000.0 + d.month) for d in months], "TRANSACTION_TYPE string, REGION string, TRANSACTION_DATE date, AMOUNT double")
    found = {(r.ANNEE, r.MOIS): r for r in revenue_anomaly_alerts(tx).collect()}
    assert len(found) == 20
    missing = found[2023, 4]
    assert (missing.NB_TRANSACTIONS, missing.TOTAL_VENTES, missing.IS_ALERT, missing.HISTORY_MONTHS) == (0, 0.0, True, 12)
