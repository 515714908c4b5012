"""Forecasts, lift ranges and matched customers against what they promise."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from mercata.jobs import common, reports
from mercata.plans.forecast import demand_forecast
from mercata.plans.matching import customer_master


@pytest.mark.parametrize("as_of", ["2024-12-31", "2024-02-29"])
def test_forecast_beats_the_same_month_last_year(spark, root, as_of):
    rows = reports.demand_forecast(spark, root, as_of).collect()
    known = [r for r in rows if r.TOTAL_VENTES is not None]
    assert len({(r.REGION, r.ACCOUNT_CODE) for r in rows}) * 15 == len(rows) and len(known) * 15 == len(rows) * 12
    assert all(r.PREVISION >= 0 for r in rows)
    assert sum(abs(r.PREVISION - r.TOTAL_VENTES) for r in known) < 0.9 * sum(abs(r.VENTES_AN_DERNIER - r.TOTAL_VENTES) for r in known)
    sold = common.transactions(spark, root).where(f"TRANSACTION_TYPE = 'SALE' AND TRANSACTION_DATE <= '{as_of}'").groupBy(
        "REGION", "ACCOUNT_CODE", F.trunc("TRANSACTION_DATE", "month").alias("m")).agg(F.sum("AMOUNT")).collect()
    totals = {tuple(r)[:3]: r[3] for r in sold}
    for r in rows[::11]:
        own, last = ((r.REGION, r.ACCOUNT_CODE, day) for day in (r.MOIS, r.MOIS.replace(year=r.MOIS.year - 1)))
        assert r.VENTES_AN_DERNIER == pytest.approx(totals.get(last, 0), abs=0.006)
        assert r.TOTAL_VENTES is None if r.MOIS > dt.date.fromisoformat(as_of) else r.TOTAL_VENTES == pytest.approx(totals.get(own, 0), abs=0.006)


def test_a_forecast_uses_earlier_months_only(spark, root):
    """Multiplying the sales of a month leaves all forecasts up to it as they were."""
    tx = common.transactions(spark, root)
    changed = tx.withColumn("AMOUNT", F.when(F.trunc("TRANSACTION_DATE", "month") == "2024-06-01", F.col("AMOUNT") * 9).otherwise(F.col("AMOUNT")))
    before, after = ({tuple(r)[:3]: r.PREVISION for r in demand_forecast(t).where("REGION = 'NORTH'").collect()} for t in (tx, changed))
    assert {k for k in before if before[k] != after[k]} and all(before[k] == after[k] for k in before if k[2] <= dt.date(2024, 6, 1))


def test_one_identifier_for_each_person(spark):
    born, other = dt.date(1980, 5, 17), dt.date(1981, 5, 17)
    people = {  # names made up for the test
        "K1": ("ZOË VAN DER MEER", born), "B2": ("zoë van der  meer ", born), "C3": ("MEER ZOË VAN DER", born), "D4": ("ZËO VAN DER MEER", born),
        "E5": ("ZOË VAN DR MEER", born), "F6": ("ZOË VAN DER MEER", other), "G7": ("ZARA VAN DER MEER", born), "H8": (None, born), "I9": (None, born),
        "J0": ("ZOË VAN DER MEER", None), "L1": ("", born), "M2": ("", born),
    }
    rows = [(k, name, day, "F", "NORTH") for k, (name, day) in people.items()]
    found = customer_master(spark.createDataFrame(rows + rows[:3], "CUSTOMER_ID string, NAME string, DATE_OF_BIRTH date, GENDER string, REGION string"))
    same = {"K1", "B2", "C3", "E5", "D4"}
    assert sorted(map(tuple, found.collect())) == sorted((k, "B2" if k in same else k) for k in people)
