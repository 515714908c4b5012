"""Baskets, distinct customers and campaign credit against counting by hand in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mercata.jobs import common, reports
from mercata.plans.activity import distinct_customers
from mercata.plans.baskets import purchase_basket_categories
from mercata.plans.credit import campaign_credit
from mercata.sources.tables import read_table


def plain_rules(rows, min_support):
    """Every set of a basket's categories, counted one by one."""
    baskets = defaultdict(set)
    for customer, day, category in rows:
        if customer is not None and day is not None and category is not None:
            baskets[customer, day.year, day.month].add(category)
    counts = Counter(s for b in baskets.values() for size in range(1, len(b) + 1) for s in combinations(sorted(b), size))
    found = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= min_support * len(baskets):
            for item in items:
                others = tuple(i for i in items if i != item)
                confidence = n / counts[others]
                found[others, item] = (n, n / len(baskets), confidence, confidence / (counts[item,] / len(baskets)))
    return found


def check_rules(rules, expected):
    found = {(tuple(r.PREMISSES), r.SUITE): tuple(r)[2:] for r in rules.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(v, rel=1e-12) for k, v in expected.items())


@pytest.mark.parametrize("min_support", [0.001, 0.02])
def test_baskets_equal_counting_every_set(spark, odd_root, min_support):
    purchases = common.purchases(spark, odd_root)
    rows = purchases.select("CUSTOMER_ID", "PURCHASE_DATE", "PRODUCT_CATEGORY").collect()
    expected = plain_rules(rows, min_support)
    assert expected
    check_rules(purchase_basket_categories(purchases.union(purchases), min_support), expected)


def test_a_set_in_just_enough_baskets_counts(spark):
    rows = [(str(c), dt.date(2024, 1, c % 28 + 1), i) for c in range(30) for i in (["A", "É", "b"] if c < 3 else ["A"])]
    purchases = spark.createDataFrame(rows, "CUSTOMER_ID string, PURCHASE_DATE date, PRODUCT_CATEGORY string")
    check_rules(purchase_basket_categories(purchases, 0.1), plain_rules(rows, 0.1))
    assert purchase_basket_categories(purchases, 0.11).count() == purchase_basket_categories(purchases.limit(0)).count() == 0


def test_active_customers_are_near_the_exact_count(spark, root):
    rows = reports.active_customers(spark, root).collect()
    regions = {r.CUSTOMER_ID: r.REGION for r in common.customers(spark, root).where("REGION is not null").groupBy("CUSTOMER_ID").agg(F.min("REGION").alias("REGION")).collect()}
    days = defaultdict(lambda: defaultdict(set))
    for r in common.purchases(spark, root).where("CUSTOMER_ID is not null and PURCHASE_DATE is not null").collect():
        days[regions.get(r.CUSTOMER_ID)][r.PURCHASE_DATE].add(r.CUSTOMER_ID)
    assert {(r.REGION, r.JOUR) for r in rows} == {(region, day) for region, own in days.items() for day in own}
    far = 0
    for r in rows[::7]:
        for length, told in ((7, r.CLIENTS_7J), (28, r.CLIENTS_28J), (365, r.CLIENTS_365J)):
            exact = len(set().union(*(days[r.REGION].get(r.JOUR - dt.timedelta(i), set()) for i in range(length))))
            assert abs(told - exact) <= max(3, exact / 10)
            far += abs(told - exact) > max(2, exact / 20)
    assert far <= len(rows) / 7 * 3 / 100
    summaries = read_table(spark, common.warehouse_folder(spark, root), "ANALYTICS", "CLIENTS_PAR_JOUR")
    exact = len({c for region in ("NORTH", None) for day, own in days[region].items() if day.year == 2023 for c in own})
    assert distinct_customers(summaries, "2023-01-01", "2023-12-31", ["NORTH", None]) == pytest.approx(exact, rel=0.05)
    assert distinct_customers(summaries, "1990-01-01", "1990-12-31") == 0


def test_credits_add_up_to_the_revenue_with_a_campaign(spark, root):
    tx, campaigns = common.transactions(spark, root), common.campaigns(spark, root)
    credited = campaign_credit(tx, campaigns.union(campaigns)).agg(F.sum("CA_CREDITE")).first()[0]
    days = campaigns.select("REGION", F.explode(F.sequence("START_DATE", "END_DATE")).alias("TRANSACTION_DATE")).distinct()
    revenue = tx.where("TRANSACTION_TYPE = 'SALE'").join(days, ["REGION", "TRANSACTION_DATE"]).agg(F.sum("AMOUNT")).first()[0]
    assert credited == pytest.approx(revenue, rel=1e-12)
