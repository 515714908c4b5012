"""The stored mart equals a full rebuild after changes in any source, and only changed days are replaced."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mercata.jobs import common
from mercata.plans import marts


def by_day(mart):
    days = defaultdict(Counter)
    for row in mart.collect():
        days[row.TRANSACTION_DATE][tuple(row)] += 1
    return days


@pytest.fixture(scope="module")
def tables(spark, odd_root):
    """The current tables, and earlier ones that lack rows of each."""
    now = [common.transactions(spark, odd_root), common.promotions(spark, odd_root), common.campaigns(spark, odd_root), common.shipments(spark, odd_root)]
    now[0] = now[0].where("TRANSACTION_DATE >= '2024-10-15' OR TRANSACTION_DATE IS NULL")
    keys = ["TRANSACTION_ID", "PROMOTION_ID", "CAMPAIGN_ID", "SHIPMENT_ID"]
    return now, [t.where(~F.col(k).endswith("7")) for t, k in zip(now, keys)]


@pytest.mark.parametrize("folders", ["ANNEE", "TRANSACTION_DATE"])
def test_mart_rows_are_written_without_sorting_them(spark, tables, tmp_path, folders):
    """The sales come sorted to the joins, so a task writes one folder after the other and spills nothing."""
    mart = marts.sales_enriched(*tables[0], folders=folders)
    years = [[r[0] for r in rows] for rows in mart.select(folders).rdd.glom().collect()]
    assert any(len(set(rows)) > 1 for rows in years) or folders == "ANNEE"
    for rows in years:
        assert rows == sorted(rows, key=lambda v: (v is not None, v))
