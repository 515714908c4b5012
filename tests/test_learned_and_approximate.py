"""Reports without an exact SQL statement, checked by brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from mercata.jobs import common as c
from mercata.jobs import quality, reports
from mercata.plans import ledger, segments
from mercata.plans.marts import customers_enriched


def test_top_entities_approx_within_one_percent(spark, root):
    approx = quality.sales_top_entities_approx(spark, root).collect()
    tx = reports.clean_transactions(spark, root).where("TRANSACTION_TYPE = 'SALE'")
    exact = {r.ENTITY: float(r.s) for r in tx.groupBy("ENTITY").agg(F.sum(F.col("AMOUNT").cast("decimal(38,10)")).alias("s")).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(approx) == 10
    for r in approx:
        assert math.isclose(r.TOTAL_VENTES, exact[r.ENTITY], rel_tol=0.01)
        assert exact[r.ENTITY] >= 0.99 * tenth
    chosen = {r.ENTITY for r in approx}
    assert all(e in chosen for e, v in exact.items() if v > 1.01 * tenth)


def test_alerts_match_a_direct_computation(spark, root):
    alerts = ledger.revenue_anomaly_alerts(c.transactions(spark, root), history=6, min_history=3, threshold=1.5)
    rows = alerts.collect()
    by_region = {}
    for r in rows:
        by_region.setdefault(r.REGION, []).append(r)
    for region, months in by_region.items():
        months.sort(key=lambda r: (r.ANNEE, r.MOIS))
        assert months[0].HISTORY_MONTHS == 0 and not months[0].IS_ALERT
        for i, r in enumerate(months):
            past = [m.TOTAL_VENTES for m in months[max(0, i - 6):i]]
            if len(past) < 3 or np.std(past, ddof=1) == 0:
                assert not r.IS_ALERT
                continue
            z = (r.TOTAL_VENTES - np.mean(past)) / np.std(past, ddof=1)
            if abs(z + 1.5) > 1e-6:  # totals are rounded to cents; skip razor-thin cases
                assert r.IS_ALERT == (z < -1.5), (region, r.ANNEE, r.MOIS)


def test_segments_are_nearest_centres(spark, root):
    mart = customers_enriched(c.customers(spark, root), c.service(spark, root), "2026-01-01")
    features = segments.customer_features(mart)
    model = segments.fit_segments(features, k=4, seed=3)
    centres = np.array(model.stages[-1].clusterCenters())
    out = model.transform(features).select("SEGMENT", "_scaled").collect()
    assert len(out) == mart.count()
    for r in out:
        distances = ((centres - r._scaled.toArray()) ** 2).sum(axis=1)
        assert distances[r.SEGMENT] <= distances.min() + 1e-9


def test_every_customer_gets_a_segment(spark, odd_root):
    out = quality.customer_clustering(spark, odd_root)
    assert out.where(F.col("SEGMENT").isNull()).count() == 0
    assert out.count() == c.customers(spark, odd_root).count()
