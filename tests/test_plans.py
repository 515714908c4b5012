"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import assert_same_rows
from mercata.plans import marts
from mercata.jobs import quality, reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [reports.promotion_mart, reports.promotion_kpis_entity, reports.promotion_lift, reports.stock_vs_sales,
     reports.campaign_roi_ranking, reports.campaign_monthly_roi, reports.promo_top_revenue,
     reports.satisfaction_vs_sales, reports.sales_summary, reports.roi_top_campaigns,
     quality.duplicate_rows, quality.mart_counts],
)
def test_no_forbidden_operators(spark, root, job):
    text = plan_text(job(spark, root))
    for op in FORBIDDEN:
        assert op not in text, op


def test_ledger_scan_is_pruned_and_filtered(spark, root):
    text = plan_text(reports.campaign_roi_ranking(spark, root))
    assert "PushedFilters: [IsNotNull(transaction_id)]" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<transaction_id")]
    assert schemas and all("payment_method" not in s and "account_code" not in s for s in schemas)


def test_sales_mart_broadcasts_the_calendars(spark, root):
    text = plan_text(marts.sales_enriched(*reports._mart_inputs(spark, root)))
    assert text.count("BroadcastHashJoin") + text.count("BroadcastExchange") >= 2


def test_sales_meet_shipments_before_the_calendars_multiply_them(spark, root):
    plan = marts.sales_enriched(*reports._mart_inputs(spark, root))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CAMPAIGN_ID") < plan.index("SHIPMENT_ID")
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    scans = [line for line in plan.splitlines() if "Relation" in line]
    assert len(joins) == 3
    # The plan prints the innermost join last, and its right side behind the ledger.
    assert "transaction_id" in scans[0] and "shipment_id" in scans[1]


def test_results_do_not_depend_on_partition_count(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in reports.campaign_by_region(spark, root).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [tuple(r) for r in reports.campaign_by_region(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, ordered=True)
