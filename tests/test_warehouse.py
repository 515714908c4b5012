"""The warehouse refresh writes every layer, replaces tables whole and is repeatable."""

from __future__ import annotations

from conftest import assert_same_rows
from mercata.jobs import reports
from mercata.plans import dashboards as db
from mercata.plans import warehouse as wh
from mercata.sources.specs import SOURCES
from mercata.sources.tables import read_table


def test_refresh_twice_gives_the_same_tables(spark, small_root, tmp_path):
    folder = str(tmp_path / "warehouse")
    first = {(r.LAYER, r.TABLE_NAME): r.NB_ROWS for r in wh.refresh_warehouse(spark, small_root, folder, "2024-06-30").collect()}
    mart_before = [tuple(r) for r in read_table(spark, folder, "ANALYTICS", "VENTES_ENRICHIES").collect()]
    second = {(r.LAYER, r.TABLE_NAME): r.NB_ROWS for r in wh.refresh_warehouse(spark, small_root, folder, "2024-06-30").collect()}
    assert first == second
    assert set(first) == {("SILVER", n) for n in SOURCES} | {("ANALYTICS", m) for m in wh.MART_TABLES}
    mart_after = [tuple(r) for r in read_table(spark, folder, "ANALYTICS", "VENTES_ENRICHIES").collect()]
    assert_same_rows(mart_after, mart_before)


def test_refresh_counts_equal_the_jobs(spark, small_root, tmp_path):
    folder = str(tmp_path / "warehouse")
    counts = {(r.LAYER, r.TABLE_NAME): r.NB_ROWS for r in wh.refresh_warehouse(spark, small_root, folder).collect()}
    assert counts[("SILVER", "financial_transactions")] == reports.clean_transactions(spark, small_root).count()
    assert counts[("ANALYTICS", "VENTES_ENRICHIES")] == reports.sales_enriched(spark, small_root).count()
    assert counts[("ANALYTICS", "PROMOTIONS_ACTIVES")] == reports.promotion_kpis(spark, small_root).count()
    assert counts[("ANALYTICS", "CLIENTS_ENRICHIS")] == reports.customers_enriched(spark, small_root).count()


def test_dashboards_read_the_stored_mart(spark, small_root, tmp_path):
    folder = str(tmp_path / "warehouse")
    wh.refresh_warehouse(spark, small_root, folder).collect()
    stored = read_table(spark, folder, "ANALYTICS", "VENTES_ENRICHIES")
    fact = reports.sales_fact(spark, small_root)
    for panel in (db.sales_summary, db.sales_by_region, db.sales_monthly):
        assert_same_rows([tuple(r) for r in panel(db.mart_sales_fact(stored), years=[2022, 2023]).collect()],
                         [tuple(r) for r in panel(fact, years=[2022, 2023]).collect()])
    assert_same_rows([tuple(r) for r in db.roi_by_type(db.mart_campaign_fact(stored), audiences=["FAMILIES"]).collect()],
                     [tuple(r) for r in db.roi_by_type(reports.campaign_fact(spark, small_root), audiences=["FAMILIES"]).collect()])
