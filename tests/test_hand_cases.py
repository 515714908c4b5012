"""Reports on a tiny scenario whose results are worked out by hand.

One region, January 2024 (all rows are made up for the test):

* sales of 100 on the 10th, 200 on the 20th and 50 on the 31st, and a
  refund of 70 on the 10th;
* promotion A from the 10th to the 20th and B from the 20th to the 25th;
* EMAIL campaigns X (1st-20th, budget 100, reach 1000, rate 0.05) and
  Y (26th-27th, budget 40, reach 0);
* three reviews of the promotions' category on the 15th, two shipments to
  the region on the 10th and two service interactions in 2024.

A sale matching several promotions, campaigns and shipments repeats once per
combination, which the default reports keep and the ``*_entity`` reports undo.
"""

from __future__ import annotations

import pytest

from mercata.functions.numeric import cost_per_acquisition
from mercata.jobs import common, quality, reports
from mercata.plans import marts
from mercata.sources.tables import read_table

TX = ["transaction_id", "transaction_date", "transaction_type", "amount", "payment_method", "entity",
      "region", "account_code"]
PROMO = ["promotion_id", "product_category", "promotion_type", "discount_percentage", "start_date",
         "end_date", "region"]
CAMP = ["campaign_id", "campaign_name", "campaign_type", "product_category", "target_audience",
        "start_date", "end_date", "region", "budget", "reach", "conversion_rate"]
SHIP = ["shipment_id", "order_id", "ship_date", "estimated_delivery", "shipping_method", "status",
        "shipping_cost", "destination_region", "destination_country", "carrier"]
CUST = ["customer_id", "name", "date_of_birth", "gender", "region", "country", "city", "marital_status",
        "annual_income"]
SVC = ["interaction_id", "interaction_date", "interaction_type", "issue_category", "description",
       "duration_minutes", "resolution_status", "follow_up_required", "customer_satisfaction", "region"]


def review(i: int) -> str:
    fields = [f"R{i}", "P1", "U1", "Reviewer", "4", "4", str(3 + i % 2), "2024-01-15 10:00:00",
              "Title", "Text", "Sub", "Dairy", "Description"]
    return "\t".join(fields)


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("scenario"))

    def write(name, columns, rows):
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    write("financial_transactions", TX, [
        ("T1", "2024-01-10", "Sale", "100", "Card", "Shop A", "North", "Dairy"),
        ("T2", "2024-01-20", "Sale", "200", "Card", "Shop A", "North", "Dairy"),
        ("T3", "2024-01-31", "Sale", "50", "Card", "Shop B", "North", "Dairy"),
        ("T4", "2024-01-10", "Refund", "70", "Card", "Shop A", "North", "Dairy"),
    ])
    write("promotions", PROMO, [
        ("A", "Dairy", "Flash", "0.15", "2024-01-10", "2024-01-20", "North"),
        ("B", "Dairy", "Bundle", "0.25", "2024-01-20", "2024-01-25", "North"),
    ])
    write("marketing_campaigns", CAMP, [
        ("X", "Winter", "Email", "Dairy", "Families", "2024-01-01", "2024-01-20", "North", "100", "1000", "0.05"),
        ("Y", "Late", "Email", "Dairy", "Families", "2024-01-26", "2024-01-27", "North", "40", "0", "0.05"),
    ])
    write("shipments", SHIP, [
        ("S1", "O1", "2024-01-10", "2024-01-12", "Standard", "Delivered", "5", "North", "Nor", "C1"),
        ("S2", "O2", "2024-01-10", "2024-01-13", "Standard", "Delivered", "6", "North", "Nor", "C1"),
    ])
    write("product_reviews", ["raw_line"], [(review(i),) for i in range(3)])
    write("service_interactions", SVC, [
        ("I1", "2024-03-01", "Phone", "Refund", "text", "10", "Resolved", "Yes", "4", "North"),
        ("I2", "2024-04-01", "Email", "Refund", "text", "12", "Escalated", "No", "2", "North"),
    ])
    write("customer_demographics", CUST, [
        ("C1", "Ann", "1990-05-01", "F", "North", "Nor", "Town", "Single", "52 000"),
    ])
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_mart_repeats_a_sale_per_combination(spark, scenario):
    mart = reports.sales_enriched(spark, scenario)
    assert mart.count() == 5
    assert mart.agg({"AMOUNT": "sum"}).first()[0] == 650


def test_sales_one_row_keeps_one_row_per_sale(spark, scenario):
    mart = reports.sales_one_row(spark, scenario)
    assert mart.count() == 3
    assert mart.agg({"AMOUNT": "sum"}).first()[0] == 350
    t2 = mart.where("TRANSACTION_ID = 'T2'").first()
    assert t2.PROMOTION_ID == "B"  # the latest start wins
    assert t2.CAMPAIGN_ID == "X" and t2.SHIPMENT_ID is None


def test_promotion_mart_crosses_sales_and_reviews(spark, scenario):
    kpis = {r.PROMOTION_ID: r for r in reports.promotion_kpis(spark, scenario).collect()}
    a, b = kpis["A"], kpis["B"]
    assert (a.NB_TRANSACTIONS, a.TOTAL_VENTES, a.PANIER_MOYEN, a.NB_AVIS) == (6, 900.0, 150.0, 6)
    assert (b.NB_TRANSACTIONS, b.TOTAL_VENTES, b.NB_AVIS, b.AVG_RATING) == (1, 200.0, 0, None)
    assert a.DURATION_DAYS == 10 and a.DISCOUNT_PCT == 15.0


def test_promotion_mart_entity_counts_each_once(spark, scenario):
    kpis = {r.PROMOTION_ID: r for r in reports.promotion_kpis_entity(spark, scenario).collect()}
    a = kpis["A"]
    assert (a.NB_TRANSACTIONS, a.TOTAL_VENTES, a.PANIER_MOYEN, a.NB_AVIS) == (2, 300.0, 150.0, 3)


def test_promo_vs_none(spark, scenario):
    got = {r.PERIODE: (r.NB_TRANSACTIONS, r.TOTAL_VENTES) for r in reports.promo_vs_none(spark, scenario).collect()}
    assert got == {"AVEC PROMOTION": (3, 500.0), "SANS PROMOTION": (1, 50.0)}
    once = {r.PERIODE: (r.NB_TRANSACTIONS, r.TOTAL_VENTES)
            for r in reports.promo_vs_none_entity(spark, scenario).collect()}
    assert once == {"AVEC PROMOTION": (2, 300.0), "SANS PROMOTION": (1, 50.0)}


def test_satisfaction_vs_sales(spark, scenario):
    assert rows(reports.satisfaction_vs_sales(spark, scenario)) == [(2024, 3.0, 6, 700.0)]
    assert rows(reports.satisfaction_vs_sales_entity(spark, scenario)) == [(2024, 3.0, 3, 350.0)]


def test_campaign_roi_ranking(spark, scenario):
    ranked = reports.campaign_roi_ranking(spark, scenario).collect()
    assert [r.CAMPAIGN_ID for r in ranked] == ["X", "Y"]
    x, y = ranked
    assert (x.NB_TRANSACTIONS, x.CA_GENERE, x.ROI_PCT, x.COST_PER_ACQUISITION) == (2, 300.0, 200.0, 2.0)
    assert (y.NB_TRANSACTIONS, y.CA_GENERE, y.ROI_PCT, y.COST_PER_ACQUISITION) == (0, None, None, None)


def test_campaign_by_channel(spark, scenario):
    r = reports.campaign_by_channel(spark, scenario).first()
    assert (r.CAMPAIGN_TYPE, r.TOTAL_BUDGET, r.TOTAL_CA, r.RATIO_CA_BUDGET) == ("EMAIL", 240.0, 300.0, 1.25)
    e = reports.campaign_by_channel_entity(spark, scenario).first()
    assert (e.TOTAL_BUDGET, e.TOTAL_CA, e.RATIO_CA_BUDGET, e.NB_TRANSACTIONS) == (140.0, 300.0, 2.14, 2)


def test_campaign_monthly_roi(spark, scenario):
    r = reports.campaign_monthly_roi(spark, scenario).first()
    assert (r.TOTAL_BUDGET, r.TOTAL_CA, r.ROI_PCT, r.NB_TRANSACTIONS) == (200.0, 350.0, 75.0, 3)
    e = reports.campaign_monthly_roi_entity(spark, scenario).first()
    assert (e.TOTAL_BUDGET, e.TOTAL_CA, e.ROI_PCT, e.NB_TRANSACTIONS) == (100.0, 350.0, 250.0, 3)


def test_roi_summary_over_mart_rows(spark, scenario):
    r = reports.roi_summary(spark, scenario).first()
    assert (r.NB_CAMPAGNES, r.TOTAL_BUDGET, r.TOTAL_VENTES, r.ROI_GLOBAL) == (1, 400.0, 600.0, 50.0)


def test_weighted_facts_equal_the_stored_mart(spark, scenario):
    from mercata.plans import dashboards as db

    stored = reports.sales_enriched(spark, scenario)
    for panel in (db.sales_summary, db.sales_monthly, db.sales_by_region, db.sales_promo_split):
        assert rows(panel(db.mart_sales_fact(stored))) == rows(panel(reports.sales_fact(spark, scenario)))
    assert rows(db.roi_summary(db.mart_campaign_fact(stored))) == rows(reports.roi_summary(spark, scenario))


def test_mart_counts_match_the_marts(spark, scenario):
    got = {r.TABLE_NAME: r.NB_ROWS for r in quality.mart_counts(spark, scenario).collect()}
    assert got == {"VENTES_ENRICHIES": 5, "PROMOTIONS_ACTIVES": 2, "CLIENTS_ENRICHIS": 1}


def test_filters(spark, scenario):
    from mercata.plans import dashboards as db

    fact = reports.sales_fact(spark, scenario)
    assert db.sales_summary(fact, years=[]).first().NB_TRANSACTIONS == 5
    assert db.sales_summary(fact, years=[2023]).first() == (0, None, None, 0)
    assert db.sales_summary(fact, promo=False).first().NB_TRANSACTIONS == 1
    assert db.sales_summary(fact, regions=[None]).first().NB_TRANSACTIONS == 0


def test_customer_mart_edges(spark):
    # Made-up customers for the band edges.
    cust = spark.createDataFrame(
        [("C1", "A", None, "F", "NORTH", "X", "Y", "S", 100000.0),
         ("C2", "B", None, "F", "NORTH", "X", "Y", "S", 100000.5),
         ("C3", "C", None, "F", "SOUTH", "X", "Y", "S", 100001.0)],
        "CUSTOMER_ID string, NAME string, DATE_OF_BIRTH date, GENDER string, REGION string, "
        "COUNTRY string, CITY string, MARITAL_STATUS string, ANNUAL_INCOME double",
    )
    svc = spark.createDataFrame(
        [("I1", None, "P", "Q", "D", 3.0, "RESOLVED", "YES", 4.0, "NORTH"),
         ("I1", None, "P", "Q", "D", 3.0, "ESCALATED", "NO", 3.99, "NORTH")],
        "INTERACTION_ID string, INTERACTION_DATE date, INTERACTION_TYPE string, ISSUE_CATEGORY string, "
        "DESCRIPTION string, DURATION_MINUTES double, RESOLUTION_STATUS string, FOLLOW_UP_REQUIRED string, "
        "CUSTOMER_SATISFACTION double, REGION string",
    )
    out = {r.CUSTOMER_ID: r for r in marts.customers_enriched(cust, svc, "2030-01-01").collect()}
    assert [out[c].TRANCHE_REVENU for c in ("C1", "C2", "C3")] == ["50K-100K", "> 150K", "100K-150K"]
    assert out["C1"].AGE is None and out["C1"].TRANCHE_AGE == "60 ans et +"
    assert (out["C1"].NB_INTERACTIONS, out["C1"].AVG_SATISFACTION, out["C1"].SEGMENT_SATISFACTION) == (1, 4.0, "SATISFAIT")
    assert (out["C1"].NB_RESOLVED, out["C1"].NB_ESCALATED, out["C1"].NB_FOLLOW_UP) == (1, 1, 1)
    assert out["C3"].NB_INTERACTIONS is None and out["C3"].SEGMENT_SATISFACTION == "INCONNU"


@pytest.mark.parametrize(("budget", "reach", "rate", "expected"), [
    (100000.0, 7.0, 0.1234567, 115714.37), (100.0, 1.0, 0.0000004, 250000000.0), (10.0, 2.5, 0.5, 8.0), (10.0, 0.0, 0.5, None), (10.0, None, 0.5, None),
])
def test_cost_per_acquisition_keeps_all_decimals_of_the_rate(spark, budget, reach, rate, expected):
    row = spark.createDataFrame([(budget, reach, rate)], "b double, r double, c double")
    assert row.select(cost_per_acquisition("b", "r", "c")).first()[0] == expected


def test_counting_the_marts_leaves_the_stored_ones(spark, scenario):
    before = reports.promotion_kpis(spark, scenario, as_of="2024-01-12").select("PROMOTION_ID", "IS_ACTIVE").collect()
    quality.mart_counts(spark, scenario).collect()
    stored = read_table(spark, common.warehouse_folder(spark, scenario), "ANALYTICS", "PROMOTIONS_ACTIVES")
    assert sorted(stored.select("PROMOTION_ID", "IS_ACTIVE").collect()) == sorted(before)
    assert any(r.IS_ACTIVE for r in before)
