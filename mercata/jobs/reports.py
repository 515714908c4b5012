"""Entry points of the cleaning jobs, marts, analyses and dashboard panels.

Clean tables and marts are written to the warehouse, replacing the old ones;
analyses read the raw tables through the same cleaning.  Dashboard panels take
their filters: lists (None or empty for all, None in a list for NULL) and the
promotion flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.jobs import common as c
from mercata.operators.duplicates import keep_first
from mercata.plans import campaigns as cp
from mercata.plans import activity, baskets, calendar, churn, cleaning, credit, forecast, service
from mercata.plans import dashboards as db
from mercata.plans import marts
from mercata.plans import operations as op
from mercata.plans import promotions as pi
from mercata.plans.warehouse import ANALYTICS, SILVER

# ------------------------------------------------------------ cleaning


def _clean_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The clean table of ``name``, written to the warehouse in place of the old one."""
    return c.stored(c.clean(spark, root, name), root, SILVER, name)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "financial_transactions")


def clean_promotions(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "promotions")


def clean_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "marketing_campaigns")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "product_reviews")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "customer_demographics")


def clean_service(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "service_interactions")


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "shipments")


def clean_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "supplier_information")


def clean_employees(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "employee_records")


def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "inventory")


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    return _clean_table(spark, root, "store_locations")


def quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows that cleaning drops, written beside the clean table."""
    dropped = cleaning.quarantine_transactions(c.raw(spark, root, "financial_transactions"))
    return c.stored(dropped, root, SILVER, "financial_transactions_quarantine")


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    return c.stored(c.purchases(spark, root), root, SILVER, "customer_purchases")


def deduplicate_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One clean transaction per ID: latest date, then largest amount, then smallest values."""
    return keep_first(
        c.transactions(spark, root),
        ["TRANSACTION_ID"],
        [("TRANSACTION_DATE", "desc"), ("AMOUNT", "desc")],
    )


# ------------------------------------------------------------ campaigns


def campaign_vs_none(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_vs_none(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_roi_ranking(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_roi_ranking(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_channel(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_region(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_region(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_audience(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_audience(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_category(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_category(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_monthly_roi(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_monthly_roi(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_channel_entity(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_channel_entity(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_region_entity(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_region_entity(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_audience_entity(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_audience_entity(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_by_category_entity(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_by_category_entity(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_vs_none_entity(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_vs_none_entity(c.transactions(spark, root), c.campaigns(spark, root))


def campaign_monthly_roi_entity(spark: SparkSession, root: str) -> DataFrame:
    return cp.campaign_monthly_roi_entity(c.transactions(spark, root), c.campaigns(spark, root))


# ----------------------------------------------------------- promotions


def promo_vs_none(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_vs_none(c.transactions(spark, root), c.promotions(spark, root))


def promo_vs_none_entity(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_vs_none_entity(c.transactions(spark, root), c.promotions(spark, root))


def promo_by_category(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_by_category(c.transactions(spark, root), c.promotions(spark, root))


def promo_by_discount_band(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_by_discount_band(c.transactions(spark, root), c.promotions(spark, root))


def promo_by_region_type(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_by_region_type(c.transactions(spark, root), c.promotions(spark, root))


def promo_top_revenue(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_top_revenue(c.transactions(spark, root), c.promotions(spark, root))


def promo_monthly(spark: SparkSession, root: str) -> DataFrame:
    return pi.promo_monthly(c.transactions(spark, root), c.promotions(spark, root))


def reviews_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    return pi.reviews_vs_sales(c.reviews(spark, root), c.transactions(spark, root))


def satisfaction_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    return pi.satisfaction_vs_sales(c.transactions(spark, root), c.service(spark, root))


def satisfaction_vs_sales_entity(spark: SparkSession, root: str) -> DataFrame:
    return pi.satisfaction_vs_sales_entity(c.transactions(spark, root), c.service(spark, root))


# ---------------------------------------------------------------- marts


def _mart_inputs(spark: SparkSession, root: str):
    return (
        c.transactions(spark, root),
        c.promotions(spark, root),
        c.campaigns(spark, root),
        c.shipments(spark, root),
    )


def sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    return c.stored(marts.sales_enriched(*_mart_inputs(spark, root)), root, ANALYTICS, "VENTES_ENRICHIES", ["ANNEE"])


def sales_one_row(spark: SparkSession, root: str) -> DataFrame:
    return c.stored(marts.sales_one_row(*_mart_inputs(spark, root)), root, ANALYTICS, "VENTES_UNIQUES", ["ANNEE"])


def promotion_mart(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The promotion mart as a plan, for the panels that only read it."""
    return marts.promotion_kpis(c.transactions(spark, root), c.promotions(spark, root), c.reviews(spark, root), as_of)


def promotion_kpis(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return c.stored(promotion_mart(spark, root, as_of), root, ANALYTICS, "PROMOTIONS_ACTIVES")


def promotion_kpis_entity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return marts.promotion_kpis_entity(
        c.transactions(spark, root), c.promotions(spark, root), c.reviews(spark, root), as_of
    )


def customers_enriched(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return c.stored(marts.customers_enriched(c.customers(spark, root), c.service(spark, root), as_of), root, ANALYTICS, "CLIENTS_ENRICHIS")


# ----------------------------------------------------- sales dashboard


def sales_fact(spark: SparkSession, root: str, by=()) -> DataFrame:
    """Weighted day-level view of the sales mart (see :mod:`mercata.plans.dashboards`)."""
    return db.sales_fact(*_mart_inputs(spark, root), by=by)


def campaign_fact(spark: SparkSession, root: str) -> DataFrame:
    return db.campaign_fact(*_mart_inputs(spark, root))


def sales_year_options(spark: SparkSession, root: str) -> DataFrame:
    return db.sales_year_options(sales_fact(spark, root))


def sales_region_options(spark: SparkSession, root: str) -> DataFrame:
    return db.sales_region_options(sales_fact(spark, root))


def sales_summary(spark: SparkSession, root: str, years=None, regions=None, promo=None) -> DataFrame:
    return db.sales_summary(sales_fact(spark, root), years, regions, promo)


def sales_monthly(spark: SparkSession, root: str, years=None, regions=None, promo=None) -> DataFrame:
    return db.sales_monthly(sales_fact(spark, root), years, regions, promo)


def sales_by_region(spark: SparkSession, root: str, years=None, regions=None, promo=None) -> DataFrame:
    return db.sales_by_region(sales_fact(spark, root), years, regions, promo)


def sales_promo_split(spark: SparkSession, root: str, years=None, regions=None, promo=None) -> DataFrame:
    return db.sales_promo_split(sales_fact(spark, root), years, regions, promo)


def sales_top_entities(spark: SparkSession, root: str, years=None, regions=None, promo=None) -> DataFrame:
    return db.sales_top_entities(sales_fact(spark, root, by=["ENTITY"]), years, regions, promo)


# ------------------------------------------------------- ROI dashboard


def roi_type_options(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_type_options(campaign_fact(spark, root))


def roi_audience_options(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_audience_options(campaign_fact(spark, root))


def roi_summary(spark: SparkSession, root: str, types=None, audiences=None) -> DataFrame:
    return db.roi_summary(campaign_fact(spark, root), types, audiences)


def roi_by_type(spark: SparkSession, root: str, types=None, audiences=None) -> DataFrame:
    return db.roi_by_type(campaign_fact(spark, root), types, audiences)


def roi_by_audience(spark: SparkSession, root: str, types=None, audiences=None) -> DataFrame:
    return db.roi_by_audience(campaign_fact(spark, root), types, audiences)


def roi_top_campaigns(spark: SparkSession, root: str, types=None, audiences=None) -> DataFrame:
    return db.roi_top_campaigns(campaign_fact(spark, root), types, audiences)


def roi_monthly(spark: SparkSession, root: str, types=None, audiences=None) -> DataFrame:
    return db.roi_monthly(campaign_fact(spark, root), types, audiences)


def campaign_matches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaign rows and the sale days they cover (see :mod:`mercata.plans.dashboards`)."""
    return db.campaign_matches(c.transactions(spark, root), c.campaigns(spark, root))


def roi_summary_entity(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_summary_entity(campaign_matches(spark, root))


def roi_by_type_entity(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_by_type_entity(campaign_matches(spark, root))


def roi_by_audience_entity(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_by_audience_entity(campaign_matches(spark, root))


def roi_top_campaigns_entity(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_top_campaigns_entity(campaign_matches(spark, root))


def roi_monthly_entity(spark: SparkSession, root: str) -> DataFrame:
    return db.roi_monthly_entity(campaign_matches(spark, root))


# ------------------------------------------------- promotion dashboard


def promo_category_options(spark: SparkSession, root: str) -> DataFrame:
    return db.promo_category_options(promotion_mart(spark, root))


def promo_region_options(spark: SparkSession, root: str) -> DataFrame:
    return db.promo_region_options(promotion_mart(spark, root))


def promo_kpi_summary(spark: SparkSession, root: str, categories=None, regions=None) -> DataFrame:
    return db.promo_kpi_summary(promotion_mart(spark, root), categories, regions)


def promo_kpi_by_category(spark: SparkSession, root: str, categories=None, regions=None) -> DataFrame:
    return db.promo_kpi_by_category(promotion_mart(spark, root), categories, regions)


def promo_kpi_by_region(spark: SparkSession, root: str, categories=None, regions=None) -> DataFrame:
    return db.promo_kpi_by_region(promotion_mart(spark, root), categories, regions)


def promo_kpi_top(spark: SparkSession, root: str, categories=None, regions=None) -> DataFrame:
    return db.promo_kpi_top(promotion_mart(spark, root), categories, regions)


def promo_kpi_by_discount_band(spark: SparkSession, root: str, categories=None, regions=None) -> DataFrame:
    return db.promo_kpi_by_discount_band(promotion_mart(spark, root), categories, regions)


# ------------------------------------------- stock, stores and customers


def inventory_reorder_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return op.inventory_reorder_report(c.inventory(spark, root), as_of)


def supplier_reliability_by_category(spark: SparkSession, root: str) -> DataFrame:
    return op.supplier_reliability_by_category(c.suppliers(spark, root), c.promotions(spark, root))


def store_capacity_by_region(spark: SparkSession, root: str) -> DataFrame:
    return op.store_capacity_by_region(c.stores(spark, root), c.transactions(spark, root))


def shipping_lead_time_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    return op.shipping_lead_time_by_carrier(c.shipments(spark, root))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    return op.promotion_lift(c.transactions(spark, root), c.promotions(spark, root))


def stock_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    return op.stock_vs_sales(c.inventory(spark, root), c.transactions(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return op.customer_cohort_retention(c.purchases(spark, root))


def store_productivity(spark: SparkSession, root: str) -> DataFrame:
    return op.store_productivity(c.stores(spark, root), c.purchases(spark, root))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_prediction(c.purchases(spark, root), c.customers(spark, root))


def campaign_credit(spark: SparkSession, root: str) -> DataFrame:
    return credit.campaign_credit(c.transactions(spark, root), c.campaigns(spark, root))


def purchase_basket_categories(spark: SparkSession, root: str, min_support: float = 0.001) -> DataFrame:
    return baskets.purchase_basket_categories(c.purchases(spark, root), min_support)


def last_campaign_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    return baskets.last_campaign_before_purchase(c.purchases(spark, root), c.customers(spark, root), c.campaigns(spark, root))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary of customers per region and day, and answer from these."""
    summaries = activity.daily_customers(c.purchases(spark, root), c.customers(spark, root))
    return activity.active_customers(c.stored(summaries, root, ANALYTICS, "CLIENTS_PAR_JOUR"))


def staff_renewal_vs_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return service.staff_renewal_vs_satisfaction(c.clean(spark, root, "employee_records"), c.service(spark, root))


def review_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return service.review_complaint_words(c.reviews(spark, root))


def sales_calendar(spark: SparkSession, root: str, start: str = "2021-01-01", end: str = "2024-12-31") -> DataFrame:
    """The time dimension, written to the warehouse in place of the old one."""
    days = calendar.sales_calendar(c.transactions(spark, root), c.promotions(spark, root), c.campaigns(spark, root), start, end)
    return c.stored(days, root, ANALYTICS, "CALENDRIER")


def promotion_lift_range(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    return op.promotion_lift_range(c.transactions(spark, root), c.promotions(spark, root), seed)


def demand_forecast(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    return forecast.demand_forecast(c.transactions(spark, root), as_of)
