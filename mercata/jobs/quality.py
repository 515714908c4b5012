"""Entry points of the profiles, duplicate reports, counts and ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.jobs import common as c
from mercata.jobs.reports import promotion_mart, sales_fact
from mercata.operators import duplicates as dup
from mercata.operators.relational import count_rows, union_all
from mercata.plans import ledger, quality, segments


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(c.all_raw(spark, root))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.numeric_profile(c.all_raw(spark, root))


def bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.bronze_counts(c.all_raw(spark, root))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.layer_counts(c.all_raw(spark, root), c.all_clean(spark, root))


def retention_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.retention_rate(c.all_raw(spark, root), c.all_clean(spark, root))


def missing_key_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_key_count(c.all_clean(spark, root))


def invalid_period_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_period_count(
        c.promotions(spark, root), c.campaigns(spark, root), c.shipments(spark, root)
    )


def mart_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three marts, without building the sales mart.

    The sales mart count is the sum of the weighted fact's multiplicities;
    the customer mart keeps one row per clean customer.  Stored marts stay as they are.
    """
    sales_rows = sales_fact(spark, root).agg(
        F.coalesce(F.sum("MART_ROWS"), F.lit(0)).cast("long").alias("NB_ROWS")
    )
    return union_all(
        [
            sales_rows.select(F.lit("VENTES_ENRICHIES").alias("TABLE_NAME"), "NB_ROWS"),
            count_rows(promotion_mart(spark, root), TABLE_NAME="PROMOTIONS_ACTIVES"),
            count_rows(c.customers(spark, root), TABLE_NAME="CLIENTS_ENRICHIS"),
        ]
    )


def promo_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.coverage(sales_fact(spark, root), "IS_PROMO")


def campaign_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.coverage(sales_fact(spark, root), "IS_CAMPAIGN")


def duplicate_rows(spark: SparkSession, root: str, table: str = "financial_transactions") -> DataFrame:
    """Every copy of repeated rows of a delimited raw table (the ledger by default)."""
    return dup.duplicate_rows(c.raw(spark, root, table))


def duplicate_review_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = c.raw(spark, root, "product_reviews").withColumnRenamed("raw_line", "RAW_LINE")
    return dup.duplicate_groups(lines, ["RAW_LINE"], count_as="NB")


def duplicate_json_objects(spark: SparkSession, root: str, table: str = "inventory") -> DataFrame:
    """Every copy of equal JSON objects of a JSON raw table (inventory by default)."""
    return dup.duplicate_json(c.raw(spark, root, table))


def deduplicate_rows(spark: SparkSession, root: str, table: str = "financial_transactions") -> DataFrame:
    return dup.deduplicate(c.raw(spark, root, table))


def entity_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return ledger.entity_monthly_sales(c.transactions(spark, root))


def sales_top_entities_approx(spark: SparkSession, root: str) -> DataFrame:
    return ledger.sales_top_entities_approx(c.transactions(spark, root))


def revenue_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ledger.revenue_anomaly_alerts(c.transactions(spark, root))



def customer_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped into segments learned from their attributes."""
    return segments.customer_clustering(c.customers(spark, root), c.service(spark, root))
