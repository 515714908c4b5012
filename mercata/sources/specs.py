"""Specifications of the eleven raw sources.

Each source lands as a file in one of three formats and loads into a raw
table of untyped text, bound by position.  The columns below are the raw
tables' columns in file order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class SourceSpec:
    name: str                   # raw table name
    fmt: str                    # "csv", "lines" or "json"
    columns: tuple[str, ...]    # raw columns, in file order

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def file_name(self) -> str:
        ext = {"csv": "csv", "lines": "txt", "json": "json"}[self.fmt]
        return f"{self.name}.{ext}"

    @property
    def key(self) -> str:
        return self.columns[0]


SOURCES: dict[str, SourceSpec] = {
    s.name: s
    for s in [
        SourceSpec("financial_transactions", "csv", (
            "transaction_id", "transaction_date", "transaction_type", "amount",
            "payment_method", "entity", "region", "account_code")),
        SourceSpec("promotions", "csv", (
            "promotion_id", "product_category", "promotion_type", "discount_percentage",
            "start_date", "end_date", "region")),
        SourceSpec("marketing_campaigns", "csv", (
            "campaign_id", "campaign_name", "campaign_type", "product_category",
            "target_audience", "start_date", "end_date", "region", "budget", "reach",
            "conversion_rate")),
        SourceSpec("product_reviews", "lines", ("raw_line",)),
        SourceSpec("service_interactions", "csv", (
            "interaction_id", "interaction_date", "interaction_type", "issue_category",
            "description", "duration_minutes", "resolution_status", "follow_up_required",
            "customer_satisfaction", "region")),
        SourceSpec("shipments", "csv", (
            "shipment_id", "order_id", "ship_date", "estimated_delivery", "shipping_method",
            "status", "shipping_cost", "destination_region", "destination_country", "carrier")),
        SourceSpec("customer_demographics", "csv", (
            "customer_id", "name", "date_of_birth", "gender", "region", "country", "city",
            "marital_status", "annual_income")),
        SourceSpec("supplier_information", "csv", (
            "supplier_id", "supplier_name", "product_category", "region", "country", "city",
            "lead_time", "reliability_score", "quality_rating")),
        SourceSpec("employee_records", "csv", (
            "employee_id", "name", "date_of_birth", "hire_date", "department", "job_title",
            "salary", "region", "country", "email")),
        SourceSpec("inventory", "json", ("raw_data",)),
        SourceSpec("store_locations", "json", ("raw_data",)),
    ]
}

# The loyalty-card export arrives apart from the eleven sources above.
PURCHASES = SourceSpec("customer_purchases", "csv", (
    "purchase_id", "customer_id", "purchase_date", "store_id", "product_category", "amount"))


def source_spec(name: str) -> SourceSpec:
    """The specification of raw table ``name``."""
    return PURCHASES if name == PURCHASES.name else SOURCES[name]
