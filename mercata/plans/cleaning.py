"""Cleaning jobs: raw text tables to typed, normalised tables.

Every job is one ``select`` + ``where`` over its raw table: no shuffle, no
de-duplication (repeated rows and reused IDs are all kept, IDs verbatim).
Text columns are trimmed of spaces and upper-cased, numbers and dates are
parsed tolerantly (see :mod:`mercata.functions.parsing`), and each job keeps
the rows that satisfy its row rules.  A bad date becomes NULL and the row
stays unless a rule names that date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.parsing import (
    json_number,
    json_text,
    normalize_email,
    normalize_text,
    parse_date,
    parse_number,
    parse_spaced_number,
    split_field,
    split_timestamp,
)
from mercata.operators.rules import all_of, key_present, ordered_period, positive

T = normalize_text
N = parse_number
SN = parse_spaced_number
D = parse_date


def transactions_rule(raw: DataFrame) -> Column:
    """Ledger rows kept: an ID and a positive amount."""
    return all_of(key_present("transaction_id"), positive(SN("amount")))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Sales ledger: rows with an ID and a positive amount; all types kept."""
    return raw.where(transactions_rule(raw)).select(
        F.col("transaction_id").alias("TRANSACTION_ID"),
        D("transaction_date").alias("TRANSACTION_DATE"),
        T("transaction_type").alias("TRANSACTION_TYPE"),
        SN("amount").alias("AMOUNT"),
        T("payment_method").alias("PAYMENT_METHOD"),
        T("entity").alias("ENTITY"),
        T("region").alias("REGION"),
        T("account_code").alias("ACCOUNT_CODE"),
    )


def quarantine_transactions(raw: DataFrame) -> DataFrame:
    """Ledger rows that :func:`clean_transactions` drops, verbatim, with the reason.

    ``NULL_ID`` when the ID is missing, else ``BAD_AMOUNT`` (missing,
    unparsable or not positive).  Quarantine plus clean rows equal the raw rows.
    """
    reason = F.when(F.col("transaction_id").isNull(), "NULL_ID").otherwise("BAD_AMOUNT")
    return raw.where(~transactions_rule(raw)).select(*raw.columns, reason.alias("REASON"))


def clean_promotions(raw: DataFrame) -> DataFrame:
    """Promotions with an ID, a positive discount fraction and an ordered period."""
    rule = all_of(
        key_present("promotion_id"),
        positive(N("discount_percentage")),
        ordered_period(D("start_date"), D("end_date")),
    )
    return raw.where(rule).select(
        F.col("promotion_id").alias("PROMOTION_ID"),
        T("product_category").alias("PRODUCT_CATEGORY"),
        T("promotion_type").alias("PROMOTION_TYPE"),
        N("discount_percentage").alias("DISCOUNT_PERCENTAGE"),
        D("start_date").alias("START_DATE"),
        D("end_date").alias("END_DATE"),
        T("region").alias("REGION"),
    )


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns with an ID, a positive budget and an ordered period."""
    rule = all_of(
        key_present("campaign_id"),
        positive(SN("budget")),
        ordered_period(D("start_date"), D("end_date")),
    )
    return raw.where(rule).select(
        F.col("campaign_id").alias("CAMPAIGN_ID"),
        T("campaign_name").alias("CAMPAIGN_NAME"),
        T("campaign_type").alias("CAMPAIGN_TYPE"),
        T("product_category").alias("PRODUCT_CATEGORY"),
        T("target_audience").alias("TARGET_AUDIENCE"),
        D("start_date").alias("START_DATE"),
        D("end_date").alias("END_DATE"),
        T("region").alias("REGION"),
        SN("budget").alias("BUDGET"),
        SN("reach").alias("REACH"),
        N("conversion_rate").alias("CONVERSION_RATE"),
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Tab-separated review lines split by position into typed rows.

    Blank (NULL) lines drop; header and short lines stay, with '' for
    missing fields.
    """
    line = F.col("raw_line")
    fields = raw.where(line.isNotNull()).select(
        *[split_field(line, "\t", k).alias(f"f{k}") for k in range(1, 14)]
    )
    review_date, review_time = split_timestamp("f8")
    return fields.select(
        F.col("f1").alias("REVIEW_ID"),
        F.col("f2").alias("PRODUCT_ID"),
        F.col("f3").alias("REVIEWER_ID"),
        F.col("f4").alias("REVIEWER_NAME"),
        N("f5").alias("RATING_1"),
        N("f6").alias("RATING_2"),
        N("f7").alias("RATING_3"),
        review_date.alias("REVIEW_DATE"),
        review_time.alias("REVIEW_TIME"),
        F.col("f9").alias("REVIEW_TITLE"),
        F.col("f10").alias("REVIEW_TEXT"),
        T("f11").alias("PRODUCT_SUBCATEGORY"),
        T("f12").alias("PRODUCT_CATEGORY"),
        F.col("f13").alias("PRODUCT_DESCRIPTION"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers with an ID and a positive income; gender values are not mapped."""
    rule = all_of(key_present("customer_id"), positive(SN("annual_income")))
    return raw.where(rule).select(
        F.col("customer_id").alias("CUSTOMER_ID"),
        T("name").alias("NAME"),
        D("date_of_birth").alias("DATE_OF_BIRTH"),
        T("gender").alias("GENDER"),
        T("region").alias("REGION"),
        T("country").alias("COUNTRY"),
        T("city").alias("CITY"),
        T("marital_status").alias("MARITAL_STATUS"),
        SN("annual_income").alias("ANNUAL_INCOME"),
    )


def clean_service(raw: DataFrame) -> DataFrame:
    """Service interactions with an ID, a positive duration and a positive rating.

    Satisfaction has no upper bound.  REGION is an extra column of the
    export that is not always filled.
    """
    rule = all_of(
        key_present("interaction_id"),
        positive(N("duration_minutes")),
        positive(N("customer_satisfaction")),
    )
    return raw.where(rule).select(
        F.col("interaction_id").alias("INTERACTION_ID"),
        D("interaction_date").alias("INTERACTION_DATE"),
        T("interaction_type").alias("INTERACTION_TYPE"),
        T("issue_category").alias("ISSUE_CATEGORY"),
        T("description").alias("DESCRIPTION"),
        N("duration_minutes").alias("DURATION_MINUTES"),
        T("resolution_status").alias("RESOLUTION_STATUS"),
        T("follow_up_required").alias("FOLLOW_UP_REQUIRED"),
        N("customer_satisfaction").alias("CUSTOMER_SATISFACTION"),
        T("region").alias("REGION"),
    )


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Shipments with an ID, a positive cost and delivery not before shipping.

    The cost is only trimmed, so inner spaces (``1 200``) make it unparsable.
    """
    rule = all_of(
        key_present("shipment_id"),
        positive(N("shipping_cost")),
        ordered_period(D("ship_date"), D("estimated_delivery")),
    )
    return raw.where(rule).select(
        F.col("shipment_id").alias("SHIPMENT_ID"),
        F.col("order_id").alias("ORDER_ID"),
        D("ship_date").alias("SHIP_DATE"),
        D("estimated_delivery").alias("ESTIMATED_DELIVERY"),
        T("shipping_method").alias("SHIPPING_METHOD"),
        T("status").alias("STATUS"),
        N("shipping_cost").alias("SHIPPING_COST"),
        T("destination_region").alias("DESTINATION_REGION"),
        T("destination_country").alias("DESTINATION_COUNTRY"),
        T("carrier").alias("CARRIER"),
    )


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Suppliers with an ID, a positive lead time and a positive reliability."""
    rule = all_of(
        key_present("supplier_id"),
        positive(N("lead_time")),
        positive(N("reliability_score")),
    )
    return raw.where(rule).select(
        F.col("supplier_id").alias("SUPPLIER_ID"),
        T("supplier_name").alias("SUPPLIER_NAME"),
        T("product_category").alias("PRODUCT_CATEGORY"),
        T("region").alias("REGION"),
        T("country").alias("COUNTRY"),
        T("city").alias("CITY"),
        N("lead_time").alias("LEAD_TIME"),
        N("reliability_score").alias("RELIABILITY_SCORE"),
        T("quality_rating").alias("QUALITY_RATING"),
    )


def clean_employees(raw: DataFrame) -> DataFrame:
    """Employees with an ID and a positive salary; e-mails trimmed and lower-cased."""
    rule = all_of(key_present("employee_id"), positive(SN("salary")))
    return raw.where(rule).select(
        F.col("employee_id").alias("EMPLOYEE_ID"),
        T("name").alias("NAME"),
        D("date_of_birth").alias("DATE_OF_BIRTH"),
        D("hire_date").alias("HIRE_DATE"),
        T("department").alias("DEPARTMENT"),
        T("job_title").alias("JOB_TITLE"),
        SN("salary").alias("SALARY"),
        T("region").alias("REGION"),
        T("country").alias("COUNTRY"),
        normalize_email("email").alias("EMAIL"),
    )


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Customer purchases with an ID and a positive amount; online ones have no store."""
    rule = all_of(key_present("purchase_id"), positive(SN("amount")))
    return raw.where(rule).select(
        F.col("purchase_id").alias("PURCHASE_ID"),
        F.col("customer_id").alias("CUSTOMER_ID"),
        D("purchase_date").alias("PURCHASE_DATE"),
        F.col("store_id").alias("STORE_ID"),
        T("product_category").alias("PRODUCT_CATEGORY"),
        SN("amount").alias("AMOUNT"),
    )


def _json_fields(raw: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """Top-level JSON values of ``raw_data``: the ``texts`` as text, the ``numbers`` as DOUBLE."""
    v = F.parse_json(F.col("raw_data"))
    return raw.select(
        *[json_text(v, k).alias(k) for k in texts],
        *[json_number(v, k).alias(k) for k in numbers],
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Inventory JSON objects flattened into typed stock rows with a reorder flag.

    Keys are case-sensitive and their order is irrelevant.  A non-numeric
    stock, reorder point or lead time fails the job.  Stock may be zero.
    """
    fields = _json_fields(
        raw,
        ["product_id", "product_category", "region", "country", "warehouse", "last_restock_date"],
        ["current_stock", "reorder_point", "lead_time"],
    )
    flat = fields.select(
        F.col("product_id").alias("PRODUCT_ID"),
        T("product_category").alias("PRODUCT_CATEGORY"),
        T("region").alias("REGION"),
        T("country").alias("COUNTRY"),
        T("warehouse").alias("WAREHOUSE"),
        F.col("current_stock").alias("CURRENT_STOCK"),
        F.col("reorder_point").alias("REORDER_POINT"),
        F.col("lead_time").alias("LEAD_TIME"),
        D("last_restock_date").alias("LAST_RESTOCK_DATE"),
    )
    reorder = F.coalesce(F.col("CURRENT_STOCK") <= F.col("REORDER_POINT"), F.lit(False))
    return flat.where(
        all_of(key_present("PRODUCT_ID"), positive("CURRENT_STOCK", allow_zero=True))
    ).withColumn("REORDER_NEEDED", reorder)


def clean_stores(raw: DataFrame) -> DataFrame:
    """Store JSON objects flattened into typed rows with positive area and staff.

    Postal codes keep their leading zeros; a numeric code keeps its digits.
    """
    fields = _json_fields(
        raw,
        ["store_id", "store_name", "store_type", "region", "country", "city", "address", "postal_code"],
        ["square_footage", "employee_count"],
    )
    flat = fields.select(
        F.col("store_id").alias("STORE_ID"),
        T("store_name").alias("STORE_NAME"),
        T("store_type").alias("STORE_TYPE"),
        T("region").alias("REGION"),
        T("country").alias("COUNTRY"),
        T("city").alias("CITY"),
        T("address").alias("ADDRESS"),
        F.col("postal_code").alias("POSTAL_CODE"),
        F.col("square_footage").alias("SQUARE_FOOTAGE"),
        F.col("employee_count").alias("EMPLOYEE_COUNT"),
    )
    return flat.where(
        all_of(key_present("STORE_ID"), positive("SQUARE_FOOTAGE"), positive("EMPLOYEE_COUNT"))
    )


# Cleaning job of each raw table.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "financial_transactions": clean_transactions,
    "promotions": clean_promotions,
    "marketing_campaigns": clean_campaigns,
    "product_reviews": clean_reviews,
    "service_interactions": clean_service,
    "shipments": clean_shipments,
    "customer_demographics": clean_customers,
    "supplier_information": clean_suppliers,
    "employee_records": clean_employees,
    "inventory": clean_inventory,
    "store_locations": clean_stores,
}
