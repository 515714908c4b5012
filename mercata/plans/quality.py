"""Data-quality profiles and reconciliation counts.

Profiles read the raw tables, so they show the dirt cleaning will remove:
missing values, parsed numeric ranges, duplicates.  Each table is scanned
once with a single aggregate over all of its profiled columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mercata.functions.numeric import pct
from mercata.functions.parsing import (
    json_number,
    parse_number,
    parse_spaced_number,
    split_field,
)
from mercata.operators.relational import count_rows, union_all

# Exact type for unrounded means: the mean keeps 22 decimals, so converting
# it to DOUBLE gives the nearest double to the true mean.
FINE = DecimalType(38, 18)

# Raw columns whose missing values are profiled, per raw table.
NULL_PROFILE_COLUMNS: dict[str, list[str]] = {
    "financial_transactions": ["transaction_id", "transaction_date", "amount"],
    "promotions": ["promotion_id", "discount_percentage", "start_date", "end_date"],
    "marketing_campaigns": ["campaign_id", "budget", "conversion_rate"],
    "service_interactions": [
        "interaction_id", "interaction_date", "interaction_type", "issue_category",
        "duration_minutes", "customer_satisfaction",
    ],
    "shipments": ["shipment_id", "shipping_cost", "ship_date"],
    "customer_demographics": ["customer_id", "name", "date_of_birth", "annual_income"],
    "supplier_information": ["supplier_id", "reliability_score"],
    "employee_records": ["employee_id", "salary"],
}
# Fields of a review line profiled for missing values, by position.
REVIEW_PROFILE_FIELDS = {"REVIEW_ID": 1, "PRODUCT_ID": 2, "REVIEW_DATE": 8}


def _null_counts(table: str, df: DataFrame, columns: Mapping[str, Column], with_pct: bool) -> DataFrame:
    """Long-format missing-value profile of one table from a single aggregate."""
    agg = df.agg(
        F.count(F.lit(1)).alias("TOTAL"),
        *[F.count_if(c.isNull()).alias(name) for name, c in columns.items()],
    )
    long = agg.unpivot(["TOTAL"], list(columns), "COLUMN_NAME", "NB_NULL")
    share = pct("NB_NULL", "TOTAL") if with_pct else F.lit(None).cast("double")
    return long.select(
        F.lit(table).alias("TABLE_NAME"),
        "COLUMN_NAME",
        "TOTAL",
        F.col("NB_NULL").cast("long").alias("NB_NULL"),
        share.alias("PCT_NULL"),
    )


def null_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values in the key fields of every raw table.

    Only a NULL raw value is missing; unparsable text is not.  Review fields
    are split from the line, where a missing field is '' (not NULL); that
    table carries no percentage.
    """
    parts = [
        _null_counts(t, raw[t], {c: F.col(c) for c in cols}, with_pct=True)
        for t, cols in NULL_PROFILE_COLUMNS.items()
    ]
    review_fields = {n: split_field("raw_line", "\t", k) for n, k in REVIEW_PROFILE_FIELDS.items()}
    parts.append(_null_counts("product_reviews", raw["product_reviews"], review_fields, with_pct=False))
    return union_all(parts)


def _spaced(c: str) -> Column:
    return parse_spaced_number(c)


def _plain(c: str) -> Column:
    return parse_number(c)


def _json(c: str) -> Column:
    return json_number(F.parse_json(F.col("raw_data")), c)


# How each profiled numeric raw field is parsed (as its cleaning job does).
NUMERIC_PROFILE_FIELDS: dict[str, dict[str, object]] = {
    "customer_demographics": {"annual_income": _spaced},
    "service_interactions": {"duration_minutes": _plain, "customer_satisfaction": _plain},
    "financial_transactions": {"amount": _spaced},
    "promotions": {"discount_percentage": _plain},
    "marketing_campaigns": {"budget": _spaced, "conversion_rate": _plain},
    "shipments": {"shipping_cost": _plain},
    "supplier_information": {"lead_time": _plain, "reliability_score": _plain},
    "employee_records": {"salary": _spaced},
    "inventory": {"current_stock": _json, "reorder_point": _json},
    "store_locations": {"square_footage": _json, "employee_count": _json},
}


def numeric_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Range, mean, negatives and NULLs of numeric raw fields, parsed as cleaning parses them."""
    parts = []
    for table, fields in NUMERIC_PROFILE_FIELDS.items():
        parsed = raw[table].select(*[parse(c).alias(c) for c, parse in fields.items()])
        aggs = []
        for c in fields:
            v = F.col(c)
            aggs.append(
                F.struct(
                    F.min(v).alias("MIN_VALUE"),
                    F.max(v).alias("MAX_VALUE"),
                    # Beyond the exact type's range every value still counts, as a double.
                    F.when(F.max(F.abs(v)) < 1e20, F.avg(v.try_cast(FINE)).cast("double")).otherwise(F.avg(v)).alias("AVG_VALUE"),
                    F.count_if(v < 0).alias("NB_NEGATIFS"),
                    F.count_if(v.isNull()).alias("NB_NULLS"),
                ).alias(c)
            )
        row = parsed.agg(*aggs)
        stacked = row.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).alias("p")) for c in fields])
            ).alias("x")
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("TABLE_NAME"),
                "x.COLUMN_NAME",
                "x.p.MIN_VALUE",
                "x.p.MAX_VALUE",
                "x.p.AVG_VALUE",
                F.col("x.p.NB_NEGATIFS").cast("long").alias("NB_NEGATIFS"),
                F.col("x.p.NB_NULLS").cast("long").alias("NB_NULLS"),
            )
        )
    return union_all(parts)


def table_counts(tables: Mapping[str, DataFrame], **labels: str) -> DataFrame:
    """``TABLE_NAME, NB_ROWS`` for each table (plus constant label columns)."""
    return union_all([count_rows(df, **labels, TABLE_NAME=name) for name, df in tables.items()])


def bronze_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the raw tables, largest first."""
    return table_counts(raw).orderBy(F.col("NB_ROWS").desc(), F.col("TABLE_NAME"))


def layer_counts(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """BRONZE and SILVER row counts of every source, by table name then layer."""
    both = union_all([table_counts(raw, LAYER="BRONZE"), table_counts(clean, LAYER="SILVER")])
    return both.select("LAYER", "TABLE_NAME", "NB_ROWS").orderBy("TABLE_NAME", "LAYER")


def retention_rate(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Share of raw rows each cleaning job keeps."""
    counts = layer_counts(raw, clean)
    wide = counts.groupBy("TABLE_NAME").agg(
        F.sum(F.when(F.col("LAYER") == "BRONZE", F.col("NB_ROWS"))).alias("NB_RAW"),
        F.sum(F.when(F.col("LAYER") == "SILVER", F.col("NB_ROWS"))).alias("NB_CLEAN"),
    )
    return wide.select(
        "TABLE_NAME",
        F.col("NB_RAW").cast("long").alias("NB_RAW"),
        F.col("NB_CLEAN").cast("long").alias("NB_CLEAN"),
        pct("NB_CLEAN", "NB_RAW").alias("PCT_KEPT"),
    ).orderBy("TABLE_NAME")


def missing_key_count(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each clean table whose identifier (first column) is NULL; expected 0."""
    return union_all(
        [
            df.agg(F.count_if(F.col(df.columns[0]).isNull()).cast("long").alias("MISSING")).select(
                F.lit(name).alias("TABLE_NAME"), "MISSING"
            )
            for name, df in clean.items()
        ]
    ).orderBy("TABLE_NAME")


def invalid_period_count(promos: DataFrame, campaigns: DataFrame, shipments: DataFrame) -> DataFrame:
    """Clean rows whose period is reversed; expected 0."""
    checks = [
        ("promotions", promos, "START_DATE", "END_DATE"),
        ("marketing_campaigns", campaigns, "START_DATE", "END_DATE"),
        ("shipments", shipments, "SHIP_DATE", "ESTIMATED_DELIVERY"),
    ]
    return union_all(
        [
            df.agg(F.count_if(F.col(s) > F.col(e)).cast("long").alias("INVALID")).select(
                F.lit(name).alias("TABLE_NAME"), "INVALID"
            )
            for name, df, s, e in checks
        ]
    )


def coverage(fact: DataFrame, flag: str) -> DataFrame:
    """Sales mart rows with and without ``flag``, with their share of all rows."""
    grouped = fact.groupBy(flag).agg(F.sum("MART_ROWS").cast("long").alias("NB_TRANSACTIONS"))
    total = F.sum("NB_TRANSACTIONS").over(Window.partitionBy())
    return grouped.select(flag, "NB_TRANSACTIONS", pct("NB_TRANSACTIONS", total).alias("PCT")).orderBy(
        F.col(flag).desc()
    )
