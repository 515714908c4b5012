"""Reading raw tables and their clean versions for the entry points."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mercata.plans.cleaning import CLEANERS, clean_purchases
from mercata.session import storage_root
from mercata.sources.raw import read_raw
from mercata.sources.specs import PURCHASES, SOURCES
from mercata.sources.tables import replace_table


def warehouse_folder(spark: SparkSession, root: str) -> str:
    """The warehouse built from the raw tables under ``root``: one fixed folder per input.

    Rebuilding from the same input replaces the same tables.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/mercata/warehouse/{digest}"


def stored(df: DataFrame, root: str, layer: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace table ``name`` of the warehouse of ``root`` with ``df``; returns the stored rows."""
    return replace_table(df, warehouse_folder(df.sparkSession, root), layer, name, partition_by)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def clean(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The clean table of raw table ``name``."""
    return CLEANERS[name](read_raw(spark, root, name))


def all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: raw(spark, root, n) for n in SOURCES}


def all_clean(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: clean(spark, root, n) for n in SOURCES}


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "financial_transactions")


def promotions(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "promotions")


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "marketing_campaigns")


def shipments(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "shipments")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "product_reviews")


def service(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "service_interactions")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "customer_demographics")


def suppliers(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "supplier_information")


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "inventory")


def stores(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "store_locations")


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return clean_purchases(raw(spark, root, PURCHASES.name))
