"""Reading the raw tables.

A raw table is stored as Parquet under ``<root>/<name>.parquet`` with every
column a nullable string.  The schema is always given explicitly, so nothing
is inferred from the data and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.sources.specs import source_spec


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` stored under ``root``."""
    return spark.read.schema(source_spec(name).schema).parquet(raw_path(root, name))
