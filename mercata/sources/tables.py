"""Stored tables of the warehouse: ``<warehouse>/<LAYER>/<name>`` as Parquet.

Layers: ``BRONZE`` (raw text tables), ``SILVER`` (clean tables, named after
their raw table) and ``ANALYTICS`` (the marts).  Every write replaces the
whole table, so re-running a job after a failure leaves the same tables.
Tables are compressed with zstd, which finds the repeats that lie far apart in
the marts' many alike rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(warehouse: str, layer: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{layer}/{name}"


def write_table(
    df: DataFrame, warehouse: str, layer: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Replace table ``name`` of ``layer`` with ``df``; returns its path."""
    path = table_path(warehouse, layer, name)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, warehouse: str, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The stored table; with its ``schema``, partition columns keep their place and type too."""
    if schema is None:
        return spark.read.parquet(table_path(warehouse, layer, name))
    return spark.read.schema(schema).parquet(table_path(warehouse, layer, name)).select(*schema.names)


def replace_table(df: DataFrame, warehouse: str, layer: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the stored table with ``df`` and return what is stored."""
    write_table(df, warehouse, layer, name, partition_by)
    return read_table(df.sparkSession, warehouse, layer, name, df.schema)
