"""Building the warehouse: raw files to raw tables, clean tables and marts.

:func:`load_raw_sources` lands nothing itself: it reads the files already
landed in a folder, checks they are all there, and writes the eleven raw
tables.  :func:`refresh_warehouse` rebuilds the eleven clean tables from the
raw tables, then the three marts *from the written clean tables*, so every
layer is a stored table: a lost executor only recomputes from the last
written layer, and the marts never re-run the cleaning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.relational import count_rows, union_all
from mercata.plans import marts
from mercata.plans.cleaning import CLEANERS
from mercata.sources.files import list_files, load_bronze
from mercata.sources.raw import read_raw
from mercata.sources.specs import SOURCES
from mercata.sources.tables import read_table, write_table

BRONZE, SILVER, ANALYTICS = "BRONZE", "SILVER", "ANALYTICS"
MART_TABLES = ("VENTES_ENRICHIES", "PROMOTIONS_ACTIVES", "CLIENTS_ENRICHIS")


def missing_sources(spark: SparkSession, landing: str) -> list[str]:
    """Landed files expected but absent under ``landing``."""
    names = [s.file_name for s in SOURCES.values()]
    own = F.filter(F.split("PATH", "/"), lambda part: part.isin(names))
    landed = {r[0] for r in list_files(spark, landing).select(F.explode(own)).distinct().collect()}
    return [n for n in names if n not in landed]


def load_raw_sources(spark: SparkSession, landing: str, warehouse: str) -> DataFrame:
    """Load the landed files into the eleven raw tables and count their rows.

    Files are bound by position to fixed schemas; a malformed CSV row fails
    the load.  Each raw table is replaced whole.
    """
    absent = missing_sources(spark, landing)
    if absent:
        raise FileNotFoundError(f"landed files missing under {landing}: {absent}")
    for name, df in load_bronze(spark, landing).items():
        write_table(df, warehouse, BRONZE, name)
    return union_all(
        [count_rows(read_table(spark, warehouse, BRONZE, n), TABLE_NAME=n) for n in SOURCES]
    )


def refresh_warehouse(
    spark: SparkSession, raw_root: str, warehouse: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Rebuild the clean tables and the marts; one row per written table.

    ``raw_root`` holds the raw tables as ``<name>.parquet``.  Clean tables
    are written first, then the marts are computed from them.  The result
    counts the rows of each written table (LAYER, TABLE_NAME, NB_ROWS).
    """
    for name in SOURCES:
        write_table(CLEANERS[name](read_raw(spark, raw_root, name)), warehouse, SILVER, name)

    def silver(name: str) -> DataFrame:
        return read_table(spark, warehouse, SILVER, name)

    tx, promos = silver("financial_transactions"), silver("promotions")
    campaigns, shipments = silver("marketing_campaigns"), silver("shipments")
    write_table(
        marts.sales_enriched(tx, promos, campaigns, shipments),
        warehouse, ANALYTICS, "VENTES_ENRICHIES", partition_by=["ANNEE"],
    )
    write_table(
        marts.promotion_kpis(tx, promos, silver("product_reviews"), as_of),
        warehouse, ANALYTICS, "PROMOTIONS_ACTIVES",
    )
    write_table(
        marts.customers_enriched(silver("customer_demographics"), silver("service_interactions"), as_of),
        warehouse, ANALYTICS, "CLIENTS_ENRICHIS",
    )
    counts = [count_rows(silver(n), LAYER=SILVER, TABLE_NAME=n) for n in SOURCES] + [
        count_rows(read_table(spark, warehouse, ANALYTICS, m), LAYER=ANALYTICS, TABLE_NAME=m)
        for m in MART_TABLES
    ]
    return union_all(counts).select("LAYER", "TABLE_NAME", F.col("NB_ROWS"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of any table as it is stored; no more is read."""
    return df.limit(n)
