"""Closing weekly sales as the ledger lands.

Rows are kept in small tables, one folder for each batch of arrivals:

* ``open``: running totals of the weeks still open after the batch, and the
  latest sale date seen so far;
* ``closed``: the weeks that the batch closed, with their totals;
* ``late``: the sales that arrived after their week had closed.

A batch reads only the ``open`` table of the one before it.  Closed weeks are
not in it, so what is carried along stays as small as the weeks within the
delay.  A batch that is repeated after a stop replaces its own folders, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercata.functions.numeric import exact, r2
from mercata.plans.attribution import sales_only
from mercata.plans.cleaning import clean_transactions

WEEK = ["REGION", "SEMAINE"]
TOTALS = "REGION string, SEMAINE date, N long, REVENUE decimal(38,10)"
LATE = "REGION string, SEMAINE date, TRANSACTION_ID string, TRANSACTION_DATE date, AMOUNT double"


@dataclass(frozen=True)
class WeeklyTables:
    """The tables of one stream, and its progress, under ``folder``."""

    folder: str

    def path(self, name: str, batch: int | None = None) -> str:
        return f"{self.folder.rstrip('/')}/{name}" + ("" if batch is None else f"/BATCH={batch}")

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All rows that the batches so far wrote to table ``name``."""
        return spark.read.schema(schema).parquet(self.path(name)).select(*_names(schema))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _close(tables: WeeklyTables, delay: int, as_of: str) -> Callable[[DataFrame, int], None]:
    """The step that takes a batch of raw ledger rows into the tables."""
    last_day = F.lit(as_of).cast("date")

    def closes(seen: Column) -> Column:
        return F.coalesce(F.date_add("SEMAINE", 6 + delay) < seen, F.lit(False))

    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if number:
            before = spark.read.schema(f"{TOTALS}, SEEN date").parquet(tables.path("open", number - 1))
        else:
            before = spark.createDataFrame([], f"{TOTALS}, SEEN date")
        seen = F.lit(before.agg(F.max("SEEN")).first()[0]).cast("date")
        sales = sales_only(clean_transactions(batch)).withColumn("SEMAINE", F.trunc("TRANSACTION_DATE", "week"))
        sales.where(closes(seen)).select(*_names(LATE)).write.mode("overwrite").parquet(tables.path("late", number))

        dated = F.when(F.col("TRANSACTION_DATE") <= last_day, F.col("TRANSACTION_DATE"))
        arrived = sales.groupBy(*WEEK).agg(F.count("*").alias("N"), F.sum(exact("AMOUNT")).alias("REVENUE"), F.max(dated).alias("SEEN"))
        on_time = ~closes(seen)
        counted = arrived.select(*WEEK, F.when(on_time, F.col("N")).alias("N"), F.when(on_time, F.col("REVENUE")).alias("REVENUE"), "SEEN")
        totals = before.unionByName(counted).groupBy(*WEEK).agg(F.sum("N").alias("N"), F.sum("REVENUE").cast("decimal(38,10)").alias("REVENUE"), F.max("SEEN").alias("SEEN"))
        merged = tables.path("merged", number)
        totals.write.mode("overwrite").parquet(merged)
        totals = spark.read.schema(f"{TOTALS}, SEEN date").parquet(merged)
        latest = F.lit(totals.agg(F.max("SEEN")).first()[0]).cast("date")
        known = totals.where(F.col("N").isNotNull())
        known.where(closes(latest)).drop("SEEN").coalesce(1).write.mode("overwrite").parquet(tables.path("closed", number))
        # The latest date is carried on by a row of its own, whatever weeks remain.
        mark = spark.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in (f.split() for f in TOTALS.split(", "))], latest.alias("SEEN"))
        left = known.where(~closes(latest)).withColumn("SEEN", F.lit(None).cast("date"))
        left.unionByName(mark).coalesce(1).write.mode("overwrite").parquet(tables.path("open", number))

    return step


def weekly_close_stream(ledger: DataFrame, tables: WeeklyTables, delay: int = 30, as_of: str = "2024-12-31", once: bool = True) -> StreamingQuery:
    """Keep the weekly tables up to date with the raw ledger rows that arrive.

    A week closes once a sale dated more than ``delay`` days after its Sunday
    has arrived.  Dates after ``as_of`` are taken for mistakes and close
    nothing.  Sales without a date stay open.
    """
    writer = ledger.writeStream.foreachBatch(_close(tables, delay, as_of)).option("checkpointLocation", tables.path("checkpoint"))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def weekly_sales(spark: SparkSession, tables: WeeklyTables) -> DataFrame:
    """Sales per region and week of all arrivals so far, however late, and how many of them came late."""
    try:
        running = tables.read(spark, "open", f"{TOTALS}, BATCH int")
    except AnalysisException:  # nothing has arrived yet
        parts = spark.createDataFrame([], f"{TOTALS}, TARDY long")
    else:
        newest = running.agg(F.max("BATCH")).first()[0]
        late = tables.read(spark, "late", LATE).groupBy(*WEEK).agg(F.count("*").alias("N"), F.sum(exact("AMOUNT")).alias("REVENUE"))
        on_time = running.where((F.col("BATCH") == newest) & F.col("N").isNotNull()).drop("BATCH").union(tables.read(spark, "closed", TOTALS))
        parts = on_time.withColumn("TARDY", F.lit(0)).unionByName(late.withColumn("TARDY", F.col("N")))
    return parts.groupBy(*WEEK).agg(
        F.sum("N").alias("NB_TRANSACTIONS"), r2(F.sum("REVENUE")).alias("TOTAL_VENTES"), F.sum("TARDY").cast("long").alias("NB_TARDIVES"))
