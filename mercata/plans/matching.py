"""One identifier for each person, however often and however spelled they are recorded.

Records of one person share the date of birth and a name that differs by a
letter left out, added, changed or swapped, or in the order of its parts.  So
each record is listed under its name in both orders, whole and with each letter
left out in turn; records that meet under one entry are taken for the same
person.  They meet by grouping, never in pairs, so a name that very many
records share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.operators.periods import non_null
from mercata.session import new_folder

#: What two records must agree on besides the name; NULL agrees with NULL.
SAME = ("DATE_OF_BIRTH", "GENDER", "REGION")


def _spellings() -> str:
    """SQL for the entries of ``_name``: letters of both orders of its parts, with up to one left out."""
    return """flatten(transform(
        array(_name, trim(concat(substring_index(_name, ' ', -1), ' ', left(_name, length(_name) - length(substring_index(_name, ' ', -1)))))),
        name -> transform(sequence(0, length(name)), i -> concat(left(name, i - 1), substring(name, i + 1)))))"""


def _linked(links: DataFrame, key: str) -> DataFrame:
    """``key`` and the smallest one it is linked to, directly or through others.

    ``links`` holds pairs ``(entry, key)``; keys of one entry are linked.  Each
    round hands the smallest name on through all entries, until none changes.
    Few records belong to one person, so few rounds are needed.
    """
    spark = links.sparkSession
    named = links.withColumn("name", F.col(key))
    while True:
        by_entry = named.groupBy("entry").agg(F.min("name").alias("name"))
        by_key = links.join(by_entry, "entry").groupBy(key).agg(F.min("name").alias("name"))
        path = new_folder(spark, "same-person")
        links.join(by_key, key).select("entry", key, "name").write.parquet(path)
        settled = spark.read.parquet(path)
        before = named.agg(F.sum(F.xxhash64(key, "name").cast("decimal(38,0)"))).first()
        if settled.agg(F.sum(F.xxhash64(key, "name").cast("decimal(38,0)"))).first() == before:
            return by_key
        named = settled


def customer_master(customers: DataFrame, same: Sequence[str] = SAME) -> DataFrame:
    """Every CUSTOMER_ID with the lowest one among the records of the same person.

    Case, outer spaces and repeated records make no difference.  Without a date
    of birth or a name a record stands for itself.
    """
    name = F.regexp_replace(F.trim(F.upper("NAME")), r"\s+", " ")
    told = non_null(customers, ["CUSTOMER_ID", "DATE_OF_BIRTH"]).withColumn("_name", name).where("_name != ''").select("CUSTOMER_ID", "_name", *same).distinct()
    entries = told.select("CUSTOMER_ID", F.explode(F.array_distinct(F.expr(_spellings()))).alias("_spelling"), *same)
    links = entries.select(F.xxhash64("_spelling", *same).alias("entry"), "CUSTOMER_ID").distinct()
    # Entries with a single record link nothing.
    shared = links.groupBy("entry").agg(F.min("CUSTOMER_ID").alias("a"), F.max("CUSTOMER_ID").alias("b")).where("a != b").select("entry")
    path = new_folder(customers.sparkSession, "same-person")
    links.join(shared, "entry").write.parquet(path)
    people = _linked(customers.sparkSession.read.parquet(path), "CUSTOMER_ID")
    everyone = non_null(customers, ["CUSTOMER_ID"]).select("CUSTOMER_ID").distinct()
    return everyone.join(people, "CUSTOMER_ID", "left").select("CUSTOMER_ID", F.coalesce("name", "CUSTOMER_ID").alias("PERSONNE_ID"))
