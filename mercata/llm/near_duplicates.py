"""Near-duplicate documents by SimHash, found through deletion variants.

Fingerprints of 64 bits that differ in at most three places are cut into two
halves: one half then differs by at most one bit.  Each half is indexed under
every variant with one bit left out, so such halves meet in an equality join,
and the join keeps the pairs whose whole fingerprints are close enough.

Documents with equal fingerprints are folded into one entry first.  A half
that very many different fingerprints share is indexed under the variants of
the other half as well, so that no key gathers a large group.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.components import components
from mercata.llm.simhash_bits import fingerprints
from mercata.llm.tables import numbered, read_table, saved, with_row_ids

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HALF_BITS = 32
#: A half shared by more different fingerprints than this is refined by the other half.
CROWDED = 2000


def _signed(texts: list[bytes], words: int) -> list:
    return [fingerprints(texts, words).view("int64")]


def fingerprinted(docs: DataFrame, keep: list[str], text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` with a ``fingerprint`` (the 64 bits as a signed long)."""
    schema = T.StructType([T.StructField("fingerprint", T.LongType())])
    return map_texts(docs, partial(_signed, words=words), schema, keep, text)


def _variants(value: str, bits: int) -> str:
    """SQL for the index entries of a part of ``bits`` bits.

    Entry ``slot`` below ``bits`` leaves that bit out and notes it in ``bit``;
    entry ``bits`` holds the part as it is.
    """
    return (
        f"transform(sequence(0, {bits}), slot -> named_struct('slot', slot, "
        f"'bit', if(slot < {bits}, int(shiftrightunsigned({value}, slot) & 1), null), "
        f"'rest', if(slot < {bits}, {value} & ~shiftleft(1L, slot), {value})))"
    )


def _index(prints: DataFrame) -> DataFrame:
    """``(f, part, slot, bit, rest)``: both halves of every fingerprint under each variant."""
    low, high = "f & 4294967295L", f"shiftrightunsigned(f, {HALF_BITS})"
    halves = prints.select("f", F.expr(f"explode(array(named_struct('part', 0, 'half', {low}), named_struct('part', 1, 'half', {high})))").alias("h"))
    return halves.select("f", "h.part", F.explode(F.expr(_variants("h.half", HALF_BITS))).alias("e")).select("f", "part", "e.*")


def _meet(index: DataFrame, key: list[str], distance: int) -> DataFrame:
    """Pairs under one key whose left-out bits differ (or, with none left out, each pair once).

    Spark sees the few fingerprints that it read and not the many entries made of
    each, so without the hint it may broadcast the whole index through the driver.
    """
    left = index.filter("bit is null or bit = 0").select(F.col("f").alias("u"), *key, F.col("bit").alias("b"))
    right = index.filter("bit is null or bit = 1").select(F.col("f").alias("v"), *key)
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance
    return left.join(right.hint("merge"), key).filter(close & (F.col("b").isNotNull() | (F.col("u") < F.col("v")))).select("u", "v")


def links(prints: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(u, v)`` of different fingerprints in column ``f`` at most ``distance`` (3 or less) bits apart."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one free bit each cover distances up to 3")
    index = _index(prints)
    key = ["part", "slot", "rest"]
    full = index.filter(f"slot = {HALF_BITS}").groupBy("part", "rest").count().filter(F.col("count") > crowded)
    if full.isEmpty():
        return _meet(index, key, distance)
    full = full.select("part", F.explode(F.expr(_variants("rest", HALF_BITS))).alias("e")).select("part", "e.slot", "e.rest").distinct()
    # The other half differs by three bits at most: one of its quarters by one at most.
    quarter = HALF_BITS // 2
    other = f"if(part = 0, shiftrightunsigned(f, {HALF_BITS}), f & 4294967295L)"
    finer = (
        index.join(full, key, "left_semi")
        .select("*", F.expr(f"explode(array(named_struct('side', 0, 'q', {other} & 65535L), named_struct('side', 1, 'q', shiftrightunsigned({other}, {quarter}))))").alias("s"))
        .select("f", *key, "bit", "s.side", F.explode(F.expr(_variants("s.q", quarter))).alias("t"))
        .select("f", *key, "bit", "side", F.col("t.slot").alias("slot2"), F.col("t.rest").alias("rest2"))
    )
    rest = _meet(index.join(full, key, "left_anti"), key, distance)
    return rest.union(_meet(finer, [*key, "side", "slot2", "rest2"], distance)).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows whose fingerprints are linked, directly or through others, form a
    component, named by its smallest key.  Texts without words (null, empty)
    have fingerprint zero and are linked like any other.  Rows without a key
    take part; a component of such rows alone has no name (null).
    """
    marked = saved(fingerprinted(docs.select(F.col(key).alias("key"), F.col(text).alias("body")), ["key"], "body", words))
    prints = marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("key").alias("first"))
    # A fingerprint without a root is its own; leaving those out spares a shuffle on the roots.
    roots = components(links(prints.select("f"), distance)).filter("node != root").select(F.col("node").alias("f"), "root")
    grouped = prints.join(roots, "f", "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select(F.col("f").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
    )


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate component: that with the smallest ``doc_id``.

    A row without a ``doc_id`` is chosen only if no row of its component has
    one.  Rows of different components all have their own, also where they
    share a ``doc_id`` or lack one.
    """
    plain, (key, text) = numbered(docs, "doc_id", "text")
    rows = with_row_ids(plain, "near-duplicates")
    rank = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), "row")
    groups = near_duplicate_groups(rows.select(rank.alias("rank"), text), "rank", text)
    kept = groups.filter("rank = component_id").select("rank.row")
    return rows.join(kept, "row", "left_semi").select(plain.columns).toDF(*docs.columns)
