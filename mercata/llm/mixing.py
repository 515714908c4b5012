"""Mix sources to target weights by apportioning equal blocks of words.

The mix is dealt out in blocks of equal size.  Sainte-Lague apportionment
gives every source an integer number of blocks, each next one to the source
with the highest quotient ``target / (2 * blocks + 1)``; the same rule divides
a source's blocks among its shards.  Within a shard the documents stand in
seeded random order, and the shard's quota is a run of blocks from a seeded
start, going round as often as the quota asks.

All of it is DataFrame operations.  Only sources (a catalogue, not data) and
the shards of one source (bounded by ``MAX_SHARDS``) are ever ranked together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.llm.tables import numbered, read_table, saved, with_row_ids
from mercata.operators.broadcast import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 16
MAX_SHARDS = 4096
SEED = 42
#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix, as a share of all words.
SHARE = 1.5
#: A source gives at most so many times its words.
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weight: Column, share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``weight`` and ``target``.

    The mix holds ``share`` times all words, divided by weight.  A target stops
    at ``repeats`` times its source's size; what is over goes to the others by
    weight, until none is above.  Sources are ordered by how soon they reach
    their limit: the level at which the rest just uses up the mix is then a
    running sum away.
    """
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limits = sources.withColumns({"weight": weight.cast("double"), "limit": (F.col("source_size") * repeats).cast("double")})
    filled = limits.withColumns({"full": F.coalesce(F.sum("limit").over(before), F.lit(0)), "gone": F.coalesce(F.sum("weight").over(before), F.lit(0))})
    levels = filled.withColumn("level", (F.sum("source_size").over(everything) * share - F.col("full")) / (F.sum("weight").over(everything) - F.col("gone")))
    # The first source that its level does not fill settles the level of all behind it.
    first = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("full", "gone", "level"))).over(everything)
    settled = levels.withColumn("settled", first)
    return settled.select(*sources.columns, "weight", F.coalesce(F.least("limit", F.col("settled.level") * F.col("weight")), F.col("limit")).alias("target"))


def apportion(units: DataFrame, group: list[str], claim: str, seats: str, order: list[str]) -> DataFrame:
    """``units`` with ``quota``: the ``seats`` of each group divided by Sainte-Lague on ``claim``.

    Rounding every claim at a slightly high and a slightly low price for a seat
    brackets the result; only the seats between the two are ranked by quotient,
    two per unit on average.  Equal quotients go by ``order``.
    """
    whole = Window.partitionBy(*group)
    count, total = F.count("*").over(whole), F.sum(claim).over(whole)
    surely = F.when(F.col(seats) * 2 > F.col("n"), F.greatest(F.lit(0), F.ceil(F.col(claim) * (F.col(seats) - F.col("n") / 2) / F.col("total") - 0.5) - 1)).otherwise(0)
    at_most = F.ceil(F.col(claim) * (F.col(seats) + F.col("n") / 2) / F.col("total") + 0.5) + 1
    bounded = units.withColumns({"n": count, "total": total}).withColumns({
        "sure": F.when(F.col("total") > 0, surely).otherwise(0).cast("long"),
        "most": F.when(F.col(claim) > 0, at_most).otherwise(0).cast("long"),
    }).withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    claims = bounded.withColumn("seat", F.explode(F.expr("if(most > sure, sequence(sure + 1, most), array())")))
    quotient = F.col(claim) / (2 * F.col("seat") - 1)
    rank = F.row_number().over(whole.orderBy(quotient.desc(), *order, "seat"))
    keys = list(dict.fromkeys([*group, *order]))
    won = claims.withColumn("rank", rank).filter("rank <= open").groupBy(*[F.col(k).alias(f"won_{k}") for k in keys]).agg(F.count("*").alias("won"))
    same = [F.col(k).eqNullSafe(F.col(f"won_{k}")) for k in keys]
    return bounded.join(won, same, "left").select(*units.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def mixed_pieces(sizes: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The rows ``(key, source, size)`` with ``source_size``, ``target`` and ``pieces``.

    ``pieces`` lists the ``[start, end)`` word ranges of the row that the mix
    takes, a range for every time.  Equal inputs give equal mixes.  Where rows
    share a key or have none, a column ``content`` (a hash of the text) deals
    them out and orders them; further columns only settle ties.
    """
    content = [c for c in sizes.columns if c == "content"]
    ties = [*content, *(c for c in sizes.columns if c not in ("key", "source", "content"))]
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), files=1)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (number % len(WEIGHTS) + 1).cast("int"))
    targets = capped_targets(totals.withColumn("weight", weight), F.col("weight"))
    targets = targets.withColumn("seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = apportion(targets, [], "target", "seats", ["source"]).withColumnsRenamed({"quota": "source_quota"})
    shards = F.least(F.lit(MAX_SHARDS), F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)))
    sources = saved(sources.select(F.col("source").alias("own_source"), "source_size", "target", "source_quota", shards.alias("shards")), files=1)

    dealt = sizes.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("own_source")))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "key", "size", *content), "shards"))
    cells = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    cells = apportion(cells, ["source"], "shard_size", "source_quota", ["shard"])
    blocks = F.ceil(F.col("shard_size") / block_words)
    quota = F.least("quota", blocks * MAX_REPEATS)
    cells = cells.filter("shard_size > 0").select(
        F.col("source").alias("cell_source"), F.col("shard").alias("cell_shard"),
        F.floor(quota / blocks).alias("rounds"),
        (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks) * block_words).alias("run_start"),
        (quota % blocks * block_words).alias("run_words"), (blocks * block_words).alias("round_words"),
    )
    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key", *ties).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("end", F.sum("size").over(shuffled)).withColumn("start", F.col("end") - F.col("size"))
    placed = placed.join(cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("shard") == F.col("cell_shard")), "left")
    pieces = F.expr("""filter(concat(
        array_repeat(named_struct('start', 0L, 'end', size), int(coalesce(rounds, 0))),
        transform(array(run_start, run_start - round_words), r -> named_struct(
            'start', greatest(r, start) - start, 'end', least(r + run_words, end) - start))), p -> p.start < p.end)""")
    return placed.select(*sizes.columns, "source_size", "target", pieces.alias("pieces"))


def _sized(docs: DataFrame, key: str, source: str, text: str, *more: str) -> DataFrame:
    return saved(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("content"), *more,
    ))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    taken = F.expr("aggregate(pieces, 0L, (n, p) -> n + p.end - p.start)")
    mix = mixed_pieces(_sized(read_table(spark, root, "documents"), "doc_id", "source", "text"))
    return mix.select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix itself: a row for every time a document is taken, with the words taken.

    Most documents are taken whole or not at all; only the ends of a shard's
    run cut one.  ``n_chars``, where there is one, follows the text.  Every row
    counts by itself, also where rows share a ``doc_id`` or have none.
    """
    plain, (key, source, text) = numbered(docs, "doc_id", "source", "text")
    whole = with_row_ids(plain, "mixing")
    mix = mixed_pieces(_sized(whole, key, source, text, "row")).filter("size(pieces) > 0")
    rows = whole.join(mix.select("row", "size", "pieces"), "row").withColumn("piece", F.explode("pieces"))
    words = f"regexp_extract_all({text}, r'[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0)"
    part = F.expr(f"if(piece.end - piece.start = size, {text}, array_join(slice({words}, int(piece.start) + 1, int(piece.end - piece.start)), ''))")
    rows = rows.withColumn(text, part)
    if "n_chars" in docs.columns:
        rows = rows.withColumn(plain.columns[docs.columns.index("n_chars")], F.char_length(text).cast("long"))
    return rows.select(plain.columns).toDF(*docs.columns)
