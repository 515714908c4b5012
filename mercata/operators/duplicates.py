"""Finding and removing repeated rows.

Everything here aggregates first: a group of identical rows is collapsed to
one row and a count by partial (map-side) aggregation before any shuffle, so
a single value repeated across a third of the table costs no more than any
other.  That first aggregation holds its task's different rows in memory, so
the rows are dealt out in small parts before it.  Copies are re-emitted from
the count in bounded pieces rather than by joining the table back to itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.partitioning import ensure_parallelism, in_small_tasks

# Copies of one group emitted by a single generator row.
PIECE = 100_000


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Emit each row ``count`` times (and drop the count column).

    A huge count is first split into pieces of at most :data:`PIECE`
    copies and the pieces are spread over tasks, so one hot group never
    becomes one giant task.
    """
    n = F.col(count).cast("long")
    pieces = df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / PIECE).cast("long")))
    )
    spread = pieces.repartition(*[F.col(c) for c in df.columns if c != count], F.col("_piece"))
    size = F.least(F.lit(PIECE).cast("long"), n - F.col("_piece") * PIECE)
    return (
        spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
        .drop("_piece", "_copy", count)
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None, count_as: str = "NB") -> DataFrame:
    """One row per value of ``columns`` occurring more than once, with its count."""
    cols = list(columns or df.columns)
    return (
        in_small_tasks(df.select(*cols)).groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(count_as))
        .where(F.col(count_as) > 1)
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of rows whose whole value occurs more than once.

    NULLs compare equal and text compares exactly.  The source is untouched.
    """
    return repeat_rows(duplicate_groups(df, count_as="_n"), "_n")


def json_normal_form(column: str) -> Column:
    """Text that equal JSON objects share: keys sorted, no spacing, numbers written one way.

    A number in exponent form is read as a double; below 10^20 and with up to 18
    decimals it is written like any other, so ``1e1`` equals ``10`` and ``10.0``.
    This holds for the object's own fields; nested ones keep what they have.
    """
    number = "try_cast(CAST(e.value AS DOUBLE) AS DECIMAL(38, 18))"
    plain = f"to_json(parse_json(CAST({number} AS STRING)))"
    exact = f"CAST({number} AS DOUBLE) = CAST(e.value AS DOUBLE)"
    value = f"CASE WHEN schema_of_variant(e.value) = 'DOUBLE' AND {exact} THEN {plain} ELSE to_json(e.value) END"
    fields = f"transform(map_entries(CAST(parse_json({column}) AS MAP<STRING, VARIANT>)), e -> struct(e.key, {value} AS value))"
    return F.when(F.expr(f"schema_of_variant(parse_json({column})) LIKE 'OBJECT%'"), F.to_json(F.array_sort(F.expr(fields)))).otherwise(
        F.to_json(F.parse_json(column)))


def duplicate_json(df: DataFrame, column: str = "raw_data", out: str = "RAW_DATA") -> DataFrame:
    """Every row whose JSON object equals another row's, as its original text.

    Objects are equal when they hold the same keys with equal values; key
    order, spacing and the way a number is written do not matter, but ``12``
    and ``"12"`` differ.
    """
    norm = json_normal_form(column)
    texts = in_small_tasks(df.select(column)).groupBy(norm.alias("_norm"), F.col(column).alias(out)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = F.sum("_n").over(Window.partitionBy("_norm"))
    dups = texts.withColumn("_total", total).where(F.col("_total") > 1).drop("_total", "_norm")
    return repeat_rows(dups, "_n")


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (NULLs compare equal)."""
    return in_small_tasks(df).dropDuplicates()


NUMERIC = ("double", "float", "int", "bigint", "smallint", "tinyint")


def _sort_value(name: str, direction: str, dtype: str) -> tuple[Column, Callable[[Column], Column]]:
    """An ascending sort value for ``name`` and the function that restores the column from it."""
    c = F.col(name)
    if direction == "asc":
        return c, lambda v: v
    if dtype == "date":
        return -F.unix_date(c), lambda v: F.date_from_unix_date(-v)
    if dtype in NUMERIC or dtype.startswith("decimal"):
        return -c, lambda v: (-v).cast(dtype)
    raise ValueError(f"descending order is not supported for {name} of type {dtype}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]], spread: bool = True
) -> DataFrame:
    """Keep one row per key: the first by ``order``, then by the other columns.

    ``order`` lists ``(column, "asc" | "desc")``; NULLs always sort last, and
    the remaining columns break ties ascending, so the choice is
    deterministic.  Implemented as ``min(struct(...))`` per key, which
    aggregates partially before the shuffle, so a key repeated across a
    large share of the table never lands whole in one task (a window
    ``row_number`` would sort it there).  The struct holds only the sort
    values, from which the row is restored, so no value travels twice.
    With ``spread`` an input arriving in too few splits is first spread over
    the cluster (see :func:`ensure_parallelism`); small inputs skip that.
    """
    types = dict(df.dtypes)
    ranked = [c for c, _ in order]
    rest = [c for c in df.columns if c not in keys and c not in ranked]
    fields: list[Column] = []
    restore: dict[str, Column] = {}
    for i, (c, direction) in enumerate(list(order) + [(c, "asc") for c in rest]):
        value, inverse = _sort_value(c, direction, types[c])
        fields += [F.col(c).isNull().alias(f"n{i}"), value.alias(f"v{i}")]
        restore[c] = F.when(~F.col(f"_best.n{i}"), inverse(F.col(f"_best.v{i}")))
    source = ensure_parallelism(df) if spread else df
    best = source.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else restore[c].alias(c) for c in df.columns])
