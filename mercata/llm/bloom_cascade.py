"""Exact set membership from a cascade of Bloom filters, in column expressions.

The first filter holds the listed keys.  The second holds the keys of the
corpus that the first lets through wrongly, the third the listed keys that the
second claims, and so on until a filter makes no mistake.  Over the corpus's
complete set of keys the first filter that says no then settles membership
exactly, with no join.

A filter is a binary literal with one byte per place; its size follows the
list, not the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.tables import saved

#: The keys that a filter is built from are about as many as the listed ones.
FILES = 4


@dataclass(frozen=True)
class Level:
    """One filter: its places, and how many of them each key sets."""

    number: int
    places: bytes
    hashes: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(len(self.places))).cast("int") for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for position in self.positions(key):
            found = found & (F.substring(F.lit(bytearray(self.places)), position + 1, F.lit(1)) == F.lit(bytearray(b"\x01")))
        return found


def _level(number: int, keys: DataFrame, count: int, rate: float) -> Level:
    """A filter over the column ``key`` that lets other keys through at about ``rate``."""
    size = max(64, math.ceil(-count * math.log(rate) / math.log(2) ** 2))
    empty = Level(number, bytes(size), max(1, round(-math.log2(rate))))
    places = bytearray(size)
    for row in keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("place")).distinct().collect():
        places[row.place] = 1
    return Level(number, bytes(places), empty.hashes)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def listed(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the corpus."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(~level.has(key), F.lit(level.number % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade of the keys ``listed`` over the distinct keys ``universe`` (both in a column ``key``)."""
    inside = saved(listed.select("key").distinct(), FILES)
    count, total = inside.count(), universe.count()
    if not count:
        return Cascade(())
    outside = universe.join(F.broadcast(inside) if count <= 100_000 else inside, "key", "left_anti")
    levels: list[Level] = []
    rate = min(0.5, math.sqrt(0.5) * count / max(total, 1))
    while count:
        level = _level(len(levels), inside, count, rate)
        levels.append(level)
        inside, outside = saved(outside.filter(level.has(F.col("key"))), FILES), inside
        count, rate = inside.count(), 0.5
    return Cascade(tuple(levels))
