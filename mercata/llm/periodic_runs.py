"""Words that a text says over and over: every periodic run, and the text without its repeats.

A run is a stretch of words in which each word equals the one ``period``
places before it, that neither neighbouring word extends, and that holds the
period at least four times.  Every run contains a word sequence that is the
longest Lyndon word at its place, under the order of the words or under the
opposite one.  A suffix sorter's grouping phase finds those (see
:mod:`mercata.llm.lyndon`); each is then drawn out in both directions as far as
the words keep repeating.

Only stretches whose phrases of five words all recur within the stretch can
hold a run; rolling hashes over a whole batch of texts leave out the rest.

A null text has no words.  Repeated rows are described alike, row by row.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.lyndon import lyndon_lengths
from mercata.llm.rolling import mixed

MIN_LENGTH = 6
MIN_REPEATS = 4
#: Every phrase of so many words in a run recurs one period before or after.
PHRASE_WORDS = 5
#: Times that the stretches are narrowed down before the runs are searched.
NARROWINGS = 4

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
RUNS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(RUN)),
    T.StructField("collapsed", T.StringType()),
])


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal, read in growing pieces."""
    done, step, size = 0, 64, min(len(left), len(right))
    while done < size:
        differ = left[done:min(done + step, size)] != right[done:min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return size


def periodic_runs(symbols: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence, by start, then period."""
    values = np.array(symbols, dtype=np.int64)
    found = set()
    for ordered in (values, -values):
        lengths = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        # A run of four periods holds its Lyndon word three times in a row at least.
        places = np.arange(len(values))
        for _ in range(MIN_REPEATS - 2):
            places = places[places + lengths[places] < len(values)]
            after = places + lengths[places]
            places = places[(lengths[after] == lengths[places]) & (values[after] == values[places])]
        known, end = 0, 0
        for place in places[np.lexsort((places, lengths[places]))].tolist():
            period = int(lengths[place])
            if period == known and place + period <= end:
                continue
            start = place - _equal_ahead(values[:place][::-1], values[:place + period][::-1])
            known, end = period, place + period + _equal_ahead(values[place:], values[place + period:])
            if end - start >= max(MIN_LENGTH, MIN_REPEATS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: np.ndarray, owners: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges in which every phrase recurs; all runs lie inside one.

    ``words`` holds a hash of each word and ``owners`` the text it belongs to.
    """
    last = len(words) - PHRASE_WORDS + 1
    if last <= 0:
        return []
    phrases = np.zeros(last, dtype=np.uint64)
    for i in range(PHRASE_WORDS):
        phrases = phrases * np.uint64(0xD6E8FEB86659FD93) + words[i:i + last]
    starts = np.flatnonzero(owners[:last] == owners[PHRASE_WORDS - 1:])
    within = owners[starts]
    for _ in range(NARROWINGS):
        keys = mixed(phrases[starts]) ^ mixed(within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        starts = starts[counts[which] > 1]
        within = np.cumsum(np.diff(starts, prepend=-2) != 1)
    edges = np.flatnonzero(np.diff(within, prepend=0, append=-1))
    return [(int(starts[a]), int(starts[b - 1]) + PHRASE_WORDS) for a, b in zip(edges[:-1], edges[1:])]


def _describe(texts: list[bytes]) -> list:
    """The columns of ``RUNS`` for a list of texts."""
    words = [text.split() for text in texts]  # at ASCII white space
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), dtype=np.int64, count=int(sizes.sum())).view(np.uint64)
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    for begin, end in repetitive_stretches(hashes, np.repeat(np.arange(len(texts)), sizes)):
        text = int(np.searchsorted(ends, begin, side="right"))
        offset = begin - int(ends[text] - sizes[text])
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(word, len(numbers)) for word in words[text][offset:offset + end - begin]]
        runs[text] += [{"start": offset + s, "length": n, "period": p} for s, n, p in periodic_runs(symbols)]
    for text, own in enumerate(runs):
        if own:
            dropped = np.zeros(len(words[text]), dtype=bool)
            for run in own:
                dropped[run["start"] + run["period"]:run["start"] + run["length"]] = True
            words[text] = [word for word, gone in zip(words[text], dropped.tolist()) if not gone]
    return [sizes, runs, [b" ".join(own).decode(errors="replace") for own in words]]


def find_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document beside its ``RUNS``.

    Words are what ASCII white space parts, numbered from 0.  ``runs`` come by
    start, then period; ``collapsed`` is the text with each run cut to its
    first period, its words joined by one space.  A kept column named like one
    of these gives way to it.
    """
    return map_texts(docs, _describe, RUNS, keep, text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one that repeats most often, and checksums of runs and collapsed text.

    The run shown has the largest length for its period, compared exactly; of
    equals the one that starts first, then the one with the shorter period.
    """
    better = "(a, b) -> int(signum(b.length * a.period - a.length * b.period))"  # the sort keeps equals in their order
    first = F.expr(f"get(array_sort(runs, {better}), 0)")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return find_runs(docs, ["doc_id"]).withColumn("first", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "first.start", "first.length", "first.period",
        F.expr("first.length * 1000 div first.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
