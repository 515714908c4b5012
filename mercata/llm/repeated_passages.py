"""Cut passages that occur more than once in a corpus, to the byte.

A passage is a string of ``length`` bytes (400) that starts in two places.

1. *Anchors.*  Every such string has an anchor: its 200-byte gram with the
   smallest hash.  Equal strings have equal anchors, so only places with equal
   anchors need comparing.  Neighbouring strings mostly share their anchor and
   travel together as one stretch of text.
2. *Stretches* that occur whole in several places are told by their hashes.
   One of each kind goes on where its anchor has other surroundings too.
3. *Index.*  Stretches with one anchor meet in one task, which builds a
   run-length compressed Burrows-Wheeler transform over them (cut into short
   content-defined phrases), samples it at the run ends, and streams the
   matching statistics: how far each place agrees with another.
4. Where a match is long enough to hold a whole passage, the passages in it are
   compared exactly, which settles its first and last byte.

A stretch travels only if its anchor is shared.  Very many different stretches
can share an anchor, at the edges of a notice that millions of documents carry.
They don't meet in one task: their passages are counted by hash, first within
each slice of text, so that a frequent one leaves a slice as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.batches import text_slices
from mercata.llm.rolling import mixed, prefix_hashes, span_hashes
from mercata.llm.run_length_index import RunLengthIndex
from mercata.llm.tables import read_table, stored

LENGTH = 400
#: Passages around an anchor with more different surroundings than this are counted, not indexed.
CROWDED = 5000
#: Text indexed at a time, but for groups that are larger themselves.
INDEX_BYTES = 2 << 20
#: A phrase ends on average once in so many bytes.
PHRASE_BYTES = 16
GROUP_FACTOR = np.uint64(0xA24BAED4963EE407)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of ``width`` values, from running minima of blocks."""
    size = len(values)
    blocks = np.full(-(-size // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:size] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size - width + 1], ahead[width - 1:size])


def anchored_runs(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, first, last, anchor)`` of the runs of string starts that share an anchor.

    The texts stand at ``starts:ends`` of the buffer behind ``sums``; strings
    never cross texts.  ``anchor`` is the hash of the anchor's gram.
    """
    gram = length // 2
    none = np.zeros(0, dtype=np.int64)
    at = np.arange(len(sums) - gram)
    if len(sums) <= length:
        return none, none, none, none.astype(np.uint64)
    grams = mixed(span_hashes(sums, at, at + gram))
    # The upper half compares, the lower half names the place and lets the first of equals win.
    places = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchors = (window_minima(places, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    long = np.flatnonzero(ends - starts >= length)
    counts = (ends - starts)[long] - length + 1
    text = np.repeat(long, counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    own = anchors[first]
    new = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (text[1:] != text[:-1])))) if len(own) else none
    last = first[np.append(new[1:], len(own)) - 1] if len(own) else none
    return text[new], first[new], last, grams[own[new]]


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, stop in text_slices(batch.column(column)):
            part = batch.slice(start, stop - start)
            texts = part.column(column).to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            yield part, b"".join(texts), np.concatenate(([0], ends[:-1])), ends


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(anchor, stretch, key, mark, first, span)`` for rows ``(key, mark, body)``."""
    for part, buffer, starts, ends in _slices(batches, 2):
        sums = prefix_hashes(np.frombuffer(buffer, dtype=np.uint8))
        text, first, last, anchor = anchored_runs(sums, starts, ends, length)
        stretch = mixed(span_hashes(sums, first, last + length))
        yield pa.RecordBatch.from_arrays([
            pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
            pa.array(first - starts[text]), pa.array((last - first).astype(np.int32)),
        ], names=["anchor", "stretch", "key", "mark", "first", "span"])


def _wanted(part: pa.RecordBatch, starts: np.ndarray) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """The columns of the stretches asked for, with their first and last string start in the slice."""
    wanted = part.column(1)
    text = np.repeat(np.arange(len(wanted)), pa.compute.list_value_length(wanted).to_numpy())
    columns = dict(zip((f.name for f in wanted.type.value_type), wanted.flatten().flatten()))
    first = columns["first"].to_numpy() + starts[text]
    return columns, first, first + columns["span"].to_numpy()


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each stretch asked for, for rows ``(body, wanted)``."""
    for part, buffer, starts, _ in _slices(batches, 0):
        columns, first, last = _wanted(part, starts)
        bodies = [buffer[a:b] for a, b in zip(first.tolist(), (last + length).tolist())]
        yield pa.RecordBatch.from_arrays([columns["anchor"], columns["stretch"], columns["copies"], pa.array(bodies, pa.binary())], names=["anchor", "stretch", "copies", "body"])


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The strings in the stretches asked for, as ``(anchor, stretch, string, copies, start, end)``.

    A string that its slice of text holds once is a row.  One that it holds more
    often is a row without a stretch, for the other slices to know; where it
    stands is settled, and covers bytes in a row without a string.
    """
    for part, buffer, starts, _ in _slices(batches, 0):
        columns, first, last = _wanted(part, starts)
        sums = prefix_hashes(np.frombuffer(buffer, dtype=np.uint8))
        counts = last - first + 1
        own = np.repeat(np.arange(len(first)), counts)
        start = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = first[own] + start
        _, at, kind = np.unique(mixed(span_hashes(sums, begin, begin + length)), return_index=True, return_inverse=True)
        copies = np.bincount(kind, weights=columns["copies"].to_numpy()[own], minlength=len(at)).astype(np.int64)
        string = mixed(span_hashes(sums, begin[at], begin[at] + length)).view(np.int64)
        again = copies > 1
        # The strings of a stretch all hold its anchor, so what they cover is one range.
        settled = np.flatnonzero(again[kind])
        edges = np.flatnonzero(np.diff(own[settled], prepend=-1))
        ends = settled[np.append(edges[1:], len(settled)) - 1] if len(settled) else settled
        row = np.concatenate((at, settled[edges]))
        ranges = len(edges)
        take = pa.array(own[row])
        yield pa.RecordBatch.from_arrays([
            columns["anchor"].take(take),
            pa.array(columns["stretch"].to_numpy()[own[row]], mask=np.concatenate((again, np.zeros(ranges, bool)))),
            pa.array(np.concatenate((string, np.zeros(ranges, np.int64))), mask=np.arange(len(row)) >= len(at)),
            pa.array(np.concatenate((copies, np.zeros(ranges, np.int64)))),
            pa.array(start[row]), pa.array(np.concatenate((start[at], start[ends])) + length),
        ], names=["anchor", "stretch", "string", "copies", "start", "end"])


def repeated_starts(bodies: list[bytes], groups: np.ndarray, copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(stretch, start)`` of every string of ``length`` bytes that occurs in more than one place."""
    sizes = np.array([len(b) for b in bodies], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    buffer = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    sums = prefix_hashes(buffer)
    # Phrases end where the eight bytes before say so, and with their stretch.
    at = np.arange(8, len(buffer))
    cuts = at[mixed(span_hashes(sums, at - 8, at)) % np.uint64(PHRASE_BYTES) == 0]
    cuts = np.union1d(cuts, np.concatenate((starts, ends)))
    phrases = np.unique(span_hashes(sums, cuts[:-1], cuts[1:]), return_inverse=True)[1] + 1
    # Behind each stretch stands a symbol of its own.
    owner = np.searchsorted(ends, cuts[:-1], side="right")
    place = np.arange(len(phrases)) + owner
    sequence = np.empty(len(phrases) + len(bodies), dtype=np.int64)
    sequence[place] = phrases
    last = np.searchsorted(cuts, ends) - 1
    sequence[place[last] + 1] = phrases.max() + 1 + np.arange(len(bodies))
    agree = RunLengthIndex(sequence).matching_statistics(int((last - np.append(-1, last[:-1])).max()) + 1)[place]
    # A match may go on into the phrases around it, but not beyond the stretch.  Phrase ends within
    # a string's first eight bytes depend on what stands before it, so it may begin that much earlier.
    before = np.maximum(cuts[np.maximum(np.arange(len(phrases)) - 1, 0)] - 8, starts[owner])
    behind = np.minimum(cuts[np.minimum(np.arange(len(phrases)) + agree + 1, len(cuts) - 1)], ends[owner])
    long = np.unique(owner[behind - before >= length])
    counts = sizes[long] - length + 1
    stretch = np.repeat(long, counts)
    start = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = starts[stretch] + start
    keys = mixed(span_hashes(sums, begin, begin + length)) ^ mixed(groups[stretch].view(np.uint64) * GROUP_FACTOR)
    order = np.argsort(keys)
    edges = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
    several = np.add.reduceat(copies[stretch[order]], edges) > 1 if len(order) else np.zeros(0, bool)
    chosen = np.sort(order[np.repeat(several, np.diff(np.append(edges, len(order))))])
    return stretch[chosen], start[chosen]


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(anchor, stretch, start, end)`` of the repeated bytes in stretches sorted by anchor."""
    rows: list[pa.RecordBatch] = []
    size = 0

    def found(part: pa.Table) -> pa.RecordBatch:
        stretch, start = repeated_starts(part["body"].to_pylist(), part["anchor"].to_numpy(), part["copies"].to_numpy(), length)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(stretch) != 0) | (np.diff(start) != 1)))) if len(start) else np.zeros(0, np.int64)
        own = pa.array(stretch[new])
        last = start[np.append(new[1:], len(start)) - 1] if len(start) else start
        columns = [part["anchor"].take(own).combine_chunks(), part["stretch"].take(own).combine_chunks(), pa.array(start[new]), pa.array(last + length)]
        return pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], names=["anchor", "stretch", "start", "end"])

    for batch in batches:
        group = batch.column(0).to_numpy()
        bodies = pa.compute.binary_length(batch.column(3)).to_numpy()
        begin = 0
        for edge in [*(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]:
            if rows and size >= INDEX_BYTES and rows[-1].column(0)[-1].as_py() != group[begin]:
                yield found(pa.Table.from_batches(rows))
                rows, size = [], 0
            rows.append(batch.slice(begin, edge - begin))
            size += int(bodies[begin:edge].sum())
            begin = edge
    if rows:
        yield found(pa.Table.from_batches(rows))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each body without its spans, for rows ``(key, body, spans)``."""
    for batch in batches:
        rows = []
        for body, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(e for s in merged for e in s), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(body), len(body) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), merged))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))], names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def _counted(strings: DataFrame) -> DataFrame:
    """``(anchor, stretch, start, end)`` of the repeated bytes, from the rows of :func:`_strings`."""
    several = strings.filter("string is not null").groupBy("anchor", "string").agg(F.sum("copies").alias("places")).filter("places > 1").drop("places")
    found = strings.filter("stretch is not null").join(several, ["anchor", "string"])
    covered = found.select("anchor", "stretch", "start", "end").union(strings.filter("string is null").select("anchor", "stretch", "start", "end"))
    return covered.groupBy("anchor", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def cut_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """For every row its ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``removed``.

    ``removed`` lists the ``[start, end)`` byte ranges covered by strings of
    ``length`` bytes that also start elsewhere in the corpus, the same text
    included.  A null text is empty; texts shorter than ``length`` stay whole.
    Rows alike in key and text count as places of their own.
    """
    kind = docs.schema[key].dataType.simpleString()
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Keys name the rows; only where some repeat does a mark of the text tell them apart.
    unique = docs.groupBy(key).count().filter("count > 1").isEmpty()
    bodies = docs.select(F.col(key).alias("key"), (F.lit(0) if unique else F.xxhash64(body)).cast("long").alias("mark"), body.alias("body"))
    places = stored(bodies.mapInArrow(partial(_anchors, length=length), f"anchor long, stretch long, key {kind}, mark long, first long, span int"), "anchors")

    kinds = places.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("key", "mark", "first", "span")).alias("at"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("surroundings"), F.sum("copies").alias("uses")).filter("uses > 1")
    # A fraction of the anchors' rows, so it is gathered into as much fewer files.
    shared = kinds.join(anchors, "anchor").select("anchor", "stretch", "copies", "at.*", "surroundings")
    files = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    shared = stored(shared.repartition(files), "stretches")
    whole = shared.filter("copies > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("start"), (F.col("span") + length).cast("long").alias("end"))

    same = lambda other: F.col("key").eqNullSafe(F.col(f"{other}_key")) & (F.col("mark") == F.col(f"{other}_mark"))
    named = lambda frame, other: frame.withColumnsRenamed({"key": f"{other}_key", "mark": f"{other}_mark"})

    def texts(stretches: DataFrame) -> DataFrame:
        wanted = stretches.groupBy("key", "mark").agg(F.collect_list(F.struct("anchor", "stretch", "copies", "first", "span")).alias("wanted"))
        return bodies.join(named(wanted, "wanted"), same("wanted")).select("body", "wanted")

    pieces = texts(shared.filter(F.col("surroundings").between(2, crowded))).mapInArrow(partial(_stretches, length=length), "anchor long, stretch long, copies long, body binary")
    parts = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(_compare, length=length), "anchor long, stretch long, start long, end long")
    frequent = shared.filter(F.col("surroundings") > crowded)
    if not frequent.isEmpty():
        strings = texts(frequent).mapInArrow(partial(_strings, length=length), "anchor long, stretch long, string long, copies long, start long, end long")
        parts = parts.union(_counted(stored(strings, "strings")))

    hits = places.join(whole.union(parts), ["anchor", "stretch"])
    spans = hits.groupBy("key", "mark").agg(F.collect_set(F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))).alias("spans"))
    cut = bodies.join(named(spans, "cut"), same("cut"), "left").select("key", "body", "spans")
    done = cut.mapInArrow(_cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>")
    return done.withColumnRenamed("key", key)


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that the corpus repeats."""
    return cut_repeated_passages(read_table(spark, root, "documents"))
