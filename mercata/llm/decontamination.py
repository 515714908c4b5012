"""Find and cut passages of benchmark items out of training documents.

Every slice of a training shard gets an FM-index over its words.  All test
phrases (runs of ten words of an item, or the whole of a shorter item) are
searched backwards through it at once, their places are located from sampled
suffix positions, and overlapping places merge into removal spans.

Before indexing, a slice drops the words that no phrase can cover: a covered
word stands in a run of three words (or in a shorter whole phrase) that some
phrase has too.  What is left is short even in a long shard.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.fm_index import FMIndex
from mercata.llm.tables import numbered, read_table, saved

PHRASE_WORDS = 10
GRAM_WORDS = 3
#: Items are searched in blocks of about so many text bytes, so that what is sent to the tasks stays bounded.
ITEM_BLOCK_BYTES = 16 << 20

#: Letters, digits and all bytes beyond ASCII, with A-Z lower-cased; a space for the rest.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class Phrases:
    """The search phrases of some items, as word numbers from 2 up (1 stands for a gap)."""

    def __init__(self, items: list[tuple[str | None, bytes]], phrase_words: int = PHRASE_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in text.translate(WORD_BYTES).split()]
            for start in range(max(1, len(words) - phrase_words + 1) if words else 0):
                owners.setdefault(tuple(words[start:start + phrase_words]), set()).update([] if item is None else [item])
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.matrix = np.zeros((len(owners), phrase_words), dtype=np.int64)
        for row, phrase in enumerate(owners):
            self.matrix[row, :len(phrase)] = phrase
        self.grams = {}
        for size in range(1, GRAM_WORDS + 1):
            fits = self.lengths >= size if size == GRAM_WORDS else self.lengths == size
            rows, lengths = self.matrix[fits], self.lengths[fits]
            keys = [self.gram_keys(rows[:, i:i + size].T)[lengths >= i + size] for i in range(phrase_words - size + 1)]
            if len(rows):
                self.grams[size] = np.unique(np.concatenate(keys))

    def gram_keys(self, words: np.ndarray) -> np.ndarray:
        """One number for each run of words, given as columns one behind another."""
        key = np.zeros(words.shape[1], dtype=np.uint64)
        for column in words:
            key = key * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
        return key

    def coverable(self, words: np.ndarray) -> np.ndarray:
        """Whether each word stands in a run that a phrase has too."""
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        for size, known in self.grams.items():
            last = len(words) - size + 1
            if last > 0:
                runs = np.stack([words[i:i + last] for i in range(size)])
                at = np.flatnonzero(runs.min(axis=0) > 1)
                keys = self.gram_keys(runs[:, at])
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                at = at[known[place] == keys]
                steps[at] += 1
                steps[at + size] -= 1
        return np.cumsum(steps[:-1]) > 0


def find_phrases(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[list[int]]], list[list[str]]]:
    """Per text: its number of words, the merged word spans of all phrases in it, and their items."""
    known = phrases.vocabulary.get
    rows = [[known(w, 1) for w in text.translate(WORD_BYTES).split()] for text in texts]
    sizes = [len(r) for r in rows]
    starts = np.concatenate(([0], np.cumsum(np.array(sizes, dtype=np.int64) + 1)))
    words = np.ones(int(starts[-1]), dtype=np.int64)
    for start, row in zip(starts.tolist(), rows):
        words[start:start + len(row)] = row
    spans: list[list[list[int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    covered = phrases.coverable(words)
    if covered.any():
        kept = covered.copy()
        kept[1:] |= covered[:-1]  # one gap behind each run, so that no phrase reaches into the next
        at = np.flatnonzero(kept)
        index = FMIndex(np.where(covered[at], words[at], 1))
        low, high = index.search(phrases.matrix, phrases.lengths)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        places = at[index.locate(low[which] + within)]
        order = np.argsort(places)
        which, places = which[order], places[order]
        owner = np.searchsorted(starts, places, side="right") - 1
        ends = places - starts[owner] + phrases.lengths[which]
        for text, start, end, phrase in zip(owner.tolist(), (places - starts[owner]).tolist(), ends.tolist(), which.tolist()):
            merged = spans[text]
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
            items[text].update(phrases.owners[phrase])
    return sizes, spans, [sorted(i) for i in items]


def cut_phrases(texts: list[bytes], phrases: Phrases) -> list[list]:
    """The texts without the spans of any phrase; searched again where cutting joined new neighbours."""
    texts = list(texts)
    changed = [False] * len(texts)
    open_ = list(range(len(texts)))
    while open_:
        spans = find_phrases([texts[i] for i in open_], phrases)[1]
        open_ = [i for i, found in zip(open_, spans) if found]
        for i, found in zip(open_, filter(None, spans)):
            words = [m.span() for m in re.finditer(rb"[^ ]+", texts[i].translate(WORD_BYTES))]
            edges = [0, *(e for start, end in found for e in (words[start][0], words[end - 1][1])), len(texts[i])]
            texts[i] = b"".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
            changed[i] = True
    return [[t.decode() if c else None for t, c in zip(texts, changed)]]


def item_blocks(benchmark: DataFrame, item: str, text: str) -> list[DataFrame]:
    """The items ``(item, body)`` with text, in parts of bounded size; one part at least."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("binary").alias("body")).filter("body is not null")
    total = items.agg(F.sum(F.octet_length("body") + 64)).first()[0] or 0
    blocks = max(1, -(-total // ITEM_BLOCK_BYTES))
    if blocks == 1:
        return [items]
    return [items.filter(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == i) for i in range(blocks)]


def _phrases(block: DataFrame, phrase_words: int) -> Phrases:
    return Phrases([(r.item, bytes(r.body)) for r in block.collect()], phrase_words)


MERGED = """aggregate(array_sort(concat(earlier_spans, spans)), cast(array() as array<array<bigint>>), (done, s) ->
    if(size(done) = 0 or s[0] > done[size(done) - 1][1], concat(done, array(s)),
       concat(slice(done, 1, size(done) - 1), array(array(done[size(done) - 1][0], greatest(s[1], done[size(done) - 1][1]))))))"""


def locate_items(
    docs: DataFrame, benchmark: DataFrame, keep: list[str],
    text: str = "text", item: str = "item_id", item_text: str = "text", phrase_words: int = PHRASE_WORDS,
) -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` are the merged ``[start, end)`` word ranges inside any phrase of
    any item, ``items`` the sorted ids of the items with a phrase there.  Null
    and empty texts have no words; an item without an id is searched but not
    listed.  A benchmark beyond one block is searched block after block.
    """
    keep = [c for c in keep if c not in FOUND.names]
    parts = item_blocks(benchmark, item, item_text)
    carried = keep if len(parts) == 1 else list(dict.fromkeys([*keep, text]))
    found = map_texts(docs, partial(find_phrases, phrases=_phrases(parts[0], phrase_words)), FOUND, carried, text)
    for part in parts[1:]:
        before = saved(found.withColumnsRenamed({"spans": "earlier_spans", "items": "earlier_items"}))
        found = map_texts(before, partial(find_phrases, phrases=_phrases(part, phrase_words)), FOUND, [*carried, "earlier_spans", "earlier_items"], text)
        found = found.withColumns({"spans": F.expr(MERGED), "items": F.expr("array_sort(array_union(earlier_items, items))")})
        found = found.drop("earlier_spans", "earlier_items")
    return found.select(*keep, *FOUND.names)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words, benchmark hits and the items found, for every document."""
    found = locate_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans",
    )


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with every benchmark passage cut out of their texts.

    Clean documents stay as they are; a document of which no word is left goes.
    ``n_chars``, where there is one, follows the shorter text.
    """
    plain, (text,) = numbered(docs, "text")
    result = T.StructType([T.StructField("shorter", T.StringType())])
    for number, part in enumerate(item_blocks(read_table(spark, root, "benchmark"), "item_id", "text")):
        if number:
            plain = saved(plain)
        cut = map_texts(plain, partial(cut_phrases, phrases=_phrases(part, PHRASE_WORDS)), result, plain.columns, text)
        cut = cut.filter("shorter is null or shorter rlike '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]'")
        changes = {text: F.coalesce("shorter", text)}
        if "n_chars" in docs.columns:
            size = plain.columns[docs.columns.index("n_chars")]
            changes[size] = F.when(F.col("shorter").isNull(), F.col(size)).otherwise(F.char_length("shorter"))
        plain = cut.withColumns(changes).drop("shorter")
    return plain.toDF(*docs.columns)
