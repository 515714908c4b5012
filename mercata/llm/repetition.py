"""Quality rules on repetition: how much of a text says the same thing again.

Rolling hashes of word n-grams of several lengths find the n-grams that occur
twice or more in a text; the share of its characters inside them, and inside
repeated lines, decides whether the text is kept.  Whole batches of texts are
hashed in one numpy pass, each text on its own.

A null or empty text has no words and is rejected; ties and repeated rows are
judged alike, row by row.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.rolling import mixed, prefix_hashes, span_hashes
from mercata.llm.tables import numbered, read_table

#: Largest share of a text's characters that may stand in repeated n-grams, by words in the n-gram.
NGRAM_LIMITS = {5: 0.25, 7: 0.22, 10: 0.20}
#: Largest share of a text's characters that may stand in lines seen before.
LINE_LIMIT = 0.30
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("dup_line_chars", T.LongType()),
    T.StructField("repeat_chars", T.ArrayType(T.LongType())),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
])

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def measures(texts: list[bytes], ngram_limits: dict[int, float], line_limit: float) -> list:
    """The columns of ``MEASURES`` for a list of texts."""
    count = len(texts)
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    inked = ~SPACE[buffer]
    letters = np.concatenate(([0], np.cumsum(inked & STARTS_CHARACTER[buffer])))
    symbols = np.concatenate(([0], np.cumsum(SYMBOL[buffer])))
    word_chars = letters[ends] - letters[starts]
    sums = prefix_hashes(buffer)

    edges = np.flatnonzero(np.diff(inked, prepend=False))
    word_starts, word_ends = edges[::2], edges[1::2]
    owner = np.searchsorted(ends, word_starts, side="right")
    n_words = np.bincount(owner, minlength=count)
    word_letters = letters[word_ends] - letters[word_starts]
    words = mixed(span_hashes(sums, word_starts, word_ends))
    salt = mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    repeat_words = np.zeros(count, dtype=np.int64)
    repeat_chars = []
    for size in sorted({WINDOW_WORDS, *ngram_limits}):
        inside = np.zeros(len(words), dtype=bool)
        last = len(words) - size + 1
        if last > 0:
            window = np.zeros(last, dtype=np.uint64)
            for i in range(size):
                window = window * np.uint64(0xD6E8FEB86659FD93) + words[i:i + last]
            whole = np.flatnonzero(owner[:last] == owner[size - 1:])
            twice = whole[_repeated(mixed(window[whole]) ^ salt[owner[whole]])]
            steps = np.zeros(len(words) + 1, dtype=np.int64)
            steps[twice] += 1
            steps[twice + size] -= 1
            inside = np.cumsum(steps[:-1]) > 0
        if size == WINDOW_WORDS:
            repeat_words = np.bincount(owner[inside], minlength=count)
        if size in ngram_limits:
            repeat_chars.append(np.bincount(owner[inside], weights=word_letters[inside], minlength=count).astype(np.int64))

    line_ends = np.flatnonzero(buffer == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    line_letters = letters[line_ends] - letters[line_starts]
    full = line_letters > 0
    line_starts, line_ends, line_letters = line_starts[full], line_ends[full], line_letters[full]
    line_owner = np.searchsorted(ends, line_starts, side="right")
    keys = mixed(span_hashes(sums, line_starts, line_ends)) ^ salt[line_owner]
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    n_dup_lines = np.bincount(line_owner[again], minlength=count)
    dup_line_chars = np.bincount(line_owner[again], weights=line_letters[again], minlength=count).astype(np.int64)

    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * n_words)
    kept = ~base_failed & (dup_line_chars <= line_limit * word_chars)
    for chars, size in zip(repeat_chars, sorted(ngram_limits)):
        kept &= chars <= ngram_limits[size] * word_chars
    return [
        n_words, word_chars, symbols[ends] - symbols[starts], n_dup_lines, repeat_words, dup_line_chars,
        np.stack(repeat_chars, axis=1).tolist() if repeat_chars else [[]] * count, base_failed, kept,
    ]


def judge_repetition(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    ngram_limits: dict[int, float] | None = None,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """The columns ``keep`` of every document beside its ``MEASURES``.

    ``kept`` is false for a text of fewer than 10 words, one with over a fifth
    of its words in repeated 5-word windows, or one whose repeated n-grams or
    lines hold a larger share of its characters than the limits allow.
    ``repeat_chars`` lists the characters in repeated n-grams, shortest first.
    """
    rules = NGRAM_LIMITS if ngram_limits is None else ngram_limits
    return map_texts(docs, partial(measures, ngram_limits=rules, line_limit=line_limit), MEASURES, keep, text)


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return judge_repetition(read_table(spark, root, "documents"), keep=["doc_id"])


def drop_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the repetition rules, with their own columns."""
    plain, (text,) = numbered(docs, "text")
    judged = judge_repetition(plain, keep=plain.columns, text=text)
    return judged.filter("kept").select(plain.columns).toDF(*docs.columns)
