"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary):x}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, repeats, other scripts, control characters, a long text."""
    return [
        None, "", " \t\n\x0b\x0c\r ", "word", "a b", "Same text here now.", "Same text here now.", "same TEXT here now.",
        "ÀÉ ñandú ΑΣ Σ 東京 タワー 🙂🙂 é ́x", "a b c\x1cd\x01e \x01 f", "x" * 5000, "la " * 3000,
        "<|endoftext|> it's they'll 12345 don't<|startoftext|>x", "# * | & % $ < >\n# * | & % $ < >\n\nline\nline\nline",
        prose(1, 4000), prose(2, 30) + "\n" + prose(2, 30) + "\n" + prose(3, 50), "a a a a a a a a a a a a",
    ]


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
