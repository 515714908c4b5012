import random
import re

import numpy as np
import pytest
from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm import decontamination
from mercata.llm.decontamination import cut_phrases, locate_items, Phrases
from mercata.llm.fm_index import FMIndex


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items):
    words = split(text)
    hit, names = set(), set()
    for name, item in items:
        item = split(item)
        for s in range(max(1, len(item) - 9) if item else 0):
            window = item[s:s + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    names.add(name)
    return len(words), hit, sorted(n for n in names if n is not None)


ITEMS = [("10", prose(50, 25)), ("9", prose(51, 12)), ("a", "short item"), ("b", ""), ("c", None), ("d", "la la la"), (None, "other words"), ("e", "Solo"), ("a", "b b b")]


@pytest.mark.parametrize("block", [1 << 24, 150])
def test_hits_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block)
    long = prose(50, 25).split()
    texts = odd_texts() + [
        prose(60, 40) + " " + prose(50, 25).upper().replace(" ", ", ") + ". " + prose(61, 30), " ".join(long[3:15]), " ".join(long[3:12]),
        "A short-item! solo; b b b b b c", " ".join(long[:12] + ["x"] + long[12:]), "other words " + prose(51, 12) + " " + prose(51, 12),
    ]
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = {r.doc_id: r for r in locate_items(documents(spark, texts), benchmark, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        count, hit, names = plain_hits(text, ITEMS)
        r = found[i]
        assert (r.n_words, r["items"]) == (count, names), text
        assert [k for s in r.spans for k in range(*s)] == sorted(hit), text


def test_cutting_leaves_no_phrase_and_the_rest_whole():
    passage = prose(50, 25)
    phrases = Phrases([("x", passage.encode())])
    half = passage.split()
    texts = [f"Before, {passage}! After é.", "clean text", " ".join(half[:5]) + " " + passage + " " + " ".join(half[5:12])]
    (cut,) = cut_phrases([t.encode() for t in texts], phrases)
    assert cut[:2] == ["Before, ! After é.", None]
    assert not plain_hits(cut[2], [("x", passage)])[1]


def test_index_finds_every_place():
    rng = random.Random(1)
    sequence = np.array([rng.randrange(1, 5) for _ in range(400)])
    index = FMIndex(sequence)
    patterns = np.array([[rng.randrange(1, 7) for _ in range(4)] for _ in range(200)])
    lengths = np.array([rng.randrange(1, 5) for _ in range(200)])
    low, high = index.search(patterns, lengths)
    for p, n, a, b in zip(patterns, lengths, low, high):
        places = [i for i in range(401 - n) if list(sequence[i:i + n]) == list(p[:n])]
        assert sorted(index.locate(np.arange(a, b))) == places


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert locate_items(spark.createDataFrame([], SCHEMA), none, ["doc_id"]).count() == 0
    assert locate_items(documents(spark, ["a b"]), none, ["doc_id"]).first().spans == []
