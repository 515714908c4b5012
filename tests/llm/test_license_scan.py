import math
import re

from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.license_scan import BLOCK_WORDS, NOTICES, PHRASES, scan_licenses


def plain_scan(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += at
        if at:
            base.add(label)
            score = 1.0
    reach = BLOCK_WORDS + max(len(t.split()) for t in (*PHRASES, *NOTICES)) - 1
    for notice, label in NOTICES.items():
        own = set(notice.split())
        for start in range(0, len(words), BLOCK_WORDS):
            share = len(own & set(words[start:start + reach])) / len(own)
            if share * len(own) >= math.ceil(0.8 * len(own) - 1e-9):
                labels.add(label)
                score = max(score, share)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def test_scan_equals_comparing_every_block(spark):
    texts = odd_texts() + [
        "Licensed under the Apache License, Version 2.0.", "APACHE\n\nlicense cc-by CC BY cc by", prose(1, 60) + " GNU General Public License " + prose(2, 70) + " MIT License",
        prose(3, 62) + " gnu general public license gnu general public license", "apache the license", "This work is under the GNU Public License, general version 3",
        prose(4, 500) + " Permission is hereby granted, free of charge, to any person obtaining copies of this software. " + prose(5, 500), "mit license " * 200,
    ]
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        wanted = plain_scan(text)
        assert found[i][:-1] == wanted[:-1] and abs(found[i][-1] - wanted[-1]) < 1e-9, text


def test_sibling_licences_are_told_apart(spark):
    wanted = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "This program is licensed under the GNU General Public License, version 2": "gpl",
        "This work is licensed under the GNU General Public License, version 2. It has 3 parts.": "gpl",
        "This program is licensed under the GNU General Public License, version 3": "gpl,gpl-3",
        "This work is licensed under the GNU General Public License v3": "gpl,gpl-3",
        "Licensed under a Creative Commons Attribution license": "", "Licensed under a Creative Commons Attribution-ShareAlike license": "cc-by-sa",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, list(wanted))).collect()}
    assert [found[i] for i in range(len(wanted))] == list(wanted.values())


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["mit license"])
    assert [r.n_base for r in scan_licenses(docs.union(docs)).collect()] == [1, 1]
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
