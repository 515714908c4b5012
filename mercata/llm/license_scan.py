"""Find licence phrases and notices in texts by an exact set-similarity join.

A text is cut into blocks of words that overlap by the longest template, so a
passage that starts in a block also ends in it.  A template matches a block
that contains enough of its words.  The words are ordered by how rare they are
in the whole corpus: a matching block must then hold one of the template's few
rarest words (prefix filter), must be long enough (length filter), and must
still be able to reach the threshold behind the first common word (positional
filter).  What passes is compared in full, so every match is found.

Notices of sibling licences differ in a word or two, so a notice also names
words without which it does not match, however much else is shared.

Phrases are templates of which a block must contain every word; their places
are then the runs where the words follow one another.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.tables import read_table, saved

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices by which licences are commonly granted.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution sharealike license": "cc-by-sa",
}
#: What sets a licence apart, by label: of every group, one spelling must stand in the block.
MARKS = {
    "gpl-3": [["version 3", "license 3", "v3"]],
    "cc-by-nc": [["nc", "noncommercial", "non commercial"]],
    "cc-by-sa": [["sharealike", "share alike", "sa"]],
}
CONTAINMENT = 0.8
BLOCK_WORDS = 64
#: What stands between words of lower-case letters, digits and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _strings(values: list[str]) -> str:
    return "array(" + ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values) + ")" if values else "cast(array() as array<string>)"


def word_order(words: DataFrame, templates: list[list[str]]) -> dict[str, int]:
    """The templates' words numbered from the rarest in the corpus on (by texts that hold them)."""
    vocabulary = sorted({w for t in templates for w in t})
    counts = words.select(F.explode(F.expr(f"array_intersect({_strings(vocabulary)}, words)")).alias("word")).groupBy("word").count()
    found = {r.word: r["count"] for r in counts.collect()}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}


def template_table(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], order: dict[str, int], containment: float) -> DataFrame:
    """One row per template and prefix word: what the join needs of the template."""
    rows = []
    for kind, templates, share in ((True, phrases, 1.0), (False, notices, containment)):
        for text, label in templates.items():
            tokens = sorted(set(text.split()), key=order.__getitem__)
            needed = math.ceil(share * len(tokens) - 1e-9)
            for place, token in enumerate(tokens[: len(tokens) - needed + 1]):
                rows.append(F.struct(
                    F.lit(token).alias("token"), F.lit(place).alias("place"), F.lit(needed).alias("needed"), F.lit(kind).alias("is_phrase"), F.lit(label).alias("label"),
                    F.expr(_strings(tokens)).alias("tokens"), F.expr(_strings(text.split())).alias("phrase"),
                    F.expr(f"cast(array({', '.join(_strings([f' {m} ' for m in group]) for group in ([] if kind else MARKS.get(label, [])))}) as array<array<string>>)").alias("marks"),
                ))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, containment: float = CONTAINMENT,
) -> DataFrame:
    """For every row its ``key``, ``n_words``, phrase places and licence labels.

    ``n_base`` counts the phrase places, ``first_word`` and ``last_word`` are
    the smallest and largest start among them, ``base_labels`` their labels,
    ``labels`` those of matching notices too, and ``score`` the best share of a
    template's words in one block (0 where nothing matches).  Null and empty
    texts have no words and no labels; case is ignored; repeated rows are scanned one by one.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = [t.split() for t in (*phrases, *notices)]
    words = docs.select(F.col(key).alias("key"), F.coalesce(F.array_remove(F.split(F.lower(F.col(text)), BETWEEN), ""), F.array().cast("array<string>")).alias("words"))
    order = word_order(words, templates)
    table = template_table(docs.sparkSession, phrases, notices, order, containment)
    prefixes = sorted({t for share, group in ((1.0, phrases), (containment, notices)) for x in group
                       for t in sorted(set(x.split()), key=order.__getitem__)[: len(set(x.split())) - math.ceil(share * len(set(x.split())) - 1e-9) + 1]})
    reach = BLOCK_WORDS + max(map(len, templates)) - 1
    blocks = F.expr(f"""if(arrays_overlap(words, {_strings(prefixes)}), filter(
        transform(sequence(0, size(words) - 1, {BLOCK_WORDS}), s -> named_struct('start', s, 'words', slice(words, s + 1, {reach}))),
        b -> arrays_overlap(b.words, {_strings(prefixes)})), array())""")
    # Few blocks hold a rare template word; the row numbers are stored with them and so stay as they are.
    rows = saved(words.select(F.monotonically_increasing_id().alias("row"), "key", F.size("words").cast("long").alias("n_words"), blocks.alias("blocks")))

    vocabulary = _strings(sorted(order, key=order.__getitem__))
    held = rows.select("row", F.explode("blocks").alias("b")).select("row", "b.*").withColumns({
        "known": F.expr(f"array_intersect({vocabulary}, words)"), "n_distinct": F.size(F.array_distinct("words")),
    })
    pairs = held.select("*", F.posexplode("known").alias("at", "token")).join(F.broadcast(table), "token")
    enough = (F.col("n_distinct") >= F.col("needed")) & (F.least(F.size("tokens") - F.col("place"), F.size("known") - F.col("at")) + F.least("place", "at") >= F.col("needed"))
    share = F.size(F.array_intersect("tokens", "known"))
    places = F.expr(f"if(is_phrase, filter(sequence(0, {BLOCK_WORDS - 1}), i -> slice(words, i + 1, size(phrase)) = phrase), array())")
    marked = F.expr("forall(marks, m -> exists(m, s -> contains(concat(' ', array_join(words, ' '), ' '), s)))")
    matches = pairs.filter(enough).withColumn("shared", share).filter("shared >= needed").filter(marked).select(
        "row", "start", "is_phrase", "label", "phrase", F.transform(places, lambda i: i + F.col("start")).alias("places"), (F.col("shared") / F.size("tokens")).alias("share"),
    ).filter("not is_phrase or size(places) > 0").distinct()
    found = matches.groupBy("row").agg(
        F.sum(F.size("places")).alias("n_base"), F.min(F.array_min("places")).cast("long").alias("first_word"), F.max(F.array_max("places")).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("is_phrase"), F.col("label"))).alias("base"), F.collect_set("label").alias("all"), F.max("share").alias("score"),
    )
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return rows.select("row", "key", "n_words").join(found, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base").alias("base_labels"), joined("all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
