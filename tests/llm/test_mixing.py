import re
from collections import defaultdict
from fractions import Fraction

from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.mixing import apportion, mix_sources, mixed_pieces
from pyspark.sql import functions as F


def sizes(spark, rows):
    return spark.createDataFrame(rows, "key long, source string, size long").repartition(3)


def plain_targets(totals):
    names = sorted((s for s in totals if s is not None)) + ([None] if None in totals else [])
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), Fraction(3, 2) * sum(totals.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * totals[s]}
        if not over:
            target.update(share)
            break
        target.update((s, Fraction(2 * totals[s])) for s in over)
        left -= sum(2 * totals[s] for s in over)
        open_ -= over
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, None if i % 11 == 0 else f"s{i % 7}" if i % 3 else "big", i * 37 % 900) for i in range(900)]
    totals = defaultdict(int)
    for _, source, size in rows:
        totals[source] += size
    wanted = plain_targets(totals)
    mix = mixed_pieces(sizes(spark, rows)).collect()
    assert len(mix) == len(rows)
    taken = defaultdict(int)
    for r in mix:
        words = sum(p.end - p.start for p in r.pieces)
        assert words <= 2 * r.size and all(0 <= p.start < p.end <= r.size for p in r.pieces)
        assert r.source_size == totals[r.source] and abs(r.target - wanted[r.source]) < 1e-6
        taken[r.source] += words
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= 32, source
    assert sorted(mixed_pieces(sizes(spark, rows[::-1])).collect()) == sorted(mix)


def test_apportionment_equals_dealing_seat_by_seat(spark):
    claims = {0: [50, 30, 20, 0], 1: [7, 7, 7], 2: [1000, 1, 1, 1, 1, 1], 3: [5], 4: [0, 0], 5: [9, 3, 3, 1]}
    seats = {0: 11, 1: 5, 2: 9, 3: 4, 4: 0, 5: 1}
    rows = [(g, i, float(c), seats[g]) for g, own in claims.items() for i, c in enumerate(own)]
    found = apportion(spark.createDataFrame(rows, "g int, unit int, claim double, seats long"), ["g"], "claim", "seats", ["unit"])
    got = {(r.g, r.unit): r.quota for r in found.collect()}
    for g, own in claims.items():
        quota = [0] * len(own)
        for _ in range(seats[g]):
            best = max(range(len(own)), key=lambda i: (Fraction(own[i], 2 * quota[i] + 1), -i))
            quota[best] += 1
        assert [got[g, i] for i in range(len(own))] == quota


def test_mix_holds_the_words_taken(spark):
    texts = odd_texts() + [prose(i, 100) for i in range(30)]
    docs = documents(spark, texts)
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    mix = mix_sources(spark, docs, "").collect()
    plan = mixed_pieces(docs.select(F.col("doc_id").alias("key"), "source", F.udf(count, "long")("text").alias("size"))).collect()
    assert sorted((r.doc_id, count(r.text)) for r in mix) == sorted((r.key, p.end - p.start) for r in plan for p in r.pieces)
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in mix)


def test_rows_without_or_with_equal_ids_are_taken_as_they_are(spark):
    texts = [" ".join(f"t{i}w{j}" for j in range(20 + 7 * i)) for i in range(40)]
    rows = [(None if i % 2 else 5, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(spark, docs.repartition(3), "").collect()
    # One source fills 1.5 times its words: every text is there, and none more than twice.
    taken = defaultdict(list)
    for r in mix:
        number = int(r.text.split("w")[0].strip()[1:])
        assert r.text in texts[number] and r.doc_id == rows[number][0]
        taken[number].append(len(r.text.split()))
    assert all(max(taken[i]) == 20 + 7 * i and sum(taken[i]) <= 2 * (20 + 7 * i) for i in range(40))
    assert abs(sum(map(sum, taken.values())) - 1.5 * sum(20 + 7 * i for i in range(40))) <= 32
    assert sorted(mix_sources(spark, docs.repartition(5), "").collect(), key=str) == sorted(mix, key=str)


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50)])
    mix = mix_sources(spark, docs.union(docs), "").collect()
    assert sum(len(r.text.split()) for r in mix) <= 2 * 200
    assert mix_sources(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
