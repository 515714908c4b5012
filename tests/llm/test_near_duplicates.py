import itertools
import random

import xxhash
from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.components import components
from mercata.llm.near_duplicates import keep_one_of_each, links, near_duplicate_groups
from pyspark.sql import functions as F


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_groups_equal_comparing_every_pair(spark):
    base = prose(5, 600).split()
    copies = []
    for i in range(12):
        words = list(base)
        words[i * 40] = "changed"
        copies.append(" ".join(words))
    texts = odd_texts() + copies
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_links_are_complete_with_and_without_crowded_halves(spark):
    rng = random.Random(3)
    near = lambda f: f ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6)))
    seeds = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({near(s) for s in seeds for _ in range(40)} | {(s & 0xFFFFFFFF) | (rng.getrandbits(6) << 32) for s in seeds for _ in range(20)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(s,) for s in signed], "f long")
    wanted = {frozenset((a, b)) for (a, x), (b, y) in itertools.combinations(zip(signed, prints), 2) if bin(x ^ y).count("1") <= 3}
    assert len(wanted) > 100
    for crowded in (2000, 3):
        assert {frozenset(r) for r in links(frame, crowded=crowded).collect()} == wanted


def test_the_index_is_never_broadcast(spark, capsys):
    """Few fingerprints make many index entries, which must not pass through the driver."""
    prints = spark.range(2000).groupBy(F.xxhash64("id").alias("f")).count().select("f")
    pairs = links(prints)
    pairs.collect()
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = dict(components(spark.createDataFrame(chain + star + [(5, 5)], "u long, v long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["one two three four", "one two three four", None, "", "other words stand here"])
    twice = docs.union(docs.filter("doc_id = 4"))
    kept = keep_one_of_each(spark, twice, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_different_texts_stay_without_or_with_equal_ids(spark):
    texts = [prose(i, 60, 5000) for i in range(6)]
    ids = [None, None, None, 7, 7, 8]
    copies = [(None, texts[3]), (9, texts[0]), (7, texts[5]), (None, texts[1])]
    rows = [(i, t, "en", "s", len(t)) for i, t in [*zip(ids, texts), *copies]]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    wanted = [(9, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[5])]
    assert sorted((r.text, r.doc_id) for r in kept) == sorted((t, i) for i, t in wanted)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
