import hashlib
import random
from fractions import Fraction

from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.lyndon import lyndon_lengths
from mercata.llm.periodic_runs import find_runs, periodic_runs, run_report


def plain_runs(words):
    """Every run, by trying each period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if end > start and length >= max(6, 4 * period) and not inside:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        phrase = [rng.randrange(3) for _ in range(rng.randrange(1, 7))]
        words += (phrase * rng.randrange(1, 8))[:rng.randrange(1, 40)]
    return words


def test_lyndon_lengths_equal_the_definition():
    rng = random.Random(1)
    for _ in range(500):
        word = [rng.randrange(3) for _ in range(rng.randrange(25))]
        expected = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert lyndon_lengths(word) == expected


def test_runs_equal_a_search_by_period():
    rng = random.Random(2)
    for _ in range(1000):
        words = repeating(rng)
        assert periodic_runs(words) == plain_runs(words)


def report_row(text):
    """The report's columns for one text, from the plain search."""
    words = (text or "").encode().split()
    runs = plain_runs(words)
    best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None, None, None))
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return (
        len(runs), *best, 1000 * best[1] // best[2] if runs else None,
        hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
        hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest(), len(words),
    )


def test_report_equals_a_plain_one(spark):
    rng = random.Random(3)
    made_up = [" ".join(f"w{w}" for w in repeating(rng)) for _ in range(40)]
    lines = [prose(4, 9) + "\n"] * 7 + [prose(5, 200)]
    texts = odd_texts() + made_up + made_up[:3] + ["".join(lines), "a b c d " * 4 + "x y " * 8 + "x"]
    rows = run_report(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: report_row(t) for i, t in enumerate(texts)}


def test_clashing_columns_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["la " * 9, None]).selectExpr("*", "'mine' as runs", "1 as first")
    twice = find_runs(docs.union(docs), ["doc_id", "runs", "first"]).collect()
    assert sorted((r.doc_id, r.first, len(r.runs), r.collapsed) for r in twice) == [(0, 1, 1, "la")] * 2 + [(1, 1, 0, "")] * 2
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0
