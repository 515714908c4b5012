import hashlib
import random

import numpy as np
import pytest
from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.repeated_passages import cut_repeated_passages
from mercata.llm.run_length_index import RunLengthIndex


def plain_cut(texts, length):
    """Every string of every text, counted."""
    count = {}
    bodies = [(t or "").encode() for t in texts]
    for b in bodies:
        for i in range(len(b) - length + 1):
            s = hashlib.blake2b(b[i:i + length], digest_size=12).digest()
            count[s] = count.get(s, 0) + 1
    for b in bodies:
        gone = np.zeros(len(b) + 1, dtype=np.int64)
        for i in range(len(b) - length + 1):
            if count[hashlib.blake2b(b[i:i + length], digest_size=12).digest()] > 1:
                gone[i] += 1
                gone[i + length] -= 1 if i + length <= len(b) else 0
        inside = np.cumsum(gone)[:len(b)] > 0
        kept = np.frombuffer(b, dtype=np.uint8)[~inside].tobytes()
        yield len(b), int(inside.sum()), int((np.diff(inside.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


def texts_with_repeats():
    rng = random.Random(11)
    shared = [prose(70 + i, 160) for i in range(4)]
    texts = odd_texts()
    for i in range(30):
        middle = rng.choice(shared)
        cut = rng.randrange(0, 200)
        texts.append(prose(200 + i, rng.randrange(40)) + " " + middle[cut:cut + rng.randrange(350, 700)] + " " + prose(300 + i, rng.randrange(60)))
    base = prose(400, 500)
    for i in range(12):
        at = rng.randrange(len(base))
        texts.append(base[:at] + rng.choice(["é", "!", "xx"]) + base[at + 1:])
    texts += [base[:400], base[5:405], base[:399], "ab" * 900, "ba" * 500, "abc" * 300 + "abd" * 300]
    return texts


@pytest.mark.parametrize(("length", "crowded"), [(400, 5000), (400, 2), (60, 5000), (60, 3)])
def test_cuts_equal_counting_every_string(spark, length, crowded):
    texts = texts_with_repeats()
    found = {r.doc_id: tuple(r)[1:5] for r in cut_repeated_passages(documents(spark, texts), length=length, crowded=crowded).collect()}
    wanted = list(plain_cut(texts, length))
    assert [i for i in range(len(texts)) if found[i] != wanted[i]] == []


def test_a_notice_in_many_documents_gathers_in_no_task(spark):
    notice = prose(5, 130)
    texts = [f"{prose(1000 + i, 60)} {notice} {prose(9000 + i, 60)}" for i in range(900)] + [prose(7, 90) + notice[:399], notice[3:] + "."]
    found = {r.doc_id: tuple(r)[1:5] for r in cut_repeated_passages(documents(spark, texts), crowded=50).collect()}
    wanted = list(plain_cut(texts, 400))
    assert [i for i in range(len(texts)) if found[i] != wanted[i]] == []


def test_repeated_rows_are_places_of_their_own(spark):
    docs = documents(spark, [prose(1, 200), prose(2, 200)])
    found = cut_repeated_passages(docs.union(docs.filter("doc_id = 1"))).collect()
    assert sorted((r.doc_id, r.n_bytes - r.n_removed > 0) for r in found) == [(0, True), (1, False), (1, False)]


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(("size", "symbols"), [(1, 1), (5, 1), (60, 2), (300, 3), (300, 60)])
def test_matching_statistics_equal_comparing_all_places(size, symbols):
    rng = random.Random(size)
    s = [rng.randrange(1, symbols + 1) for _ in range(size)]
    s += s[20:90] + [symbols + 1] + s[50:200]

    def common(i, j):
        k = 0
        while max(i, j) + k < len(s) and s[i + k] == s[j + k]:
            k += 1
        return k

    wanted = [max((common(i, j) for j in range(len(s)) if j != i), default=0) for i in range(len(s))]
    assert RunLengthIndex(np.array(s)).matching_statistics(1024).tolist() == wanted
