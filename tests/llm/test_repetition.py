import re
from collections import Counter

from llm_cases import SCHEMA, documents, odd_texts, prose
from mercata.llm.repetition import drop_repetitive, judge_repetition


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        len(words) < 10 or 100 * len(inside) > 20 * len(words),
    )


def test_measures_equal_a_plain_count(spark):
    texts = odd_texts()
    found = {r.doc_id: r for r in judge_repetition(documents(spark, texts), ["doc_id"]).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(text), text
        assert not (r.base_failed and r.kept)


def test_clean_texts_stay_and_repetitive_ones_go(spark):
    clean = [prose(i, 200, 5000) for i in range(5)]
    repetitive = ["\n".join([prose(9, 12, 5000)] * 20), prose(8, 9), None]
    docs = documents(spark, clean + repetitive)
    kept = drop_repetitive(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(clean)


def test_columns_named_like_results_survive_the_stage(spark):
    docs = documents(spark, [prose(1, 50, 5000)]).selectExpr("*", "'mine' as kept", "7 as n_words")
    row = drop_repetitive(spark, docs, "").first()
    assert (row.kept, row.n_words) == ("mine", 7)


def test_empty_table(spark):
    assert judge_repetition(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0
