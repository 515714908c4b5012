"""The checksums and counts that reports give, from plain searches over small tables with repeated rows."""

import hashlib

from llm_cases import documents, odd_texts, prose
from mercata.llm.decontamination import contamination_report
from mercata.llm.personal_data import KINDS, personal_data_report
from test_decontamination import ITEMS, plain_hits
from test_personal_data import SPELLED, plain_spans


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(spark, folder, texts):
    """The texts as table ``documents`` under ``folder``, every row twice and with columns named like results."""
    docs = documents(spark, texts)
    docs.union(docs).selectExpr("*", "'mine' as spans", "'mine' as n_words").write.parquet(f"{folder}/documents.parquet")


def test_contamination_report(spark, tmp_path):
    texts = [*odd_texts(), prose(60, 40) + " " + prose(50, 25).upper(), "A short-item! solo; b b b b b c", "other words"]
    written(spark, tmp_path, texts)
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = []
    for i, text in enumerate(texts):
        count, hit, names = plain_hits(text, ITEMS)
        expected.append((i, count, len(hit), len(names), sha256(",".join(names)), bool(hit)))
    assert sorted(tuple(r)[:6] for r in contamination_report(spark, str(tmp_path)).collect()) == sorted(expected * 2)


def test_personal_data_report(spark, tmp_path):
    texts = [*odd_texts(), *SPELLED]
    written(spark, tmp_path, texts)
    found = personal_data_report(spark, str(tmp_path)).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        spans = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in plain_spans(texts[r.doc_id] or "")]
        assert r.base_sha256 == sha256(",".join(spans)), texts[r.doc_id]
        told = r.spans.split(",") if r.spans else []
        assert set(spans) <= set(told)
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s.startswith(f"{kind}:") for s in told) for kind in KINDS]
