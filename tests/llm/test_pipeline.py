"""The corpus pipeline on a small table made up for the test."""

import corpus_pipeline
from llm_cases import documents, odd_texts, prose


def test_every_stage_takes_effect(spark, tmp_path):
    root, passage = str(tmp_path), prose(900, 30, 5000)
    clean = [prose(i, 150, 5000) for i in range(20)]
    copies = [clean[0], clean[0] + " end"]
    leaked = [prose(500, 60, 5000) + " " + passage + ". " + prose(501, 60, 5000)]
    docs = documents(spark, clean + copies + leaked + odd_texts(), sources=[None if i % 7 == 0 else f"s{i % 4}" for i in range(60)])
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    stages, seen = dict(corpus_pipeline.STAGES), {}
    for name, stage in stages.items():
        docs = seen[name] = stage(spark, docs, root)
    ids = lambda name: {r.doc_id for r in seen[name].select("doc_id").collect()}
    assert set(range(23)) <= ids("quality rules") and not {23, 24, 25, 26} & ids("quality rules")
    assert set(range(20)) | {22} <= ids("near duplicates") and not {20, 21} & ids("near duplicates")
    assert ids("benchmark decontamination") == ids("near duplicates")
    texts = {r.doc_id: r.text for r in seen["benchmark decontamination"].collect()}
    assert [texts[i] for i in range(20)] == clean and passage.split()[5] + " " + passage.split()[6] not in texts[22]
    assert all(seen[n].columns == ["doc_id", "text", "lang", "source", "n_chars"] for n in list(stages)[:-1])
    assert ids("token files") == ids("source mixing") <= ids("near duplicates")
    assert seen["token files"].count() == seen["source mixing"].count() == corpus_pipeline.run(spark, root).count()
