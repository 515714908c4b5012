import os
import random
import zlib

import numpy as np
import pytest
from llm_cases import SCHEMA, documents, odd_texts
from mercata.llm import token_files
from mercata.llm.elias_fano import EliasFano, encode
from mercata.llm.token_files import Encoder, read_token_files, vocabulary_path, write_token_files


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_round_trip_equals_the_library(spark, tmp_path, monkeypatch, block):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    texts = odd_texts()
    write_token_files(documents(spark, texts), str(tmp_path / "ids"), vocabulary_path())
    found = sorted(read_token_files(spark, str(tmp_path / "ids")).collect())
    tokenizer = Tokenizer.from_file(vocabulary_path())
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library_on_random_mixtures(vocabulary):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    rng = random.Random(3)
    # Made up for the test: letters, marks and spaces that normalising or splitting treats specially.
    parts = ["a", "B", "the", "é", "e\u0301", "\u0338", "<", "<|", "endoftext", "|>", "'s", "'", " ", "\n", "\t", "\xa0", "\u0130", "ß", "Σ", "\u212a", "1", "½", ".", "!!", "中", "\x00", "\u200d"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(5000)]
    for text, ids in zip(texts, encoder([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, encoder.kind).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_rows_without_id_and_repeated_ids(spark, tmp_path):
    rows = [(None, "x"), (3, "b"), (3, "a a"), (1, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ids"), vocabulary_path())
    found = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 3, 3]
    assert [r.start for r in found] == [0, 2, 3, 3 + found[2].n_tokens]


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "ids"), vocabulary_path())
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 2, 3], list(range(0, 90000, 7)), [3] * 700 + [10**9]])
def test_boundaries_survive_their_code(values):
    coded = EliasFano(*encode(np.array(values, dtype=np.int64)))
    assert coded.select(np.arange(len(values))).tolist() == values
    if values:
        assert coded.select(np.array([len(values) - 1])).tolist() == values[-1:]
