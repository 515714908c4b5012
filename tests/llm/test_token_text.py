import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from llm_cases import SCHEMA, documents, odd_texts
from mercata.llm.byte_pairs import Decoder, Transducer, load_ranks
from mercata.llm.token_text import RANKS, decode_ids, encode_texts, round_trip_report

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(ranks, count):
    """Bytes made up for the test: joined tokens, few letters over and over, any bytes at all."""
    rng, tokens = random.Random(5), list(ranks)
    for _ in range(count):
        yield b"".join(rng.choices(tokens, k=rng.randrange(1, 4)))
        yield bytes(rng.choices(b"aab -=", k=rng.randrange(1, 80)))
        yield bytes(rng.choices(range(256), k=rng.randrange(1, 12)))


def test_transducer_equals_the_library(ranks, library):
    transducer = Transducer(ranks)
    for piece in pieces(ranks, 1500):
        ids = [token for certain in transducer.read(piece) for token in certain]
        assert ids == library._core_bpe.encode_single_piece(piece), piece


def test_tokens_come_out_while_reading(ranks):
    longest, transducer = max(map(len, ranks)), Transducer(ranks)
    read, given = 0, 0

    def endless():
        nonlocal read
        for byte in b"etaoin shrdlu " * 50:
            read += 1
            yield byte

    for certain in transducer.read(endless()):
        given += sum(len(transducer.merges.tokens[token]) for token in certain)
        assert read - given <= 2 * longest
    assert read == given == 14 * 50


def test_decoder_joins_cut_characters(ranks, library):
    decoder = Decoder(ranks)
    for piece in pieces(ranks, 500):
        assert "".join(decoder.read(library._core_bpe.encode_single_piece(piece))) == piece.decode(errors="replace")
    parts = list(decoder.read([ranks[bytes([b])] for b in "é東🙂".encode()]))
    assert "".join(parts) == "é東🙂" and all(part in ("", "é", "東", "🙂") for part in parts)


def test_texts_equal_the_library_and_come_back(spark, library):
    texts = odd_texts() + ["  two  spaces   x  ", "don't DON'T it'll 1234５６", "-" * 3000, "\u0000￾\U000e0001"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode_texts(documents(spark, texts), path, ["doc_id"])
    ids = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_ids(encoded, path, ["doc_id"]).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_report_columns_repeated_rows_and_an_empty_table(spark, library, tmp_path):
    texts = odd_texts()
    docs = documents(spark, texts)
    docs.union(docs).selectExpr("*", "'mine' as ids").write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for i, text in enumerate(texts):
        ids = np.array(library.encode_ordinary(text or ""), dtype="<u4")
        expected.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(tuple(r) for r in round_trip_report(spark, str(tmp_path)).collect()) == sorted(expected * 2)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "empty/documents.parquet"))
    assert round_trip_report(spark, str(tmp_path / "empty")).count() == 0
