"""Texts to token ids and back, with a byte-level vocabulary given as ranks.

A text is split by a pattern, and each match is encoded on its own by a
transducer (see :mod:`mercata.llm.byte_pairs`).  Ids are stored end to end as
little-endian 32-bit integers.  A null or empty text has no ids, and no ids
are an empty text.
"""

from __future__ import annotations

import os
from functools import cache, partial
from itertools import chain
from struct import pack

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.byte_pairs import Decoder, Transducer, load_ranks
from mercata.llm.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text: English endings, words, numbers, other marks, white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Different matches of the pattern whose ids a worker remembers.
KNOWN_PIECES = 500_000

IDS = T.StructType([T.StructField("ids", T.BinaryType())])
TEXT = T.StructType([T.StructField("text", T.StringType())])


class Pieces(dict[str, bytes]):
    """Ids of the matches of the split pattern, each different one encoded once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.transducer = ranks, Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)  # a token's own bytes are that token, also where no merges lead to it
        ids = (whole,) if whole is not None else tuple(chain.from_iterable(self.transducer.read(data)))
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = found = pack(f"<{len(ids)}I", *ids)
        return found


_ranks = cache(load_ranks)


@cache
def _pieces(path: str) -> Pieces:
    return Pieces(_ranks(path))


@cache
def _decoder(path: str) -> Decoder:
    return Decoder(_ranks(path))


def _encode(texts: list[bytes], path: str, split: str) -> list:
    import regex

    find, ids = regex.compile(split).findall, _pieces(path).__getitem__
    return [[b"".join(map(ids, find(text.decode(errors="replace")))) for text in texts]]


def _decode(rows: list[bytes], path: str) -> list:
    return [["".join(_decoder(path).read(np.frombuffer(row, dtype="<u4").tolist())) for row in rows]]


def _round_trip(texts: list[bytes], path: str, split: str) -> list:
    (ids,) = _encode(texts, path, split)
    return [ids, *_decode(ids, path)]


def encode_texts(docs: DataFrame, ranks: str, keep: list[str], text: str = "text", split: str = SPLIT) -> DataFrame:
    """The columns ``keep`` of every document beside the ``ids`` of its text; ``ranks`` is the vocabulary file."""
    return map_texts(docs, partial(_encode, path=ranks, split=split), IDS, keep, text)


def decode_ids(rows: DataFrame, ranks: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """The columns ``keep`` of every row beside the ``text`` of its ids."""
    return map_texts(rows, partial(_decode, path=ranks), TEXT, keep, ids)


def round_trip_report(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the text decoded from them.

    Encoding and decoding share one Python process, so that a core keeps the vocabulary's states once.
    ``vocabulary`` is the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    """
    ranks = os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_table(spark, root, "documents")
    both = map_texts(docs, partial(_round_trip, path=ranks, split=SPLIT), T.StructType([*IDS, *TEXT]), ["doc_id"])
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
