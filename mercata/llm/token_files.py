"""Token ids of documents as binary files: ids end to end, boundaries in Elias-Fano code.

The files are Parquet, so any store that Spark writes to holds them and a
failed task is simply written again.  Each row is a block of consecutive
documents in ascending ``doc_id`` order: their ids concatenated as
little-endian integers (16 bits where the vocabulary allows, else 32), the
ends of the documents in Elias-Fano code, and the documents' own ids.  An end
is looked up with select, without a table of 64-bit offsets.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import partial
from string import punctuation
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.llm.batches import map_texts
from mercata.llm.elias_fano import EliasFano, encode
from mercata.llm.tables import read_table
from mercata.session import new_folder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: How the vocabulary splits a text into words, single digits and runs of marks.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 20
#: Pieces of text whose ids a worker remembers.
KNOWN_PIECES = 1_000_000

ENCODED = T.StructType([
    T.StructField("ids", T.BinaryType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
])
BLOCKS = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("block", T.IntegerType()),
    T.StructField("n_ids", T.LongType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("ids", T.BinaryType()),
    T.StructField("low_bits", T.IntegerType()),
    T.StructField("lower", T.BinaryType()),
    T.StructField("upper", T.BinaryType()),
    T.StructField("samples", T.BinaryType()),
])


class Pieces(dict[str, bytes]):
    """The library's ids of pieces of text, each different piece encoded once."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self.tokenizer, self.model, self.kind = tokenizer, tokenizer.model, kind

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(punctuation)
        if word != piece and word.lower().isalpha():
            ids = self[word] + self[piece[len(word):]]  # letters and marks are never merged
        elif piece.isascii() and piece.isalpha() and piece.islower():
            ids = np.array([t.id for t in self.model.tokenize(piece)], dtype=self.kind).tobytes()  # nothing to normalise or split
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, dtype=self.kind).tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """The library's ids of whole texts.

    A vocabulary that ignores the case of letters and splits texts by
    ``WORD_SPLIT`` never joins characters across a space or a line feed, so a
    text's ids are those of its pieces in turn.  A text that may name a special
    token keeps its case.  Any other vocabulary gets its texts whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        rules = json.loads(self.tokenizer.to_str())
        normal = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        piecewise = normal == ["NFC", "Replace", "Lowercase"] and split.get("pattern") == {"Regex": WORD_SPLIT} and split["behavior"] == "Removed"
        self.known = Pieces(self.tokenizer, self.kind) if piecewise else None

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if self.known is None:
            return [np.array(self.tokenizer.encode(t.decode(), add_special_tokens=False).ids, dtype=self.kind).tobytes() for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        ids = self.known.__getitem__
        return [b"".join(map(ids, (t if b"<|" in t else t.lower()).decode().replace("\n", " ").split(" "))) for t in texts]


_encoders: dict[str, Encoder] = {}


def _encode(texts: list[bytes], rows: pa.RecordBatch, path: str, end_id: int, bounds: np.ndarray) -> list:
    """Ids of each text, their width in bytes, and the key range of its row (the first for a null key)."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    encoder = _encoders[path]
    end = np.array(end_id, dtype=encoder.kind).tobytes()
    keys = rows.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    return [[ids + end for ids in encoder(texts)], [encoder.kind.itemsize] * len(texts), np.searchsorted(bounds, keys)]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _block(part: int, number: int, width: int, keys: list, ids: list[bytes]) -> tuple:
    ends = np.cumsum([len(i) // width for i in ids])
    return (part, number, int(ends[-1]), width, keys, b"".join(ids), *encode(ends))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks from sorted rows ``(key, ids, width, part)``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(BLOCKS)
    state: tuple | None = None
    number, size, keys, ids = 0, 0, [], []

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(_block(state[0], number, state[1], keys, ids), schema)], schema=schema)

    for batch in batches:
        for key, own, width, part in zip(*(c.to_pylist() for c in batch.columns)):
            if keys and (part != state[0] or size >= BLOCK_IDS):
                yield closed()
                number, size, keys, ids = number + 1, 0, [], []
            state = (part, width)
            keys.append(key)
            ids.append(own)
            size += len(own) // width
    if keys:
        yield closed()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the blocks in ascending ``key`` order under ``path``.

    A null or empty text has the end id alone.  Rows without a key come first;
    rows of one key follow one another, ordered by their ids.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 10000)).first()[0] if parts > 1 else None
    bounds = np.unique(cuts or [])
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("body"))
    encoded = map_texts(keyed, partial(_encode, path=vocabulary, end_id=end_id, bounds=bounds), ENCODED, ["key"], "body", rows=True)
    ordered = encoded.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "key", "ids")
    ordered.mapInArrow(_pack, BLOCKS).write.option("compression", "zstd").parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from blocks: its place in the block, length and checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(row["low_bits"], row["lower"], row["upper"], row["samples"]).select(np.arange(len(row["doc_ids"])))
            ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}").astype("<u4")
            starts = np.append(0, ends[:-1])
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            count = len(ends)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * count, pa.int32()), pa.array([row["block"]] * count, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(checks, pa.int64()),
            ], names=["part", "block", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    # One row per key range: as many as the files' partitions, however large the corpus.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    starts = sizes.join(F.broadcast(parts), "part").select(
        "part", "block", (F.col("part_start") + F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("block_start"))
    rows = blocks.mapInArrow(_unpack, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "block"]).select("doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and list the documents read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(docs, path, vocabulary_path())
    return read_token_files(spark, path)


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Offset, length and checksum of every document's token ids, read back from the files."""
    return write_and_read(spark, read_table(spark, root, "documents"), root)
