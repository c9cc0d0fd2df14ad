"""Packing documents into training sequences along a space-filling curve.

Each text becomes a vector of hashed character four-grams, projected to a few
dimensions. A Hilbert curve through that space gives every document a key such that
documents with near keys are alike. Spark sorts the documents by key over many tasks,
and each task cuts its stretch of the curve into sequences, so a sequence holds
neighbouring documents. No text is gathered beyond one task's stretch, which is
streamed.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from recordflow.llm.text import binary_column, joined_bytes, text_slices
from recordflow.sources.tables import read_table

MAX_TOKENS = 2048
#: The id that ends each document.
END = 1
#: A text that the vocabulary holds as one token, after all ranks.
SPECIAL = "<|endoftext|>"
#: Byte-level BPE ranks, one ``base64 id`` pair per line, and the pattern that splits texts before merging.
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DIMENSIONS = 4
BITS = 15
#: Seeded signs that project hashed four-grams to each dimension.
SIGNS = np.random.default_rng(11).choice(np.array([-1, 1], np.int64), (DIMENSIONS, 1 << 14))


@cache
def tokenizer(path: str) -> Callable[[str], list[int]]:
    """The byte-level BPE encoder of a rank file, loaded once per worker process.

    Its pattern gives up on white space that runs for some hundred thousand characters.
    Such texts go through the same vocabulary's ``.json`` file beside the rank file, by
    a library that is slower but takes runs of any length.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return patient_tokenizer(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids

    return encode


@cache
def patient_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def projected(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Coordinates of each text, one row per dimension: the mean sign of its hashed four-grams."""
    data, offsets = joined_bytes(texts, b"\n\n\n\n")
    if not len(texts):
        return np.zeros((DIMENSIONS, 0), np.int64)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
    starts, sizes = offsets[:-1], np.maximum(np.diff(offsets) - 4, 1)
    sums = np.stack([np.add.reduceat(signs[slots], starts) for signs in SIGNS])
    half = 1 << (BITS - 1)
    return np.clip(half + np.floor(half * sums / sizes), 0, 2 * half - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point (a column of ``points``) on the Hilbert curve through a grid of 2^bits per side."""
    axes = points.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(mirrored, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    gray = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(points.shape[1], np.int64)
    for bit in range(1, bits):
        turn ^= np.where(gray[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(points.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in gray ^ turn:
            keys = keys << 1 | axis >> bit & 1
    return keys


def with_curve_key(docs: DataFrame, text: str) -> DataFrame:
    """Add ``curve``, each document's place on the Hilbert curve."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            keys = hilbert_keys(projected(binary_column(batch, text)), BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=[*batch.schema.names, "curve"])

    return docs.mapInArrow(keyed, StructType([*docs.schema]).add("curve", "long"))


class Packer:
    """Cuts a stream of documents into sequences; at most one sequence waits for more tokens."""

    def __init__(self, max_tokens: int, first_sequence: int):
        self.max_tokens, self.sequence = max_tokens, first_sequence
        self.waiting: deque[tuple] = deque()
        self.tokens = 0

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc, 0, ids, len(ids)))
        self.tokens += len(ids)
        while self.tokens >= self.max_tokens:
            yield from self._sequence(self.max_tokens)

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        while self.tokens:
            yield from self._sequence(1 << self.tokens.bit_length() - 1)

    def _sequence(self, size: int) -> Iterator[tuple]:
        offset = 0
        while offset < size:
            doc, start, ids, total = self.waiting.popleft()
            piece = ids[: size - offset]
            yield doc, start, len(piece), piece.tobytes(), total, self.sequence, offset
            offset += len(piece)
            if len(piece) < len(ids):
                self.waiting.appendleft((doc, start + len(piece), ids[len(piece) :], total))
        self.tokens -= size
        self.sequence += 1


def pack_documents(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``max_tokens`` tokens.

    Returns one row per piece of a document: its id, ``start`` and ``length`` within the
    document, ``token_ids`` (unsigned 32-bit little-endian), ``doc_tokens`` of the whole
    document with its end token, and ``sequence_id`` and ``offset`` of the piece.
    ``vocabulary`` is a rank file that every executor can open; by default the one in the
    folder that TOKENIZER_DIR names there. Null texts count as empty and hold the end
    token alone. Rows with equal ids are packed as separate documents.
    """
    ordered = with_curve_key(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
    ordered = ordered.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    fields = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([ordered.schema["doc_id"]]).add("start", "long").add("length", "long").add("token_ids", "binary")
    schema = schema.add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        packer = Packer(max_tokens, TaskContext.get().partitionId() << 40)
        kind = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) or [[]] * len(fields)
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=fields)

        for batch in text_slices(batches, "text"):
            kind, pieces = batch.schema.field("doc_id").type, []
            for doc, value in zip(batch.column("doc_id").to_pylist(), binary_column(batch, "text").to_pylist(), strict=True):
                pieces += packer.add(doc, np.array([*encode(value.decode("utf-8", "replace")), END], "<u4"))
            yield rows(pieces)
        if kind is not None:
            yield rows(list(packer.finish()))

    return ordered.mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the stored corpus into sequences of 2048 tokens; report each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
