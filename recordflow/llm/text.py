"""Helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of a task holds in its working arrays. A longer
#: single text is still handled whole.
SLICE_BYTES = 2 << 20


def binary_column(batch: pa.RecordBatch, name: str) -> pa.LargeBinaryArray:
    """The column's values as bytes, nulls as empty."""
    return pc.fill_null(batch.column(name).cast(pa.large_binary()), b"")


def text_slices(batches: Iterable[pa.RecordBatch], name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice hold about ``limit`` bytes; no row is cut."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(binary_column(batch, name)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_bytes(texts: pa.LargeBinaryArray, end: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by ``end``, and the offsets between them."""
    ended = pc.binary_join_element_wise(texts, pa.scalar(end, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(ended) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def encoded(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number equal byte strings alike: ``data`` holds strings of ``lengths`` one after another."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    strings = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = strings.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def byte_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Each byte with A-Z in lower case.
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITE = byte_table(b" \t\n\v\f\r")


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where each word starts and ends. ``data`` ends in white space."""
    inside = ~WHITE[data]
    change = np.flatnonzero(np.diff(np.concatenate(([False], inside))))
    return inside, change[::2], change[1::2]
