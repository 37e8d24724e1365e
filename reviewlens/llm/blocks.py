"""Blocks of documents that put questions to a corpus-wide index.

Documents are dealt into blocks small enough for one task.  Each block sends
its distinct fingerprints, packed, to the index slices that own them; a slice
sees the fingerprints of all blocks in its value range and sends back packed
answers in the same order.  However often a passage occurs, a block asks about
it once, so no slice grows with the size of a group of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that a block holds on average.
BLOCK_BYTES = 4 << 20


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks hold ``docs``.  Only the texts' size counts: more blocks would ask more questions in all."""
    size = docs.select(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(1, math.ceil(size / block_bytes))


def slice_bounds(sorted_keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each of ``slices`` equal value ranges begins in sorted 64-bit keys."""
    edges = np.array([(i << 64) // slices for i in range(slices)], dtype=np.uint64)
    return np.append(np.searchsorted(sorted_keys, edges), len(sorted_keys))


def pack(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=n).astype(bool)


def text_slices(offsets: np.ndarray, most: int = 2 << 20):
    """(first, last) document of runs with about ``most`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from one byte buffer and n + 1 offsets."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())
