"""Compare every block of a corpus with the whole corpus, by hashed keys.

Documents are grouped into blocks of a few megabytes.  Each block sends its
distinct keys, such as hashes of its word windows, to buckets by their highest
bits.  A bucket sees all blocks' keys of its range, and answers each block in
the order in which that block's keys came.  The block derives its keys anew
and reads the answer beside them.  So a key that is everywhere in the corpus
travels once for each block, however many documents hold it, and no task holds
more than a block or a bucket.

Blocks times buckets would grow with the square of the corpus.  So both get
larger once their messages would stand for less than a kilobyte of text each:
from then on messages grow as the corpus does, and a task's memory with its
square root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def layout(total_bytes: int, block_bytes: int, bucket_bytes: int = 16 << 20, message_bytes: int = 1 << 10) -> tuple[int, int]:
    """How many blocks a corpus of so many bytes of text has, and how many of a key's highest bits name its bucket."""
    growth = math.sqrt(max(1.0, total_bytes * message_bytes / (block_bytes * bucket_bytes)))
    blocks = max(1, math.ceil(total_bytes / (block_bytes * growth)))
    return blocks, max(0, math.ceil(math.log2(max(1, total_bytes) / (bucket_bytes * growth))))


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Numbers as compressed bytes, all first bytes first, since these are alike.

    Only the ``width`` lowest bytes of each number are kept, if given.
    """
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width or size, -1)
    whole = np.zeros((planes.shape[1], size), np.uint8)
    whole[:, : len(planes)] = planes.T
    return whole.view(kind).ravel()


def pack_sorted(keys: np.ndarray, width: int | None = None) -> bytes:
    """Ascending keys by their differences, whose highest bytes are mostly zero."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)), width)


def unpack_sorted(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    return np.cumsum(unpack(data, kind, width), dtype=kind)


def by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted keys, and where each one's keys are."""
    if not len(keys):
        return
    bucket = keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield int(bucket[start]), slice(start, end)


def column(table: pa.Table, name: str) -> list:
    return table.column(name).to_pylist()
