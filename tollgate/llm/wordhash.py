"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a maximal run of chosen bytes within one text.  Its hash is a
polynomial over random byte values; a window of consecutive words is hashed
the same way over the word hashes, so equal windows have equal hashes wherever
they occur.  Two different windows agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 16  # bytes hashed at a time, so that the arrays stay in the processor's cache
_SEED = 0x5EED
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1

#: Digits, ASCII letters and every byte of a non-ASCII character; A-Z counts as a-z.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
#: Everything but the space and the control characters from tab to carriage return.
UNSPACED = np.ones(256, bool)
UNSPACED[[9, 10, 11, 12, 13, 32]] = False


@dataclass
class Words:
    """The words of a text column, in order."""

    hashes: np.ndarray  # uint64
    rows: np.ndarray  # int64, the row that holds the word
    starts: np.ndarray  # int64, first byte in ``data``
    ends: np.ndarray  # int64, one past the last byte
    data: np.ndarray  # uint8, all texts
    n_rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows).astype(np.int64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and the UTF-8 bytes of a text column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def own_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column that shares no buffer with a longer one, with empty texts for nulls.

    Arrow's ``ascii_lower`` cuts texts at wrong places in parts of longer columns.
    """
    offsets, data = text_bytes(column)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.ascontiguousarray(data)))


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``most`` bytes of text each, or one row."""
    offsets, _ = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


_tables: dict[bool, np.ndarray] = {}
_powers: list[np.ndarray] = []


def _byte_values(fold: bool) -> np.ndarray:
    if fold not in _tables:
        table = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        if fold:
            table[65:91] = table[97:123]
        _tables[fold] = table
    return _tables[fold]


def _byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        n = 2 * max(n, _CHUNK)
        inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)])) for b in (_BYTE_BASE, inverse)]
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(column: pa.Array | pa.ChunkedArray, members: np.ndarray, fold: bool = False) -> Words:
    """The words of a text column; ``members`` tells which bytes belong to words, ``fold`` reads A-Z as a-z."""
    offsets, data = text_bytes(column)
    member_bytes = members.astype(np.uint8).tobytes()
    values = np.where(members, _byte_values(fold), np.uint64(0))
    first = offsets[:-1][np.diff(offsets) > 0]  # where a text with bytes begins
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lo = 0
    while lo < len(data):
        hi = min(len(data), lo + _CHUNK)
        while hi < len(data) and members[data[hi]]:  # never cut a word
            gap = np.flatnonzero(~members[data[hi : hi + _CHUNK]])
            hi = hi + int(gap[0]) if len(gap) else min(len(data), hi + _CHUNK)
        part = data[lo:hi]
        inside = np.frombuffer(part.tobytes().translate(member_bytes), bool)
        new_text = np.zeros(len(part) + 1, bool)
        new_text[first[np.searchsorted(first, lo) : np.searchsorted(first, hi)] - lo] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        starts = np.flatnonzero(inside & (~before | new_text[:-1]))
        ends = np.flatnonzero(inside & (~after | new_text[1:])) + 1
        if len(starts):
            power, inverse = _byte_powers(len(part))
            sums = np.add.reduceat(values[part] * power[: len(part)], starts)
            parts.append((mix(sums * inverse[starts] + (ends - starts).astype(np.uint64)), starts + lo, ends + lo))
        lo = hi
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return Words(hashes, rows, starts, ends, data, len(offsets) - 1)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive values; one fewer than n values have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, have = None, 0  # combined from windows whose lengths are powers of two
    power, width = hashes, 1
    while True:
        if n & width:
            shift = np.uint64(pow(_WORD_BASE, width, 1 << 64))
            done = power if done is None else done[: len(hashes) - have - width + 1] * shift + power[have:][: len(hashes) - have - width + 1]
            have += width
        if 2 * width > n:
            return mix(done[: len(hashes) - n + 1])
        power = power[:-width] * np.uint64(pow(_WORD_BASE, width, 1 << 64)) + power[width:]
        width *= 2


def window_hashes_at(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """``window_hashes(hashes, n)[at]``, computed for the given positions only."""
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(_factors(n)):
        total += hashes[at + k] * np.uint64(factor)
    return mix(total)


def _factors(n: int) -> list[int]:
    """What each value of a window is multiplied with, in the order in which windows are combined."""
    factors: list[int] = []
    width = 1
    while width <= n:
        if n & width:
            own = [pow(_WORD_BASE, width - 1 - k, 1 << 64) for k in range(width)]
            factors = [f * pow(_WORD_BASE, width, 1 << 64) & _MASK for f in factors] + own
        width *= 2
    return factors


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every n consecutive values."""
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = n - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
