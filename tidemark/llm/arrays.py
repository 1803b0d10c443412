"""Text columns as numpy arrays: bytes, words, hashes of consecutive units, sliding minima.

Operators that look at every byte or word of a corpus use these inside Arrow
batches, so that no text becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(7)
#: One random 64-bit value for each byte value.
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the byte values that separate words; ranges are inclusive."""
    marked = np.zeros(256, bool)
    for low, high in ranges:
        marked[low : high + 1] = True
    return marked


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each row in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive rows of a batch with about ``limit`` bytes of text each; a longer text comes alone."""
    _, offsets = text_bytes(batch[column])
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The inverse of ``text_bytes``: a column of ``pa.string()`` or ``pa.binary()``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def list_column(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A column of lists from all their values in order and the size of each list."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end within the row of every maximal run of marked units; runs end with their row."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[offsets] = True
    begin = np.flatnonzero(marked & (~np.append(False, marked)[: len(marked)] | edge[:-1]))
    end = np.flatnonzero(marked & (~np.append(marked[1:], False)[: len(marked)] | edge[1:])) + 1
    row = np.searchsorted(offsets, begin, "right") - 1
    return row, begin - offsets[row], end - offsets[row]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(max(n, 1 << 20), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def words(data: np.ndarray, offsets: np.ndarray, separating: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the index of each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separating[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power(len(data) + 1)
    values = np.zeros(len(data) + 1, np.uint64)
    np.multiply(BYTE_CODES[data], power[: len(data)], out=values[:-1])
    sums = np.add.reduceat(values, np.stack([starts, ends], 1).ravel())[::2]
    return mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))


class Sequence:
    """Codes of consecutive units; the hash of any stretch of them takes a few operations."""

    def __init__(self, codes: np.ndarray):
        power, self.inverse = _power(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def least_grams(self, gram: int, length: int, position_bits: int, block: int = 1 << 15) -> np.ndarray:
        """For every ``length`` consecutive units the least hash of ``gram`` units among them, its low bits replaced by the position."""
        size = len(self.sums) - length
        least, low = np.zeros(max(size, 0), np.uint64), np.uint64((1 << position_bits) - 1)
        for first in range(0, size, block):  # a block stays in the processor's cache
            sums = self.sums[first : first + block + length]
            marked = mix((sums[gram:] - sums[:-gram]) * self.inverse[first : first + len(sums) - gram])
            marked = (marked & ~low) | np.arange(first, first + len(marked), dtype=np.uint64)
            width = 1
            while width < length - gram + 1:
                step = min(width, length - gram + 1 - width)
                marked = np.minimum(marked[:-step], marked[step:])
                width += step
            least[first : first + block] = marked[: size - first]
        return least


def ordered(ranks: np.ndarray, width: int, length: int) -> np.ndarray:
    """Keys that order all positions by their next ``length`` units, from ranks by the next ``width``.

    Positions with fewer than ``length`` units after them are left out.
    """
    while width < length:
        bits = max(1, int(ranks.max()).bit_length()) if len(ranks) else 1
        total = min(length, width * (63 // bits))
        size = max(len(ranks) - (total - width), 0)
        keys = np.zeros(size, np.int64)
        for step in range(0, total, width):
            step = min(step, total - width)
            keys = (keys << bits) | ranks[step : step + size]
        if total == length:
            return keys
        ranks, width = dense(keys), total
    return ranks


def dense(keys: np.ndarray) -> np.ndarray:
    """Ranks of the keys; equal keys share one."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` consecutive units of one text start."""
    last = np.repeat(offsets[1:], np.diff(offsets)) - length
    return np.flatnonzero(np.arange(offsets[0], offsets[-1]) <= last)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the indices below ``size`` that lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
