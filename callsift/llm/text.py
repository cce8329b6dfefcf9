"""Whole-batch text work on Arrow string buffers.

A column of strings reaches a Python task as one buffer of UTF-8 bytes with row offsets.  The
functions here find and hash words over that buffer with numpy, so no Python string is made per
word.  Words are the runs of bytes other than space and \\t..\\r, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_SLICE_ROWS = 30_000
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, _U), np.ones(1, _U))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=_U) * _STEP)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse, for at least n positions."""
    global _powers
    if len(_powers[0]) < n:
        base = 0x5851F42D4C957F2D
        size = 1 << (n - 1).bit_length()
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            step = np.full(size, b, _U)
            step[0] = 1
            tables.append(np.multiply.accumulate(step))
        _powers = (tables[0], tables[1])
    return _powers


@dataclass
class Slice:
    """Some consecutive rows: their bytes, row offsets into them, and the rows' place in the batch."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column in slices of about max_bytes, one row at least; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        to = min(max(to, at + 1), n, at + _SLICE_ROWS)
        yield Slice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def byte_prefix(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums that give the hash of any byte span [a, b): (sum[b] - sum[a]) * inverse power[a]."""
    prefix = np.zeros(len(data) + 1, _U)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * power_tables(len(data) + 1)[0][: len(data)], out=prefix[1:])
    return prefix


@dataclass
class Words:
    """The words of a slice: byte spans, 64-bit hashes, and `bounds`, where each row's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    prefix: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def part_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans [start, end), equal for equal (lower-cased) bytes."""
        inverse = power_tables(len(self.prefix))[1]
        return mix((self.prefix[end] - self.prefix[start]) * inverse[start])


def words(piece: Slice, lower: bool = True) -> Words:
    """Find and hash the words of every row of a slice; words never cross rows."""
    n = len(piece.data)
    inverse = power_tables(n + 1)[1]
    inside = ~_SPACE[piece.data]
    edge = np.zeros(n + 1, bool)
    edge[piece.offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    start = np.flatnonzero(after & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~after))
    prefix = byte_prefix(piece.data, lower)
    hashes = mix((prefix[end] - prefix[start]) * inverse[start])
    return Words(start, end, hashes, np.searchsorted(start, piece.offsets), prefix)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive values between bounds along the first axis; 0 for empty rows."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out
