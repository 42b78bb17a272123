"""Words of many texts at once, as byte offsets and 64-bit hashes in numpy.

An Arrow string column is one UTF-8 buffer plus row offsets, so words of all rows of a
batch are found, hashed and combined into n-grams with whole-array operations. Hashes are
polynomials modulo 2^64, read off prefix sums, with a finalising mix. A batch is walked in
slices of a quarter of a megabyte, which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

# Odd multipliers of the polynomials over bytes and over words, and of the final mix.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
MIXER = 0xFF51AFD7ED558CCD

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(MIXER)
    return values ^ (values >> np.uint64(29))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2^64 for every i below ``size``."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        row = np.full(size, b, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _powers_for(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(size, 1 << 16).bit_length())


def _range_hashes(codes: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers_for(base, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class WordSlice:
    """Words of the rows ``first_row`` up to ``first_row + len(firsts) - 1``.

    ``starts`` and ``ends`` are byte offsets into ``data``; ``firsts[i]`` is the number of
    words before row i of the slice, with one more entry for the end.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def rows(self) -> np.ndarray:
        """The row of each word, counted from the start of the slice."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return _range_hashes(BYTE_CODES[self.data], BYTE_BASE, self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Starts, as word numbers, of all runs of ``size`` words inside one row."""
        left = np.repeat(self.firsts[1:], self.counts()) - np.arange(len(self.starts))
        return np.flatnonzero(left >= size)


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Hash of the ``size`` consecutive word hashes from each start."""
    return _range_hashes(words, WORD_BASE, starts, starts + size)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; a null reads as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def byte_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of runs of rows of at most ``most`` bytes, or of one longer row."""
    data, offsets = string_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_slices(column: pa.Array, lower: bool = False, most: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """Words of a string column: runs of bytes other than blanks, tabs and line breaks."""
    for row, data, offsets in byte_slices(column, most):
        data = LOWER[data] if lower else data
        inside = ~SPACES[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside
        before[offsets] = False
        after = before.copy()
        after[:-1] = inside
        after[offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield WordSlice(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def ragged_take(values: np.ndarray, offsets: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``items`` of a ragged array, end to end, and the offset after each."""
    starts = offsets[items]
    sizes = offsets[items + 1] - starts
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)], ends
