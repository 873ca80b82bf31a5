"""Vectorised word handling over Arrow text columns, shared by the corpus operators.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  Words are named by a 64-bit hash of their bytes with
A-Z lower-cased, computed for all words of a slice at once from prefix sums.
Texts are cut into slices of whole rows, so memory follows the slice size or
the longest single text, never the batch or partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

# Byte values with A-Z folded to a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[FOLD]
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > 4 * SLICE_BYTES:  # one very long text: don't keep its table
            return table
        _powers[base] = table
    return _powers[base][:n]


def range_names(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each range of a sequence of codes; equal ranges have equal names wherever they stand."""
    n = len(codes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * _powers_of(_BASE, n), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 2**64), n + 1)  # an odd base has an inverse modulo 2**64
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Slice:
    """Some consecutive rows of a text column: their bytes and each row's byte range."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def words(self, letters: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each row the index of its first word (plus the total).

        ``letters`` tells for each byte value whether it belongs to words.
        """
        inside = letters[self.data]
        before = np.empty(len(inside) + 1, dtype=bool)
        before[0] = False
        before[1:] = inside
        after = before.copy()
        before[self.offsets] = False  # a row's first byte follows nothing
        starts = np.flatnonzero(inside & ~before[:-1])
        nxt = np.append(after[2:], False) if len(inside) else np.zeros(0, dtype=bool)
        ends_of_rows = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        nxt[ends_of_rows] = False
        ends = np.flatnonzero(inside & ~nxt) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit name of the folded bytes from each start to its end."""
        return range_names(_CODES[self.data], starts, ends)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's rows in order, in slices of about ``limit`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
