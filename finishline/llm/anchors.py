"""Anchors: positions chosen by content, so that equal strings choose equal positions.

Of all ``SEED_BYTES``-byte seeds in a window the one with the least hash is the window's anchor.  Two equal windows
have equal anchors, so only windows whose anchor also occurs elsewhere can have a copy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from finishline.llm.tokens import Slice, mix, range_names

SEED_BYTES = 32

_CODES = np.random.default_rng(19).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD1B54A32D192ED03)


def _running(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = pick(values[: len(values) - more], values[more:])
        done += more
    return values


def _string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every string of ``width`` bytes, built from those of half the width."""
    bits = bin(width)[2:]
    single = _CODES[data]
    value, size = single, 1
    with np.errstate(over="ignore"):
        for bit in bits[1:]:
            value = value[:-size] * np.uint64(pow(int(_STEP), size, 2**64)) + value[size:]
            size *= 2
            if bit == "1":
                value = value[:-1] * _STEP + single[size:]
                size += 1
    return value


@dataclass
class Runs:
    """Runs of adjacent windows with one anchor: row, first and last window start (bytes in the slice), and two names."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray  # hash of the seed
    context: np.ndarray  # hash of all bytes of the run's windows


def anchored_runs(part: Slice, window: int) -> Runs:
    """Every window of ``window`` bytes inside one row belongs to exactly one run."""
    data, empty = part.data, np.zeros(0, dtype=np.int64)
    if len(data) < window:
        return Runs(empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    seeds = mix(_string_hashes(data, SEED_BYTES))
    span = window - SEED_BYTES + 1
    least = _running(seeds, span, np.minimum)
    size = np.diff(part.offsets)
    inside = np.zeros(len(least) + 1, dtype=np.int8)
    has = size >= window
    np.add.at(inside, part.offsets[:-1][has], 1)
    np.add.at(inside, part.offsets[1:][has] - window + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    # The leftmost least seed is the anchor: it changes with the hash, or when the window has moved past it.
    passed = seeds[: len(least)] == least
    starts = inside & np.append(True, (least[1:] != least[:-1]) | passed[:-1] | ~inside[:-1])
    row_starts = part.offsets[:-1][has]
    starts[row_starts] = True
    first = np.flatnonzero(starts)
    ends = inside & np.append(starts[1:] | ~inside[1:], True)
    last = np.flatnonzero(ends)
    row = np.searchsorted(part.offsets, first, side="right") - 1
    context = range_names(_CODES[data], first, last + window)
    return Runs(row, first, last, least[first], context)
