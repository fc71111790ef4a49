"""Vectorised work on the UTF-8 bytes of whole texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

# Odd multiplier of the positional hash and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """``base ** i`` for any array of positions, from two short tables."""

    def __init__(self, base: int):
        self.low = _powers(base, _STEP)
        self.jump = pow(base, _STEP, 1 << 64)
        self.high = _powers(self.jump, 2)

    def _reach(self, last: int) -> None:
        if last // _STEP >= len(self.high):
            self.high = _powers(self.jump, 2 * (last // _STEP + 1))

    def at(self, positions: np.ndarray) -> np.ndarray:
        self._reach(int(positions.max(initial=0)))
        return self.low[positions % _STEP] * self.high[positions // _STEP]

    def upto(self, count: int) -> np.ndarray:
        self._reach(count)
        return (self.high[: count // _STEP + 1, None] * self.low).reshape(-1)[:count]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer, in constant time each."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = (_LOWER_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= _UP.upto(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes, wherever they start."""
        return mix((self._sums[ends] - self._sums[starts]) * _DOWN.at(starts) + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets): row ``first + i``
    holds ``bytes[offsets[i]:offsets[i + 1]]``.  A null text is empty.  Rows
    are never cut, so a run is longer than ``limit`` only for a single long
    text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    rows = len(texts)
    if not rows:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text of a run: starts, ends and the count per text.

    A word is a longest run of bytes other than space, tab, line feed,
    vertical tab, form feed and carriage return; words end with their text.
    """
    space = np.ones(len(data) + 1, dtype=bool)
    space[:-1] = _IS_SPACE[data]
    inside = ~space[:-1]
    begins = inside.copy()
    begins[1:] &= space[:-2]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends &= space[1:]
    ends[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, offsets))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many index runs, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, dtype=np.int64)
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(shift, lengths)
