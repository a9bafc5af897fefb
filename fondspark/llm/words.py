"""Words of whole Arrow text columns as flat arrays, with a 64-bit hash for each word.

A word is a longest run without ASCII white space.  Texts are handled a slice of whole rows at a time, so
memory follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(_INVERSE)


@dataclass
class Words:
    """The words of some consecutive rows of a batch."""

    first_row: int
    rows: int
    data: np.ndarray  # the rows' bytes
    text_start: np.ndarray  # where each row's text starts in data
    start: np.ndarray  # where each word starts in data
    end: np.ndarray
    row: np.ndarray  # the row of each word, counted from first_row
    counts: np.ndarray  # words in each row
    _sums: np.ndarray
    _inverse: np.ndarray

    @staticmethod
    def of_bytes(data: np.ndarray) -> Words:
        """One text that isn't an Arrow array."""
        return _words(0, np.array([0, len(data)]), data, False)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start to each end, the same wherever they stand."""
        value = (self._sums[end] - self._sums[start]) * self._inverse[start]
        return mix(value + (end - start).astype(np.uint64))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        return self.spans(self.start, self.end if prefix is None else np.minimum(self.end, self.start + prefix))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return at, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def word_slices(column: pa.Array, fold_ascii: bool = False) -> Iterator[Words]:
    """The words of every row of a text column, in slices of whole rows."""
    if not len(column):
        return
    at, data = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield _words(row, at[row : stop + 1] - at[row], data[at[row] : at[stop]], fold_ascii)
        row = stop


def _words(first_row: int, at: np.ndarray, data: np.ndarray, fold_ascii: bool) -> Words:
    if fold_ascii:
        data = _FOLD[data]
    size = len(data)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < size)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(start, at))
    power, inverse = _powers(1 << max(size, SLICE_BYTES).bit_length())
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:size], out=sums[1:])
    row = np.repeat(np.arange(len(counts)), counts)
    return Words(first_row, len(counts), data, at[:-1], start, np.flatnonzero(ends) + 1, row, counts, sums, inverse)
