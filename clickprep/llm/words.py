"""Words, word hashes and word windows of a whole column of texts at once.

The functions work on the UTF-8 bytes of an Arrow string column with numpy, so that a
task spends a few nanoseconds per byte instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A word is a run of bytes other than the space and the control characters 9 to 13.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True

SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Texts(NamedTuple):
    """Some consecutive rows of a text column: the bytes, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of all words, and for each text the range of its words in that list."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cuts a string column into runs of rows of about ``max_bytes``; a null is an empty text.

    A text is never cut: one longer than ``max_bytes`` makes a slice of its own.
    """
    if len(column) == 0:
        return
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def find_words(texts: Texts) -> Words:
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = ~SEPARATORS[texts.data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(starts)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of byte ranges, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    eights = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(seed) * _ODD + np.uint64(1))
    active = np.arange(len(starts)) if len(starts) else np.zeros(0, dtype=np.int64)
    at = starts
    while len(active):
        part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[active] = mix((hashes[active] + part) * _ODD)
        more = left > 8
        active, at, left = active[more], at[more] + 8, left[more] - 8
    return hashes


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive items, also those across two texts."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = word_hashes[:n].copy()
    for step in range(1, length):
        total *= _ODD
        total += word_hashes[step:step + n]
    return mix(total)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Which windows of ``length`` words lie inside one text, as a flag for each first word."""
    n = max(0, int(bounds[-1]) - length + 1)
    flags = np.ones(n, dtype=bool)
    for end in np.unique(bounds[1:-1]):
        flags[max(0, end - length + 1):end] = False
    return flags
