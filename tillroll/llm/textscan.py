"""Words of whole Arrow text columns as NumPy arrays.

A column's UTF-8 bytes are classified once; word starts, ends and 64-bit word
hashes come from array operations, so tasks never loop over words in Python.
All separators used here are ASCII characters, which never occur inside a
multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time inside a task; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_BASE = np.uint64(0x9FB21C651E98DF25)
_BYTE = np.arange(256)

# Words end at space, tab, newline, vertical tab, form feed and carriage return.
SPACED = (_BYTE != 0x20) & ~((_BYTE >= 0x09) & (_BYTE <= 0x0D))
# Words are ASCII digits, lower-case ASCII letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)

_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: byte spans, and each text's first word in ``first``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, eight bytes at a time."""
        n = len(self.data) - 8
        blocks = np.ndarray((n + 1,), "<u8", self.data, strides=(1,))
        length = self.ends - self.starts
        out = length.astype(np.uint64) * _BASE
        live, at = np.arange(len(length)), self.starts
        left = length
        while len(live):
            out[live] = mix(out[live] ^ (blocks[at] & _TAIL[np.minimum(left, 8)])) + _BASE
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return mix(out)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text that cover the whole column."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    lo = 0
    while lo < len(column):
        before = sizes[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield lo, hi
        lo = hi


def scan(column: pa.Array, is_word: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find the words of every text; a null text has none."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    lo, hi = int(offsets[0]), int(offsets[-1])
    raw = np.zeros(hi - lo + 8, np.uint8)
    if hi > lo:
        raw[: hi - lo] = np.frombuffer(data, np.uint8)[lo:hi]
    if lower:
        raw[:-8] = _LOWER[raw[:-8]]
    offsets = offsets - lo
    inside = is_word[raw[: hi - lo]]
    edge = np.zeros(hi - lo + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(raw, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values; shorter input has none."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Which windows, numbered by their first word, lie in a single text."""
    n = int(first[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    return left >= width
