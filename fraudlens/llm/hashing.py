"""Words and word windows of whole text columns as 64-bit hashes, computed in numpy.

Texts are taken as UTF-8 bytes. All separators are ASCII, so a word of bytes is a word
of characters. A column is worked through in slices of a few MB; a longer text makes a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, _WRAP) if inverse else _BASE
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64, or of its inverse."""
    return _powers(max(21, int(n).bit_length()), inverse)[:n]


def byte_codes(separators: bytes) -> np.ndarray:
    """A random code per byte, 0 for separators; A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words are runs of anything but the space and the ASCII control spaces.
SPACED = byte_codes(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_codes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, values = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of each word, and the words' bounds by row."""
    values = codes[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    start = np.flatnonzero(begins)
    bounds = np.searchsorted(start, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), start, bounds
    values *= powers(len(data))
    return mix(np.add.reduceat(values, start) * powers(len(data), inverse=True)[start]), start, bounds


def beginnings(data: np.ndarray, start: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word."""
    total = np.zeros(len(start), np.uint64)
    inside = np.ones(len(start), bool)
    for i in range(length):
        value = codes[data[np.minimum(start + i, len(data) - 1)]]
        inside &= (value != 0) & (start + i < len(data))
        total = np.where(inside, total * np.uint64(_BASE) + value, total)
    return mix(total)


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, and whether the row has that many."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(hashes)), out=total[1:])
    at = np.arange(len(hashes))
    whole = at + n <= np.repeat(bounds[1:], np.diff(bounds))
    ends = np.minimum(at + n, len(hashes))
    return mix((total[ends] - total[:-1]) * powers(len(hashes), inverse=True) + np.uint64(n)), whole
