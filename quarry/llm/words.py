"""Word boundaries and word hashes of whole columns of text, computed with numpy on Arrow buffers.

Texts are handled as UTF-8 bytes. Hashes are polynomials modulo 2**64, so the hash of any stretch
comes from one running sum and no Python loop visits single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: Bytes that are neither ASCII letters or digits nor part of a longer character.
PUNCTUATION = ~np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_blocks(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows holding about ``max_bytes`` of text (one row at least).

    Yields (first row, last row + 1, bytes, offsets): row i of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``. Null rows are empty texts.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, kind)[column.offset: column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1) modulo 2**64, kept for the next call."""
    return _powers(base, 1 << max(10, int(size - 1).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`stretch_hash` takes the hash of any stretch of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=out[1:])
    return out


def stretch_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((running[ends] - running[starts]) * powers(INVERSE, len(running))[starts])


def words(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = WHITE_SPACE,
          lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word of a run of texts: (row, start, end, hash). ASCII capitals count as small letters."""
    inside = ~ends_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    hashes = stretch_hash(running_hash(data), starts, ends)
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends, hashes


def shingles(rows: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words that stays within one row."""
    if len(hashes) < size:
        return rows[:0], hashes[:0]
    starts = np.arange(len(hashes) - size + 1)
    starts = starts[rows[: len(starts)] == rows[size - 1:]]
    return rows[starts], stretch_hash(running_hash(hashes), starts, starts + size)
