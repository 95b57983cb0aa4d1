"""Vectorised word splitting and hashing over Arrow text columns.

A text column is one run of UTF-8 bytes with row bounds. All word rules used
here separate words at ASCII bytes only, so a 256-entry table classifies each
byte: 0 for separators, a random odd number for bytes of words. The same table
gives each word a 64-bit polynomial hash, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Text handled at once: bounds the working arrays, whatever the size of a batch."""

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """Hash values of bytes; `separators` get 0, and with `lower` A-Z count as a-z."""
    table = np.random.default_rng(20240210).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED = byte_table(WHITE_SPACE)
"""Words are runs without ASCII white space."""
LINES = byte_table(b"\n")
LETTERS_DIGITS = byte_table(bytes(b for b in range(0x80) if not chr(b).isalnum()), lower=True)
"""Words are runs of ASCII letters (case folded), digits and non-ASCII characters."""


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = -(-n // BLOCK_BYTES) * BLOCK_BYTES
        for name, base in (("_powers", _POWER), ("_inverses", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers[:n], _inverses


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most `size` bytes of text, or one longer row."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many places of each row are marked."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin; a word never runs across a row's end."""
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = inside[firsts]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of every word, and the n + 1 bounds of the rows' words."""
    codes = table[data]
    starts = word_starts(codes, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(bounds), np.int64)
    powers, inverses = _power_tables(len(codes))
    codes *= powers
    hashes = mix(np.add.reduceat(codes, starts) * inverses[starts])
    return hashes, starts, np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, word_bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a row, and the place of each run's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= _POWER
        out += hashes[k : k + count]
    left = np.repeat(word_bounds[1:], np.diff(word_bounds))[:count] - np.arange(count)
    places = np.flatnonzero(left >= n)
    return mix(out[places]), places


def row_of(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row that holds each place."""
    return np.searchsorted(bounds, places, "right") - 1
