"""Words of whole Arrow text columns as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Every word gets a 64-bit hash of its bytes, so later
steps compare numbers, not strings. Two different words share a hash with a
probability of about one in 10**19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20260302)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)  # ASCII punctuation other than the apostrophe and the bar
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True
_MARK[[39, 124]] = False
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + (1 << 16))
        for name, step in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of the SplitMix64 generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of the rows ``first_row .. first_row + n_rows``.

    ``row`` counts from ``first_row``; ``start`` and ``end`` are positions in
    ``data``; ``bounds[i]`` is the first word of row i, with one more at the end.
    """

    first_row: int
    n_rows: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte data and row offsets of a text column; a null row is empty."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_chunks(offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``chunk_bytes``; a longer row is a run of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(n, max(end, row + 1))
        yield row, end
        row = end


def words_of(
    column: pa.Array, lower: bool = True, cut_marks: bool = False, space: np.ndarray = SPACE
) -> Iterator[Words]:
    """Words of a text column, a bounded run of rows at a time.

    ``lower`` hashes A-Z as a-z. ``cut_marks`` also cuts words where ASCII
    punctuation other than an apostrophe or a bar follows an ASCII letter.
    ``space`` marks the 256 byte values that separate words.
    """
    data, offsets = text_buffers(column)
    codes = _LOWER_CODES if lower else _CODES
    for first, last in row_chunks(offsets):
        low = int(offsets[first])
        part = data[low : int(offsets[last])]
        starts_of_rows = offsets[first : last + 1] - low
        is_space = space[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[starts_of_rows] = True
        if cut_marks:
            edge[1:-1] |= _LETTER[part[:-1]] & _MARK[part[1:]]
        before = np.ones(len(part), bool)
        before[1:] = is_space[:-1]
        start = np.flatnonzero(~is_space & (before | edge[:-1]))
        after = np.ones(len(part), bool)
        after[:-1] = is_space[1:]
        end = np.flatnonzero(~is_space & (after | edge[1:])) + 1
        up, down = _power_table(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=total[1:])
        hashed = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
        bounds = np.searchsorted(start, starts_of_rows)
        row = np.repeat(np.arange(last - first), np.diff(bounds))
        yield Words(first, last - first, part, start, end, row, bounds, hashed)
