"""Checksums of stretches of texts, and a sparse choice of suffixes, for whole Arrow columns.

A window is a stretch of ``length`` bytes. Its landmark is the place inside it whose next
``MARK`` bytes have the least checksum. Equal windows have their landmark at the same
place, whatever stands around them, and neighbouring windows mostly share one. The suffixes
that begin at landmarks therefore stand for all windows, at about one in eighty bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from commentflow.llm.words import mix, row_chunks, text_buffers

MARK = 240
PART_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(71).integers(1, 2**63, 256, dtype=np.uint64)


class Prints:
    """64-bit checksums of any stretches of ``data``, by prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        weights, self._undo = (
            np.cumprod(np.append(np.uint64(1), np.full(len(data), step, np.uint64)), dtype=np.uint64)
            for step in (_BASE, pow(_BASE, -1, 2**64))
        )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * weights[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._undo[start])


@dataclass
class Part:
    """Some whole rows of a column, or a part of one long row.

    ``start`` holds the place in ``data`` of each window that lies in one row, ``row`` its
    row number, and ``origin`` the place where each row of the column begins or would begin.
    """

    data: np.ndarray
    start: np.ndarray
    row: np.ndarray
    origin: np.ndarray


def parts(column: pa.Array, length: int) -> Iterator[Part]:
    """Cut a text column into parts of bounded size; each window lies in exactly one."""
    data, offsets = text_buffers(column)
    for first, last in row_chunks(offsets, PART_BYTES):
        low, high = int(offsets[first]), int(offsets[last])
        step = PART_BYTES if last == first + 1 else high - low + 1
        for begin in range(low, max(high - length, low) + 1, step):
            end = min(high, begin + step + length - 1)
            starts = np.maximum(offsets[first:last], begin)
            windows = np.maximum(np.minimum(offsets[first + 1 : last + 1], end) - starts - length + 1, 0)
            start = np.arange(windows.sum()) + np.repeat(starts - np.cumsum(windows) + windows, windows)
            row = np.repeat(np.arange(first, last), windows)
            yield Part(data[begin:end], start - begin, row, offsets - begin)


def _landmarks(prints: np.ndarray, width: int) -> np.ndarray:
    """For each place, that of the least of the next ``width`` numbers; of equals, the first."""
    n = len(prints) - width + 1
    bits = np.uint64(len(prints).bit_length())
    keys = prints >> bits << bits | np.arange(len(prints), dtype=np.uint64)
    keys = np.append(keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(keys, 1).ravel()
    back = np.minimum.accumulate(keys[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(back[:n], ahead[width - 1 : width - 1 + n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def marked_suffixes(part: Part, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one landmark: row, first, last, mark and whole.

    ``first`` and ``last`` are where the run's windows begin in their row. ``mark`` is the
    checksum of the landmark's bytes, ``whole`` that of everything the windows cover.
    """
    if not len(part.start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prints, places = Prints(part.data), np.arange(len(part.data) - MARK + 1)
    at = _landmarks(prints.of(places, places + MARK), length - MARK + 1)[part.start]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (part.row[1:] != part.row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    a, b, mark = part.start[first], part.start[last], at[first]
    # Where the landmark lies counts too: only runs of the same windows are equal.
    whole = mix(prints.of(a, b + length) + (((mark - a) << 32) | (b - a)).astype(np.uint64))
    row = part.row[first]
    begin = part.origin[row]
    marks = prints.of(mark, mark + MARK)
    return row, a - begin, b - begin, marks.view(np.int64), whole.view(np.int64)
