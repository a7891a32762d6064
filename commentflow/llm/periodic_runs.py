"""Finds stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that
holds at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words and can't be longer.

Periods are searched scale by scale. At scale B, for periods from B to 2B - 1, the text
is cut into blocks of B words. A run of such a period holds a whole block that occurs
again one period later. The sum of the squared differences between the block and every
place of the window behind it comes from one convolution, computed exactly with a
number-theoretic transform; where it is zero, the block occurs again. Each such
distance is a seed, which is extended to both sides as far as the words stay equal.
Blocks whose rarest word does not come again in time, and those inside a run that is
already known, are passed over: they can't give a new run.

The work on a text grows with n log(n) squared for n words, repetitive or not. Words are
compared by 64-bit hashes.

Defined results: null and empty texts have no runs and an empty collapsed text; a text
without runs keeps all its words; repeated rows are treated alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from commentflow.llm.words import Words, mix, words_of

MIN_REPEATS = 4
MIN_WORDS = 6
FOUND = (
    "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
)

# A prime whose field has roots of unity of every order up to 2**30.
PRIME = 3 * 2**30 + 1
GENERATOR = 5
_P = np.uint64(PRIME)
_MAX_CELLS = 1 << 20  # numbers transformed at a time
_CHECK_PRIMES = (2147483647, 2147483629)


def _power_row(base: int, n: int, prime: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo ``prime``."""
    row = np.ones(1, np.uint64)
    while len(row) < n:
        row = np.concatenate([row, row * np.uint64(pow(base, len(row), prime)) % np.uint64(prime)])
    return row[:n]


def _transform(rows: np.ndarray, inverse: bool) -> np.ndarray:
    """Number-theoretic transform of each row; the spectrum is in bit-reversed order."""
    n = rows.shape[1]
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    twiddles = _power_row(pow(root, -1, PRIME) if inverse else root, max(n // 2, 1), PRIME)
    sizes = [n >> i for i in range(n.bit_length() - 1)]
    for size in reversed(sizes) if inverse else sizes:
        parts = rows.reshape(len(rows), n // size, size)
        left, right = parts[:, :, : size // 2], parts[:, :, size // 2 :]
        turn = twiddles[:: n // size]
        if inverse:
            right = right * turn % _P
            rows = np.concatenate([(left + right) % _P, (left + _P - right) % _P], 2)
        else:
            rows = np.concatenate([(left + right) % _P, (left + _P - right) % _P * turn % _P], 2)
        rows = rows.reshape(len(rows), n)
    return rows * np.uint64(pow(n, -1, PRIME)) % _P if inverse else rows


def zero_mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block occurs in its window: a mask of the window's first B places.

    ``blocks`` has B columns and ``windows`` 2B; all numbers are below ``PRIME``.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, -np.arange(size)] = blocks
    products = _transform(_transform(turned, False) * _transform(windows, False) % _P, True)
    squares = np.zeros((len(windows), 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _P).sum(1, keepdims=True)
    around = squares[:, size : 2 * size] - squares[:, :size]
    return (own + around) % _P == 2 * products[:, :size] % _P


class _Stretches:
    """Tells how far two places of a sequence stay equal, by prefix checksums."""

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        self._tables = []
        for base, prime in zip((1000003, 998877), _CHECK_PRIMES, strict=True):
            powers = _power_row(base, self.n + 1, prime)
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(values % np.uint64(prime) * powers[:-1] % np.uint64(prime), out=sums[1:])
            self._tables.append((np.uint64(prime), powers, sums % np.uint64(prime)))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), bool)
        for prime, powers, sums in self._tables:
            one = (sums[a + length] + prime - sums[a]) % prime * powers[b - a] % prime
            same &= one == (sums[b + length] + prime - sums[b]) % prime
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many values from a and b (a < b) on, or before them, are equal in pairs."""
        low, high = np.zeros(len(a), np.int64), (self.n - b if forward else a).copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forward else middle
            same = self._equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(values: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``values``, in order.

    ``longest`` is the length of the longest part between two values that occur once.
    """
    n = len(values)
    _, kind, often = np.unique(values, return_inverse=True, return_counts=True)
    places = np.sort(kind * n + np.arange(n))  # each value's places in order
    residues = np.append(values % _P, np.zeros(1, np.uint64))
    stretches, runs = None, np.zeros((0, 3), np.int64)
    size = 1
    while MIN_REPEATS * size <= longest:
        starts = np.arange(0, n - 2 * size + 1, size)
        rare = often[kind[: len(starts) * size]].reshape(-1, size).argmin(1) + starts
        again = often[kind[rare]] > 1
        starts, rare = starts[again], rare[again]
        wanted = kind[rare] * n + rare + size
        later = places[np.minimum(np.searchsorted(places, wanted), n - 1)]
        starts = starts[(later >= wanted) & (later < wanted + size) & (later // n == kind[rare])]
        if len(runs) and len(starts):
            known_end = np.maximum.accumulate(runs[:, 1])  # runs are in order of their start
            before = np.searchsorted(runs[:, 0], starts, "right") - 1
            covered = (before >= 0) & (known_end[before] >= np.minimum(starts + 3 * size - 1, n))
            starts = starts[~covered]
        seeds = []
        step = max(1, _MAX_CELLS // (2 * size))
        for i in range(0, len(starts), step):
            some = starts[i : i + step, None]
            blocks = residues[some + np.arange(size)]
            windows = residues[np.minimum(some + size + np.arange(2 * size), n)]
            row, shift = np.nonzero(zero_mismatches(blocks, windows))
            seeds.append(np.stack([some[row, 0], some[row, 0] + size + shift], 1))
        seeds = np.concatenate([*seeds, np.zeros((0, 2), np.int64)])
        seeds = seeds[seeds[:, 1] < n]
        if len(seeds):
            stretches = stretches or _Stretches(values)
            a, b = seeds.T
            begin = a - stretches.reach(a, b, False)
            end = b + stretches.reach(a, b, True)
            long = end - begin >= np.maximum(MIN_WORDS, MIN_REPEATS * (b - a))
            found = np.concatenate([runs, np.stack([begin, end, b - a], 1)[long]])
            found = found[np.lexsort(found.T[::-1])]
            # A run is also found at multiples of its period; the least one stays.
            new = np.ones(len(found), bool)
            new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
            runs = found[new]
        size *= 2
    return runs


def _collapsed(part: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words joined by spaces: all bytes, and the length of each row."""
    row = part.row[kept]
    start, end = part.start[kept], part.end[kept].copy()
    followed = np.zeros(len(row), bool)
    followed[:-1] = row[1:] == row[:-1]
    data = part.data.copy()
    data[end[followed]] = 32  # white space follows a word that isn't its row's last
    end += followed
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    length = np.bincount(row, end - start, part.n_rows).astype(np.int64)
    return data[np.cumsum(edge[:-1]) > 0], length


def _find(column: pa.Array) -> pa.Array:
    """``FOUND`` for every text of an Arrow column."""
    counts, runs, data, lengths = [], [], [], []
    for part in words_of(column, lower=False):
        n = len(part.hash)
        # A value of its own behind each row keeps runs inside the rows.
        marks = mix(np.arange(1, part.n_rows + 1, dtype=np.uint64))
        values = np.insert(part.hash, part.bounds[1:], marks)
        size = np.diff(part.bounds)
        found = find_runs(values, int(size.max(initial=0)))
        row = np.searchsorted(part.bounds[1:] + np.arange(part.n_rows), found[:, 0], "right")
        begin, end = found[:, 0] - row, found[:, 1] - row
        drop = np.zeros(n + 1, np.int64)
        np.add.at(drop, begin + found[:, 2], 1)
        np.add.at(drop, end, -1)
        text, length = _collapsed(part, np.cumsum(drop[:n]) == 0)
        counts.append(np.bincount(row, minlength=part.n_rows))
        runs.append(np.stack([begin - part.bounds[row], end - begin, found[:, 2]], 1))
        data.append(text)
        lengths.append(length)
    ends = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
    fields = np.concatenate([*runs, np.zeros((0, 3), np.int64)]).T
    listed = pa.ListArray.from_arrays(
        pa.array(ends), pa.StructArray.from_arrays([*map(pa.array, fields)], ["start", "length", "period"])
    )
    offsets = np.concatenate([[0], *lengths]).cumsum().astype(np.int64)
    text = pa.Array.from_buffers(
        pa.large_string(),
        len(column),
        [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate([*data, np.zeros(0, np.uint8)]))],
    )
    return pa.StructArray.from_arrays([listed, text.cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column | str = "text") -> Column:
    """A struct with a text's ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` is in order of start and period; ``start`` counts words from 0. In
    ``collapsed``, words are joined by one space, and a word is left out if some run
    holds it after that run's first period.
    """
    return F.arrow_udf(_find, FOUND)(text)
