"""A growing map from 64-bit hashes to row numbers, looked up a whole array at a time."""

from __future__ import annotations

import numpy as np


class HashIndex:
    """Open addressing over numpy arrays: ``find`` gives -1 for an unknown hash."""

    def __init__(self, expected: int = 1 << 16) -> None:
        self.size = 0
        self._allocate(1 << max(10, int(2 * expected - 1).bit_length()))

    def _allocate(self, slots: int) -> None:
        self._keys = np.zeros(slots, np.uint64)
        self._rows = np.full(slots, -1, np.int32)
        self._mask = np.uint64(slots - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes & self._mask).astype(np.int64)
        rows = self._rows[slot]
        open_ = np.flatnonzero((rows >= 0) & (self._keys[slot] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & int(self._mask)
            at = slot[open_]
            rows[open_] = self._rows[at]
            open_ = open_[(rows[open_] >= 0) & (self._keys[at] != hashes[open_])]
        return rows

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Number new, distinct hashes from ``size`` on; returns their numbers."""
        rows = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        if 2 * (self.size + len(hashes)) > len(self._keys):
            used = self._rows >= 0
            keys, old = self._keys[used], self._rows[used]
            self._allocate(1 << int(4 * (self.size + len(hashes))).bit_length())
            self._place(keys, old)
        self._place(hashes, rows)
        self.size += len(hashes)
        return rows

    def _place(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        slot = (hashes & self._mask).astype(np.int64)
        while len(hashes):
            free = self._rows[slot] < 0
            self._rows[slot[free]] = rows[free]  # of equal slots, one row stays
            self._keys[slot[free]] = hashes[free]
            left = self._rows[slot] != rows
            self._keys[slot[~left]] = hashes[~left]
            hashes, rows, slot = hashes[left], rows[left], slot[left]
            slot = (slot + 1) & int(self._mask)
