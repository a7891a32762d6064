"""Finds documents that hold benchmark questions, re-worded ones included.

A text becomes a template: numbers, names and units turn into typed placeholders,
other words stay, in lower case and without punctuation. A name is a word inside a
sentence whose first letter alone is a capital. Since capitals may be lost or added,
there are two more forms: one in which names are plain words, and one in which a word
that begins a sentence is a name if it is one elsewhere in the text. Windows of
``WINDOW`` template words, in any form, are then matched by
hash. A match only counts if the filled-in values are consistent: two places that
hold the same value in the question hold the same value in the document, and two
different values stay different. A question with other numbers or names is
therefore found, while one that merely has the same shape is not.

The benchmark's windows are sent to all tasks, at most ``MAX_WINDOWS`` at a time;
a larger benchmark is matched in several passes.

Defined results: a question shorter than a window is one window of its own if it
has at least ``SHORTEST`` words; windows in which fewer than half the words are plain
ones are left out. A question that this leaves without a window, as a short one or one
made of numbers, is matched word for word; if it has fewer than ``SHORTEST_PHRASE``
words, only a text of just these words matches. Null texts match nothing;
repeated rows are matched alike; a null item_id is reported as null.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.llm.hash_index import HashIndex
from commentflow.llm.words import mix, words_of

WINDOW = 8
SHORTEST = 5
SHORTEST_PHRASE = 3
MAX_WINDOWS = 2_000_000
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds "
    "minute minutes hour hours day days week weeks month months year years meter meters metre metres "
    "kilometer kilometers kilometre kilometres cent cents dollar dollars euro euros percent degree degrees"
)
MATCHES = "array<struct<item_id: bigint, windows: int>>"

_SEPARATES = np.ones(256, bool)
_SEPARATES[48:58] = _SEPARATES[65:91] = _SEPARATES[97:123] = _SEPARATES[128:] = False
_ENDS = np.zeros(256, bool)  # bytes after which a sentence begins
_ENDS[[10, 33, 46, 58, 63]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
_BASE = 0xD6E8FEB86659FD93


def _unit_hashes() -> np.ndarray:
    return np.sort(next(words_of(pa.array([UNITS]), space=_SEPARATES)).hash)


@dataclass
class Template:
    """Template words of a run of rows: kind or hash, the value's hash, and the row."""

    first_row: int
    n_rows: int
    code: np.ndarray
    value: np.ndarray
    row: np.ndarray
    changed: np.ndarray | None = None  # words that differ from the first form

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each window of ``size`` words with enough plain ones.

        Later forms leave out the windows that are the same in the first.
        """
        n = len(self.code) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.full(n, size, np.uint64)
        for i in range(size):
            total += self.code[i : n + i] * np.uint64(pow(_BASE, i + 1, 2**64))
        plain = np.concatenate([[0], np.cumsum(self.code > _UNIT)])
        fits = (self.row[:n] == self.row[size - 1 :]) & (2 * (plain[size:] - plain[:-size]) >= size)
        if self.changed is not None:
            changed = np.concatenate([[0], np.cumsum(self.changed)])
            fits &= changed[size:] > changed[:-size]
        at = np.flatnonzero(fits)
        return at, mix(total[at])


def templates(column: pa.Array):
    """The templates of a text column in all forms, a bounded run of rows at a time."""
    units = _unit_hashes()
    for words in words_of(column, space=_SEPARATES):
        if not len(words.start):
            continue
        first = words.data[words.start]
        number = (first >= 48) & (first <= 57)
        ended = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
        begins = np.ones(len(first), bool)
        begins[1:] = (words.row[1:] != words.row[:-1]) | (ended[words.start[1:]] > ended[words.end[:-1]])
        second = words.data[np.minimum(words.start + 1, words.end - 1)]
        capital = (first >= 65) & (first <= 90) & ~((second >= 65) & (second <= 90))
        name = capital & ~begins
        in_row = mix(words.hash + words.row.astype(np.uint64) * np.uint64(_BASE))
        also_first = name | (capital & np.isin(in_row, in_row[name]))
        place = np.minimum(np.searchsorted(units, words.hash), len(units) - 1)
        after_number = np.concatenate([[False], number[:-1]])
        plain = np.where(after_number & (units[place] == words.hash), _UNIT, words.hash | np.uint64(4))
        plain = np.where(number, _NUMBER, plain)
        kept = ~(number & after_number)  # 3.5 and 12 are one number each
        value, row = words.hash[kept], words.row[kept]
        code = np.where(name, _NAME, plain)[kept]
        yield Template(words.first_row, words.n_rows, code, value, row)
        for other in (plain[kept], np.where(also_first, _NAME, plain)[kept]):
            yield Template(words.first_row, words.n_rows, other, value, row, other != code)


def wordings(column: pa.Array):
    """The words of a text column as they are, numbers and names included."""
    for words in words_of(column, space=_SEPARATES):
        yield Template(words.first_row, words.n_rows, words.hash | np.uint64(4), words.hash, words.row)


def _consistent(a: np.ndarray, b: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether values ``a`` and ``b`` (one row per match) repeat at the same slots."""
    good = np.ones(len(a), bool)
    for i in range(a.shape[1]):
        for j in range(i):
            both = slots[:, i] & slots[:, j]
            good &= ~both | ((a[:, i] == a[:, j]) == (b[:, i] == b[:, j]))
    return good


def _window_tables(parts: Iterable[Template], shortest: int) -> dict[int, tuple]:
    """By size, the windows of questions: index, bounds of equal hashes, question, values and slots."""
    found: dict[int, list] = {}
    for part in parts:
        length = np.bincount(part.row, minlength=part.n_rows)
        for size in range(shortest, WINDOW + 1):
            at, hashes = part.windows(size)
            own = np.ones(len(at), bool) if size == WINDOW else length[part.row[at]] == size
            at = at[own]
            span = at[:, None] + np.arange(size)
            found.setdefault(size, []).append(
                (hashes[own], part.first_row + part.row[at], part.value[span], part.code[span] <= _UNIT)
            )
    tables = {}
    for size, windows in found.items():
        hashes, item, value, slot = (np.concatenate(x) for x in zip(*windows, strict=True))
        if len(hashes):
            order = np.argsort(hashes, kind="stable")
            distinct, first = np.unique(hashes[order], return_index=True)
            index = HashIndex(len(distinct))
            index.add(distinct)
            tables[size] = (index, np.append(first, len(order)), item[order], value[order], slot[order])
    return tables


class Benchmark:
    """Windows of benchmark questions, looked up by hash."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None]) -> None:
        self.item_ids = item_ids
        self.tables = _window_tables(templates(pa.array(texts, pa.string())), SHORTEST)
        covered = {i for _, _, item, _, _ in self.tables.values() for i in item.tolist()}
        others = [None if i in covered else text for i, text in enumerate(texts)]
        self.phrases = _window_tables(wordings(pa.array(others, pa.string())), 1)

    def find(self, column: pa.Array) -> pa.Array:
        """For each text the questions found in it, with the number of matching windows."""
        hits = []
        for part, tables in chain(
            ((part, self.tables) for part in templates(column)),
            ((part, self.phrases) for part in (wordings(column) if self.phrases else ())),
        ):
            for size, (index, bounds, item, value, slot) in tables.items():
                at, hashes = part.windows(size)
                if size < SHORTEST_PHRASE:
                    alone = np.bincount(part.row, minlength=part.n_rows)[part.row[at]] == size
                    at, hashes = at[alone], hashes[alone]
                entry = index.find(hashes)
                at, entry = at[entry >= 0], entry[entry >= 0]
                n = bounds[entry + 1] - bounds[entry]
                match = np.arange(n.sum()) + np.repeat(bounds[entry] - np.cumsum(n) + n, n)
                at = np.repeat(at, n)
                own = part.value[at[:, None] + np.arange(size)]
                good = _consistent(own, value[match], slot[match])
                at = at[good]
                hits.append(np.stack([part.first_row + part.row[at], item[match[good]], at], 1))
        places = np.unique(np.concatenate([*hits, np.zeros((0, 3), np.int64)]), axis=0)
        pairs, n = np.unique(places[:, :2], axis=0, return_counts=True)
        ends = np.searchsorted(pairs[:, 0], np.arange(len(column) + 1)).astype(np.int32)
        items = pa.array([self.item_ids[i] for i in pairs[:, 1]], pa.int64())
        found = pa.StructArray.from_arrays([items, pa.array(n, pa.int32())], ["item_id", "windows"])
        return pa.ListArray.from_arrays(pa.array(ends), found)


def benchmark_matches(questions: DataFrame, text: str = "text") -> Column:
    """A column with the ``questions`` (item_id, text) found in ``text`` and their windows."""
    length = F.coalesce(F.sum(F.length("text")), F.lit(0))
    # A window begins at a word, has up to three forms, and a word takes two characters or more.
    blocks = 3 * questions.agg(length).first()[0] // (2 * MAX_WINDOWS) + 1
    dealt = questions.select(F.col("item_id").cast("long"), "text")
    found = []
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        rows = dealt.where(own).orderBy("item_id", "text").collect()
        part = Benchmark([r.item_id for r in rows], [r.text for r in rows])
        found.append(F.arrow_udf(part.find, MATCHES)(text))
    return F.concat(*found)
