"""Groups the spelling variants of a corpus' words around their usual forms.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Comparing all words is out of the question, and so is shuffling every possible edit of
every word: there are hundreds for each. The vocabulary is therefore first put into
Bloom filters, one for each word length, which every task receives. A task generates the
edits of its words as numbers, letter by letter from running hashes, and probes them.
Only an edit that a filter knows is written out as a word and shuffled to the vocabulary,
where an exact join drops the filters' false positives. Since nearness is mutual,
deletions stand for insertions too, and of two letters only the lesser is replaced.

The filters take at most ``MAX_BLOCKS`` blocks of 8 bytes together. A vocabulary beyond
that still gives the same result, with more false positives on the way.

A word's form is its most frequent near word, if that occurs ``RATIO`` times as often or
more. Its root is where the forms lead in the end.

Defined results: null and empty texts have no words; repeated rows count again; of equally
frequent near words, the first in code-point order is the form; a word without a form is
its own root; an empty corpus gives an empty table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.words import mix
from commentflow.session import checkpointed

MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
MAX_BLOCKS = 1 << 23
WORDS_PER_BLOCK = 4
BITS = 5  # set in a block for each word
MAX_DISTINCT = 200_000  # words a task counts before it hands the counts on
_CELLS = 1 << 19  # edits probed at a time

_LETTERS = re.compile("[a-zÀ-ÿ]+")
_BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the runs of Latin letters in ``docs.text``, A-Z taken as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            arrays = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # bytes.lower changes A-Z only.
                counts.update(_LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > MAX_DISTINCT:
                    yield rows()
                    counts.clear()
        yield rows()

    parts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)), dtype=np.uint64)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Running hashes: column i covers the first i letters."""
    terms = mix(codes.astype(np.uint64)) * _powers(codes.shape[1])[:-1]
    return np.concatenate([np.zeros((len(codes), 1), np.uint64), np.cumsum(terms, 1, np.uint64)], 1)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word and the scrambled hash that picks its bits."""
    mixed = mix(hashes)
    return (mixed & np.uint64(blocks - 1)).astype(np.int64), mixed


def _bit(mixed: np.ndarray, i: int) -> np.ndarray:
    return np.uint64(1) << ((mixed >> np.uint64(34 + 6 * i)) & np.uint64(63))


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _bloom_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """One blocked Bloom filter for each word length, as an array of 64-bit blocks."""
    per_length = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n"))
    sizes = {row.length: row.n for row in per_length.collect()}
    per_block = max(WORDS_PER_BLOCK, 2 * sum(sizes.values()) / MAX_BLOCKS)
    blocks = {length: 1 << max(0, math.ceil(math.log2(n / per_block))) for length, n in sizes.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, own in _by_length(words):
                hashes = _hashes(_codes([words[i] for i in own]))[:, -1]
                block, mixed = _places(hashes, blocks[length])
                bits = np.bitwise_or.reduce([_bit(mixed, i) for i in range(BITS)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), length)), pa.array(block), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"],
                )

    marks = vocabulary.select("word").mapInArrow(place, "length bigint, block bigint, bits bigint")
    merged = marks.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (merged.column(i).to_numpy() for i in range(3))
    filters = {}
    for size, n in blocks.items():
        filters[size] = np.zeros(n, np.uint64)
        own = length == size
        filters[size][block[own]] = bits[own].view(np.uint64)
    return filters


def _known(filters: dict[int, np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    """Places of ``hashes`` (flat) that the filter of this length knows."""
    if length not in filters:
        return np.zeros(0, np.int64)
    block, mixed = _places(hashes, len(filters[length]))
    found = filters[length][block]
    left = np.flatnonzero(found & _bit(mixed, 0))
    for i in range(1, BITS):
        left = left[(found[left] & _bit(mixed[left], i)) != 0]
    return left


def _edits(
    words: list[str], length: int, letters: np.ndarray, filters: dict[int, np.ndarray]
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Deletions and replacements of equally long words that the filters know.

    Gives numbers of words and their edited forms. Of equal neighbouring letters only the
    last is deleted, so no form of a word comes twice.
    """
    codes = _codes(words)
    running, powers = _hashes(codes), _powers(length)
    total = running[:, -1:]
    shorter = running[:, :-1] + (total - running[:, 1:]) * np.uint64(pow(_BASE, -1, 2**64))
    at = _known(filters, length - 1, shorter.ravel())
    row, place = np.divmod(at, length)
    last = (place == length - 1) | (codes[row, place] != codes[row, np.minimum(place + 1, length - 1)])
    row, place = row[last], place[last]
    yield row, [words[r][:p] + words[r][p + 1 :] for r, p in zip(row.tolist(), place.tolist(), strict=True)]
    values = mix(letters.astype(np.uint64))
    for place in range(length):
        higher = letters > codes[:, place, None]
        row, letter = np.nonzero(higher)
        change = (values[letter] - mix(codes[row, place].astype(np.uint64))) * powers[place]
        at = _known(filters, length, total[row, 0] + change)
        row, new = row[at], letters[letter[at]].tolist()
        yield row, [
            words[r][:place] + chr(c) + words[r][place + 1 :] for r, c in zip(row.tolist(), new, strict=True)
        ]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, both ways: word, near and near_n, the count of ``near``.

    ``vocabulary`` has distinct words and their counts n.
    """
    spark = vocabulary.sparkSession
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    letters = np.array(sorted({ord(r.letter) for r in used if r.letter}), np.uint32)
    filters = spark.sparkContext.broadcast(_bloom_filters(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1)
            for length, own in _by_length(words):
                step = max(1, _CELLS // max(length, len(letters)))
                for i in range(0, len(own), step):
                    some = own[i : i + step]
                    for row, edited in _edits([words[j] for j in some], length, letters, filters.value):
                        source = pa.array(some[row])
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(source), counts.take(source), pa.array(edited, pa.string())],
                            ["word", "n", "near"],
                        )

    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = vocabulary.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")
    one_way = found.join(known, "near")
    other_way = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return one_way.select(F.inline(F.array(F.struct("word", "near", "near_n"), other_way)))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) for every word that has a form.

    Counts grow by ``RATIO`` at each step, which bounds the length of a chain; each round
    doubles the steps taken.
    """
    steps = math.log(max(most / MIN_COUNT, RATIO), RATIO)
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        )
    return roots


def spelling_variants(counts: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root of the words worth grouping.

    ``counts`` is a table of distinct words and their counts. Words of fewer than
    ``MIN_LETTERS`` letters or ``MIN_COUNT`` occurrences are left out.
    """
    enough = (F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)
    vocabulary = checkpointed(counts.where(enough).select("word", "n"))
    # The least pair of (-count, word) is the most frequent near word.
    first = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    frequent = -F.col("first.minus_n") >= RATIO * F.col("n")
    formed = checkpointed(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("first.near")).alias("form"),
            F.when(frequent, -F.col("first.minus_n")).alias("form_n"),
        )
    )
    most = formed.agg(F.max("form_n")).first()[0] or 0
    roots = _roots(formed.where("form IS NOT NULL"), most)
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
