"""Finds groups of near-duplicate documents by SuperMinHash signatures.

Two documents are linked when the Jaccard similarity of their word shingle sets
reaches a threshold; a group is whatever hangs together by links.

1. Documents with equal sets become one (they are linked, and share all links).
2. Each set gets a SuperMinHash signature: per element, one random permutation
   supplies the ranks of all positions, which lowers the variance against
   independent hashes, and a set stops as soon as no later rank can lower any
   position.
3. Signatures are cut into bands; sets that share a band are candidates. With 32
   bands of 6 positions, two sets at similarity 0.85 miss each other with a
   probability of 3 in 10**7, at 0.8 with 6 in 10**5.
4. Candidates that hang together are compared on their full sets, in blocks of a
   bounded size. A candidate group beyond one block is compared block against
   block. Each comparison walks from set to linked set and gives one row per set,
   not one per pair.
5. Union-find over those rows names each group by its least doc_id.

Defined results: a document with fewer words than a shingle has its whole
sequence as the one element; one without words is linked with nothing; rows that
repeat a doc_id share its group; a row without doc_id stays alone; columns other
than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.components import connected_components
from commentflow.llm.words import mix, words_of
from commentflow.session import checkpointed

BANDS, ROWS = 32, 6
POSITIONS = BANDS * ROWS
BLOCK_SETS = 1500

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, elements, bounds) of runs of rows: each row's distinct shingles, sorted."""
    for words in words_of(column):
        count = np.diff(words.bounds)
        h = words.hash
        shingles = np.zeros(len(h), np.uint64)
        short = np.minimum(count, size)[words.row]  # words in this row's shingles
        at = np.arange(len(h))
        for i in range(size):
            use = np.flatnonzero((short > i) & (at + i < words.bounds[words.row + 1]))
            shingles[use] = mix(shingles[use] + h[use + i] + np.uint64(i))
        whole = at + short <= words.bounds[words.row + 1]
        kept, row = shingles[whole], words.row[whole]
        bounds = np.searchsorted(row, np.arange(words.n_rows + 1))
        sets = [np.unique(kept[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
        yield words.first_row, np.concatenate([*sets, np.zeros(0, np.uint64)]), ends


def signatures(elements: np.ndarray, bounds: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """SuperMinHash of each set; row i covers ``elements[bounds[i]:bounds[i + 1]]``.

    In step j, element x draws a rank with whole part j for the j-th position of
    its own permutation. A set whose every position has a rank below j + 1 is done.
    """
    n = len(bounds) - 1
    least = np.full((n, positions), np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(n), np.diff(bounds))
    order = None
    for j in range(positions):
        drawn = mix(elements + _step(j + 1))
        other = j + ((drawn & _LOW) * np.uint64(positions - j) >> _32).astype(np.int64)
        if order is None:
            place = other
        else:
            at = np.arange(len(elements))
            place = order[at, other].astype(np.int64)
            order[at, other] = order[:, j]
        rank = (drawn >> _32) | np.uint64(j << 32)
        np.minimum.at(least.reshape(-1), row * positions + place, rank)
        open_rows = np.unique(row)
        open_rows = open_rows[least[open_rows].max(axis=1) >= np.uint64((j + 1) << 32)]
        if not len(open_rows):
            break
        is_open = np.zeros(n, bool)
        is_open[open_rows] = True
        left = is_open[row]
        if not left.all():
            elements, row, other = elements[left], row[left], other[left]
            order = order if order is None else order[left]
        if order is None:
            order = np.tile(np.arange(positions, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), other] = 0
    return least


def _step(n: int) -> np.uint64:
    return np.uint64(int(_STEP) * n % 2**64)


def _band_keys(least: np.ndarray) -> np.ndarray:
    bands = least.reshape(len(least), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        key = mix(key * _STEP + bands[:, :, i])
    return key


def document_sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and the keys of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, elements, bounds in shingle_sets(batch.column(1), shingle):
                size = np.diff(bounds)
                some = np.flatnonzero(size)
                total = np.zeros((2, len(elements) + 1), np.uint64)
                np.cumsum(mix(elements), out=total[0, 1:])
                np.cumsum(mix(elements + _STEP), out=total[1, 1:])
                set_hash = total[:, bounds[1:]] - total[:, bounds[:-1]]
                least = signatures(elements, np.append(bounds[some], bounds[-1]))
                ends = np.zeros(len(size) + 1, np.int32)
                ends[1:] = np.cumsum(np.where(size > 0, BANDS, 0))
                keys = _band_keys(least).reshape(-1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(size)),
                        pa.array(size),
                        pa.array(set_hash[0].view(np.int64)),
                        pa.array(set_hash[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                    ],
                    ["doc_id", "n_shingles", "hash_a", "hash_b", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, hash_a long, hash_b long, bands array<long>"
    )


def group_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least id that it reaches over links among ``sets``."""
    order = np.argsort(ids, kind="stable")
    size = np.array([len(s) for s in sets], np.int64)
    elements, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    by_code = np.argsort(code, kind="stable")
    holders = owner[by_code]
    begin = np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(elements)))])
    code_bounds = np.concatenate([[0], np.cumsum(size)])
    label = np.full(len(sets), -1, np.int64)
    for root in order:
        if label[root] >= 0:
            continue
        label[root], frontier = ids[root], [root]
        while frontier:
            one = frontier.pop()
            own = code[code_bounds[one] : code_bounds[one + 1]]
            low, n = begin[own], begin[own + 1] - begin[own]
            low, n = low[n > 1], n[n > 1]
            if not len(n):
                continue
            at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            common = np.bincount(holders[at], minlength=len(sets))
            linked = 100 * common >= percent * (size + size[one] - common)
            new = np.flatnonzero(linked & (label < 0))
            label[new] = ids[root]
            frontier.extend(new.tolist())
    return label


def _comparisons(candidates: DataFrame) -> DataFrame:
    """(doc_id, task) for each comparison that a candidate takes part in.

    Small candidate groups share tasks of about BLOCK_SETS sets. A larger group is
    cut into blocks, and each pair of blocks is a task.
    """
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    shared = max(1, -(-total // BLOCK_SETS))
    half = max(1, BLOCK_SETS // 2)
    blocks = F.ceil(F.col("n") / half)
    own = F.pmod(F.xxhash64("node"), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(
            F.col("component").alias("a"), F.least(own, other).alias("b"), F.greatest(own, other).alias("c")
        ),
    )
    # A block meets itself within every task that holds it, so (i, i) is left out.
    pairs = F.filter(pairs, lambda p: p.b != p.c)
    bundle = F.array(
        F.struct(
            F.pmod(F.xxhash64("component"), F.lit(shared)).alias("a"),
            F.lit(-1).cast("long").alias("b"),
            F.lit(-1).cast("long").alias("c"),
        )
    )
    task = F.explode(F.when(F.col("n") > BLOCK_SETS, pairs).otherwise(bundle))
    return candidates.join(sizes, "component").select(F.col("node").alias("doc_id"), task.alias("task"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked when 100 * common shingles >= percent * shingles of both.
    """
    sketches = checkpointed(document_sketches(docs, shingle))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = checkpointed(
        filled.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first_id"))
    )
    firsts = filled.join(
        classes.select(F.col("first_id").alias("doc_id"), "hash_a", "hash_b"),
        ["doc_id", "hash_a", "hash_b"],
    )
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    shared = banded.join(hubs.where("hub < last"), "band").select("doc_id", "hub")
    candidates = checkpointed(connected_components(shared))

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, bounds in shingle_sets(batch.column(1), shingle):
                data = pa.Array.from_buffers(
                    pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 8), pa.py_buffer(found)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(data)), data.cast(pa.binary())],
                    ["doc_id", "elements"],
                )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(b.as_buffer(), np.uint64) for b in table.column("elements")]
        return pa.table({"doc_id": ids, "linked_id": group_sets(ids, sets, percent)})

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        candidates.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    sets = texts.mapInArrow(elements, "doc_id long, elements binary")
    links = (
        sets.join(_comparisons(candidates), "doc_id")
        .groupBy("task")
        .applyInArrow(compare, "doc_id long, linked_id long")
    )
    groups = connected_components(links)
    named = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "hash_a", "hash_b", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        sketches.drop("bands")
        .join(named, ["hash_a", "hash_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )
