"""Packs tokenized documents into training windows of a fixed length.

A document longer than a window is first cut into full windows. What is left of
each document is placed by best fit, longest piece first: a segment tree over
the remaining capacities finds the tightest open window that still has room.

Only the lengths matter to that choice, so the plan is made from the number of
pieces of each length (at most ``window`` numbers, whatever the corpus holds) and
says where the first, second, ... piece of a length goes. Spark numbers the
pieces of each length and looks their places up.

Defined results: a null text is an empty document, which is its end id alone; a
repeated row is packed as often as it occurs; an empty table gives no pieces;
columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.llm.tokens import word_tokenizer
from commentflow.session import checkpointed

PIECES = "doc_id long, doc_tokens long, start long, length long, run_start long, ids binary"
PLACES = (
    "place_length long, first_rank long, last_rank long, "
    "first_sequence long, per_sequence long, first_offset long"
)


class CapacityTree:
    """A segment tree over capacities 0 to ``top``: which of them have open windows."""

    def __init__(self, top: int) -> None:
        self._leaves = 1 << top.bit_length()
        self._any = [False] * (2 * self._leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self._leaves
        self._any[node] = is_open
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least marked capacity of ``length`` or more."""
        node = length + self._leaves
        while not self._any[node]:
            while node % 2:  # a right child: all after it lies beyond its parent
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of this level
                return None
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._leaves


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, ...]]:
    """Best-fit-decreasing places for ``counts[length]`` pieces of each length.

    A place (length, first, last, sequence, per, offset) says: of the pieces of
    this length, number r from first to last goes to window
    ``sequence + (r - first) // per`` at ``offset + (r - first) % per * length``.
    """
    places = []
    tree = CapacityTree(window)
    open_runs: dict[int, list[tuple[int, int]]] = {}  # capacity: runs (first window, how many)
    made = 0

    def leave(capacity: int, first: int, n: int) -> None:
        if capacity and n:
            open_runs.setdefault(capacity, []).append((first, n))
            tree.mark(capacity, True)

    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity = window
                first, n = made, -(-left // (window // length))
                made += n
            else:
                first, n = open_runs[capacity].pop()
                tree.mark(capacity, bool(open_runs[capacity]))
            per = capacity // length  # the tightest window stays the one just used
            full = min(n, left // per)
            if full:
                places.append((length, rank, rank + full * per - 1, first, per, window - capacity))
                leave(capacity - per * length, first, full)
                rank, left = rank + full * per, left - full * per
            if full < n and 0 < left < per:
                at = first + full
                places.append((length, rank, rank + left - 1, at, per, window - capacity))
                leave(capacity - left * length, at, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(capacity, first + full, n - full)
    return places


def token_pieces(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_bytes: int = 4
) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text), each document ended by ``end_id`` and cut.

    ``tokenizer`` is the content of a tokenizer file. One row per piece:
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = 0
        with word_tokenizer(tokenizer) as encoder:
            for batch in batches:
                doc_ids = batch.column(0)
                for first, ids, bounds in encoder.encode(batch.column(1)):
                    rows = np.arange(len(bounds) - 1)
                    ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{id_bytes}")
                    begin = bounds[:-1] + rows
                    tokens = np.diff(bounds) + 1
                    pieces = -(-tokens // window)
                    row = np.repeat(rows, pieces)
                    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                    start = nth * window
                    length = np.minimum(window, tokens[row] - start)
                    # The pieces lie one behind the other in ids.
                    ends = np.concatenate([begin[:1], begin[row] + start + length]) * id_bytes
                    data = pa.Array.from_buffers(
                        pa.large_binary(),
                        len(row),
                        [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)],
                    ).cast(pa.binary())
                    numbers = tokens[row], start, length, run + begin[row] + start
                    run += len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(pa.array(row + first)), *map(pa.array, numbers), data],
                        ["doc_id", "doc_tokens", "start", "length", "run_start", "ids"],
                    )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` (any rows with a ``length`` of 1 to ``window``) with sequence_id and offset.

    The pieces are saved once under the checkpoint folder, since they are read
    three times. Numbers within a length are given per saved partition and then
    shifted, so a frequent length is not gathered in one task.
    """
    saved = checkpointed(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    blocked = saved.withColumn("_block", F.shiftright("_piece", 33))
    counts = blocked.groupBy("_block", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_block")
    shifts = counts.select(
        F.col("_block").alias("_in_block"),
        F.col("length").alias("_of_length"),
        (F.sum("_n").over(before) - F.col("_n")).alias("_shift"),
    )
    totals = counts.groupBy("length").agg(F.sum("_n")).collect()  # one row per length
    places = pieces.sparkSession.createDataFrame(
        plan_windows({r[0]: r[1] for r in totals}, window), PLACES
    )
    within = Window.partitionBy("_block", "length").orderBy("_piece")
    ranked = (
        blocked.withColumn("_rank", F.row_number().over(within) - 1)
        .join(shifts, (F.col("_block") == F.col("_in_block")) & (F.col("length") == F.col("_of_length")))
        .withColumn("_rank", F.col("_rank") + F.col("_shift"))
    )
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(places),
        (F.col("length") == F.col("place_length"))
        & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The windows themselves: sequence_id, ids in order, and the pieces they hold."""
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("parts"))
        .select(
            "sequence_id",
            F.expr("aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))").alias("ids"),
            F.expr("transform(parts, p -> struct(p.doc_id, p.start, p.length))").alias("pieces"),
        )
    )
