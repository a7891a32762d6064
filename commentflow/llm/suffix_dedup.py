"""Removes every passage of ``length`` bytes or more that stands anywhere else in the corpus.

The texts come in batches. A batch gets an array of its suffixes: not of all, but of one in
about eighty bytes, chosen so that no repeated passage can lack one (see ``suffix_pieces``),
and in the order of a checksum of their first bytes, which puts equal beginnings side by
side as the order of the letters would. The arrays form a family of sorted tables, in which
two tables of equal size are merged into one of double size. A suffix is thus written about
log2(batches) times, however many batches come. Scanning the tables side by side gives the
beginnings that occur more than once, within a batch or across them.

Only the windows around those are looked at again. Where everything around two suffixes is
equal, all their windows are repeated. The others, at the edges of the copies, are compared
one by one by their checksums, and a window counts as repeated if its checksum occurs twice.
All counts combine before they are shuffled, so a passage that a third of all documents
share does not fill one task.

Defined results: null and short texts lose nothing; a row stored twice is a repetition of
itself; matches never go across rows; a cut may leave part of a letter's bytes, so the rest
is binary; an empty table gives an empty one. Passages are compared by 64-bit checksums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.suffix_pieces import MARK, Prints, marked_suffixes, parts
from commentflow.llm.words import text_buffers
from commentflow.operators.lookup import DEFAULT_BROADCAST_LIMIT_BYTES, lookup_join
from commentflow.session import drop_work_dir, new_work_dir

LENGTH = 400
BATCHES = 4
RUNS = 2000  # compared at a time
TEXT = ["id_key", "text_key"]  # equal for equal rows only
_SUFFIXES = "id_key bigint, text_key bigint, first bigint, last bigint, mark bigint, whole bigint"
_WINDOWS = "id_key bigint, text_key bigint, first bigint, alone boolean, prints array<bigint>"
_SPANS = "array<struct<start: bigint, length: bigint>>"


class SuffixLevels:
    """A family of sorted suffix tables under one working folder; equal-sized ones are merged."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.levels: list[tuple[int, str]] = []  # batches in the level, its table
        self._written = 0

    def _write(self, marks: DataFrame) -> str:
        path = f"{self.folder}/level-{self._written}"
        self._written += 1
        counted = marks.groupBy("mark").agg(F.sum("n").alias("n"))
        counted.sortWithinPartitions("mark").write.parquet(path)
        return path

    def _read(self, levels: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema("mark bigint, n bigint").parquet(*[path for _, path in levels])

    def add(self, suffixes: DataFrame) -> None:
        """Take in a batch of suffixes by their ``mark``."""
        self.levels.append((1, self._write(suffixes.select("mark", F.lit(1).alias("n")))))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            *rest, one, two = self.levels
            self.levels = [*rest, (one[0] + two[0], self._write(self._read([one, two])))]
            for _, path in (one, two):
                drop_work_dir(self.spark, path)

    def repeated(self) -> DataFrame:
        """The marks with which more than one suffix begins, in any level."""
        marks = self._read(self.levels)
        if len(self.levels) > 1:
            marks = marks.groupBy("mark").agg(F.sum("n").alias("n"))
        return marks.where("n > 1").select("mark")


def _suffix_table(texts: DataFrame, length: int) -> DataFrame:
    """The chosen suffixes of ``texts``, with the run of windows that each stands for."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(2), length):
                row, *numbers = marked_suffixes(part, length)
                keys = [batch.column(i).take(pa.array(row)) for i in range(2)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *map(pa.array, numbers)], [*TEXT, "first", "last", "mark", "whole"]
                )

    return texts.select(*TEXT, "text").mapInArrow(choose, _SUFFIXES)


def _with_places(texts: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with an array of ``places`` for each (two keys and the array).

    The texts stay where they are if the places, measured, are few enough to be sent to
    all tasks.
    """
    places = places.checkpoint()
    texts_found, found = places.agg(F.count("*"), F.coalesce(F.sum(F.size("places")), F.lit(0))).first()
    if 64 * texts_found + 32 * found <= DEFAULT_BROADCAST_LIMIT_BYTES:
        places = F.broadcast(places)
    return texts.join(places, TEXT, how)


def _merged(places: pa.Array) -> pa.Array:
    """Each row's stretches in order, those that touch joined; ``last`` becomes ``end``."""
    first, end = (x.to_numpy() for x in places.flatten().flatten())
    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    order = np.lexsort([first, row])
    # Rows lie one behind the other on one line, too far apart to touch.
    room = int(end.max(initial=0)) + 2
    first, end = first[order] + row * room, np.maximum.accumulate(end[order] + row * room)
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > end[:-1]
    last = np.append(new[1:], True)[: len(new)]
    row, first, end = row[new], (first - row * room)[new], (end - row * room)[last]
    counts = np.append(0, np.cumsum(np.bincount(row, minlength=len(places)))).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(first), pa.array(end - first)], ["start", "length"])
    return pa.ListArray.from_arrays(pa.array(counts), spans)


def _window_prints(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The checksum of every window of ``runs`` (first, last and a mark ``alone``), a row for each."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(2))
            listed = batch.column(3)
            every_row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
            every_first, every_last, alone = listed.flatten().flatten()
            every_first, every_last = every_first.to_numpy(), every_last.to_numpy()
            for i in range(0, len(every_row), RUNS):
                row, first, last = (x[i : i + RUNS] for x in (every_row, every_first, every_last))
                windows, size = last - first + 1, last - first + length
                begin = np.cumsum(size) - size  # of each run in a copy of just their bytes
                copy = np.arange(size.sum()) + np.repeat(offsets[row] + first - begin, size)
                start = np.arange(windows.sum()) + np.repeat(begin - np.cumsum(windows) + windows, windows)
                prints = Prints(data[copy]).of(start, start + length)
                ends = np.append(0, np.cumsum(windows)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(key).take(pa.array(row)) for key in range(2)),
                        pa.array(first),
                        alone.slice(i, RUNS),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(prints.view(np.int64))),
                    ],
                    [*TEXT, "first", "alone", "prints"],
                )

    # A row stored twice comes twice here, and all of its windows are indeed repeated.
    places = runs.groupBy(*TEXT).agg(F.collect_list(F.struct("first", "last", "alone")).alias("places"))
    wanted = _with_places(texts, places, "inner")
    return wanted.select(*TEXT, "text", "places").mapInArrow(compute, _WINDOWS)


def repeated_windows(texts: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """id_key, text_key, first and last of stretches of windows that cover all repeated passages.

    ``texts`` has the keys and the text; ``folder`` takes the tables in between.
    """
    spark = texts.sparkSession
    batch = F.pmod(F.xxhash64(*TEXT), F.lit(BATCHES)).alias("batch")
    _suffix_table(texts, length).select("*", batch).write.partitionBy("batch").parquet(f"{folder}/suffixes")
    suffixes = spark.read.schema(f"{_SUFFIXES}, batch int").parquet(f"{folder}/suffixes")
    levels = SuffixLevels(spark, folder)
    for number in range(BATCHES):
        levels.add(suffixes.where(F.col("batch") == number))

    again = levels.repeated().withColumn("again", F.lit(True))
    lookup_join(suffixes.drop("batch"), again, ["mark"]).where("again").drop("again").write.parquet(
        f"{folder}/candidates"
    )
    candidates = spark.read.parquet(f"{folder}/candidates")
    drop_work_dir(spark, f"{folder}/suffixes")
    # Of suffixes with equal surroundings, one stands for all.
    place = F.min(F.struct(*TEXT, "first", "last")).alias("place")
    alike = candidates.groupBy("mark", "whole").agg(F.count("*").alias("n"), place).checkpoint()
    entire = candidates.join(alike.where("n > 1").select("mark", "whole"), ["mark", "whole"], "left_semi")

    edges = alike.where("n = 1").select("mark").distinct()
    compared = alike.join(edges, "mark", "left_semi").select("place.*", (F.col("n") == 1).alias("alone"))
    run = F.monotonically_increasing_id().alias("run")
    _window_prints(texts, compared, length).select(run, "*").write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    twice = windows.select(F.explode("prints").alias("print")).groupBy("print").count().where("count > 1")
    # A run's windows all overlap: what the repeated ones cover is told by the first and last.
    found = (
        windows.where("alone")
        .select("run", F.posexplode("prints").alias("place", "print"))
        .join(twice.select("print"), "print", "left_semi")
        .groupBy("run")
        .agg(F.min("place").alias("least"), F.max("place").alias("most"))
    )
    single = windows.drop("prints").join(found, "run")
    covered = single.select(*TEXT, (F.col("first") + F.col("least")).alias("first"), F.expr("first + most").alias("last"))
    return entire.select(*TEXT, "first", "last").union(covered)


def _rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans."""
    data, offsets = text_buffers(texts)
    row = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy())
    start, length = (x.to_numpy() for x in spans.flatten().flatten())
    edge = np.zeros(len(data) + 1, np.int8)
    edge[offsets[row] + start] = 1
    edge[offsets[row] + start + length] -= 1  # one span never begins where another ends
    own = slice(offsets[0], offsets[-1])
    kept = data[own][np.cumsum(edge[:-1], dtype=np.int8)[own] == 0]
    removed = np.bincount(row, length, len(texts)).astype(np.int64)
    ends = np.append(0, np.cumsum(np.diff(offsets) - removed)).astype(np.int64)
    rest = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return rest.cast(pa.binary())


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and text of ``docs``, the removed ``spans`` (start and length) and the ``rest``, in bytes."""
    if length <= MARK:
        raise ValueError(f"a passage must be longer than {MARK} bytes")
    texts = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    )
    folder = new_work_dir(docs.sparkSession, "suffixes")
    found = repeated_windows(texts.select(*TEXT, "text"), folder, length).distinct()
    stretches = F.collect_list(F.struct("first", (F.col("last") + length).alias("end")))
    spans = found.groupBy(*TEXT).agg(stretches.alias("places"))
    merged = spans.select(*TEXT, F.arrow_udf(_merged, _SPANS)("places").alias("places"))
    return _with_places(texts, merged, "left").select(
        "doc_id",
        "text",
        F.coalesce("places", F.array().cast(_SPANS)).alias("spans"),
        F.when(F.col("places").isNull(), F.encode(F.coalesce("text", F.lit("")), "utf-8"))
        .otherwise(F.arrow_udf(_rest, "binary")("text", "places"))
        .alias("rest"),
    )
