"""Scores texts with a Katz backoff model of word pairs, trained on part of the corpus.

A pair seen in training has its Good-Turing discounted frequency. The probability
that the discounts leave over goes to the unseen pairs, in proportion to the single
words' probabilities and scaled so that each context sums to one exactly.

All words and all pairs count. The ``CODED_WORDS`` most frequent words have short ids,
which only saves space: pairs of two such words travel as sorted arrays of 64-bit
numbers, dealt by their context into parts of about ``PART_PAIRS`` pairs, and are counted
and scored in the part where they lie. A context too frequent for one part is dealt by
both words. Pairs with any other word are rows of a Spark table, keyed by the words'
hashes. What both kinds say about a context is summed before its leftover probability
is worked out.

Each text is a run of words in lower case and an end mark, which is also the context
of the first word. The texts must come from a stored table, as it is read twice.
Defined results: a null text is an empty one; repeated rows are scored alike, and
each counts in training; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.llm.hash_index import HashIndex
from commentflow.llm.words import mix, words_of
from commentflow.session import checkpointed

CODED_WORDS = 1_000_000  # below 2 ** 20
PART_PAIRS = 500_000
LARGEST = 5  # counts up to this are discounted
END = np.uint64(0x5EED)  # stands for the end mark's hash
# Of a context: pairs with each count up to LARGEST, sum of higher counts, mass seen.
SUMS = [f"pairs_{r}" for r in range(1, LARGEST + 1)] + ["higher", "mass"]
_ID_BITS, _ROW_BITS = np.uint64(20), np.uint64(23)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, rows from there on) with the end marks put in."""
    for words in words_of(column):
        rows = np.arange(words.n_rows)
        yield (
            words.first_row,
            np.insert(words.hash, words.bounds[1:], END),
            np.insert(words.row, words.bounds[1:], rows),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [hashes for _, hashes, _ in _tokens(batch.column(0))]
        word, n = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(word, np.uint64).view(np.int64)), pa.array(np.asarray(n, np.int64))], ["word", "n"]
        )


class Vocabulary:
    """Ids and probabilities of single words. Id 0 is every word without an id of its own."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> None:
        self.word = np.concatenate([[np.uint64(0)], words])
        self.index = HashIndex(len(self.word))
        self.index.add(self.word)
        self.count = np.concatenate([[total - counts.sum()], counts])
        self.scale = total + 0.5 * (distinct + 1)
        p = (counts + 0.5) / self.scale
        self.p = np.concatenate([[max(1 - p.sum(), 0.5 / self.scale)], p])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(self.index.find(hashes), 0)


def _squeeze(numbers: np.ndarray) -> bytes:
    """Numbers, best sorted, as compressed differences, like bytes side by side."""
    steps = np.diff(numbers, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return len(numbers).to_bytes(8, "little") + pa.compress(steps.T.tobytes(), "zstd", asbytes=True)


def _restore(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    steps = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def discounts(n: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to LARGEST + 1; ``n[r]`` pairs occur r times.

    Where the counts of counts give no factor between 0 and 1, half a count is taken.
    """
    factor = np.ones(LARGEST + 2)
    tail = (LARGEST + 1) * n[LARGEST + 1] / max(n[1], 1)
    for r in range(1, LARGEST + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0
        factor[r] = turing if 0 < turing < 1 else 1 - 0.5 / r
    return factor


def _pairs(entries: np.ndarray):
    """Distinct pairs of a part: pair, training count, and each entry's pair."""
    pair, place = np.unique(entries >> (_ROW_BITS + np.uint64(1)), return_inverse=True)
    return pair, np.bincount(place, (entries & np.uint64(1)) == 0, len(pair)).astype(np.int64), place


def _context_sums(pair: np.ndarray, count: np.ndarray, words: Vocabulary):
    """Per context: its id and its ``SUMS``."""
    seen = count > 0
    pair, count = pair[seen], count[seen]
    context, first = np.unique(pair >> _ID_BITS, return_index=True)
    sums = np.zeros((len(context), LARGEST + 2))
    if len(context):
        for r in range(1, LARGEST + 1):
            sums[:, r - 1] = np.add.reduceat((count == r).astype(float), first)
        sums[:, LARGEST] = np.add.reduceat(np.where(count > LARGEST, count, 0).astype(float), first)
        second = (pair & np.uint64((1 << int(_ID_BITS)) - 1)).astype(np.int64)
        sums[:, LARGEST + 1] = np.add.reduceat(words.p[second], first)
    return context.astype(np.int64), sums


def _backoff(count: np.ndarray, sums: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """log10 of what scales single words' probabilities after contexts that occur ``count`` times."""
    taken = sums[:, : LARGEST + 1] @ np.append(factor[1 : LARGEST + 1] * np.arange(1, LARGEST + 1), 1)
    left = 1 - taken / (count + 0.5)
    return np.log10(left / np.maximum(1 - sums[:, LARGEST + 1], 1e-12))


def score_texts(docs: DataFrame, in_training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every text.

    ``in_training`` says which rows of ``docs`` (doc_id, text) the model learns from.
    base_score is the log10 probability by single words alone.
    """
    spark = docs.sparkSession
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), "text", in_training.alias("train")
    )
    counts = checkpointed(
        docs.where(in_training).select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least, size = 1, 0
    for n, words_with_n in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        size += words_with_n
        if size > CODED_WORDS:
            least = n + 1
            break
    frequent = counts.where(F.col("n") >= least).orderBy("word").toArrow()
    known = Vocabulary(
        frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy(), total, distinct
    )
    shared = spark.sparkContext.broadcast(known)
    parts = total // PART_PAIRS + 1
    hot = np.flatnonzero(known.count > total / (4 * parts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            for first, hashes, row in _tokens(batch.column(2)):
                ids, n = words.ids(hashes), int(row[-1]) + 1 if len(row) else 0
                own = ids > 0
                loose = ~(own & np.roll(own, 1))  # each row ends with the end mark
                ends = np.searchsorted(row[loose], np.arange(n + 1)).astype(np.int32)
                pairs = [pa.array(x[loose].view(np.int64)) for x in (np.roll(hashes, 1), hashes)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        batch.column(1).slice(first, n),
                        batch.column(3).slice(first, n),
                        pa.array(np.bincount(row, minlength=n)),
                        pa.array(np.bincount(row, own, n).astype(np.int64)),
                        pa.array(np.bincount(row, np.where(own, np.log10(words.p[ids]), 0), n)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(pairs, ["context", "word"])),
                    ],
                    ["row", "doc_id", "train", "n_tokens", "n_known", "base_score", "loose"],
                )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        is_hot = np.zeros(len(words.count), bool)
        is_hot[hot] = True
        for batch in batches:
            held_out = ~batch.column(3).to_numpy(zero_copy_only=False).astype(bool)
            entries, part = [], []
            for first, hashes, row in _tokens(batch.column(2)):
                second = words.ids(hashes).astype(np.uint64)
                before = np.roll(second, 1)
                coded = (before > 0) & (second > 0)
                before, second, row = before[coded], second[coded], row[coded]
                pair = before << _ID_BITS | second
                key = np.where(is_hot[before.astype(np.int64)], pair, before)
                part.append((mix(key + END) % np.uint64(parts)).astype(np.int32))
                number = (first + row).astype(np.uint64) << np.uint64(1) | held_out[first + row]
                entries.append(pair << (_ROW_BITS + np.uint64(1)) | number)
            if not entries:
                continue
            entries, part = np.concatenate(entries), np.concatenate(part)
            if not len(entries):
                continue
            order = np.lexsort((entries, part))
            entries, part = entries[order], part[order]
            names, begin = np.unique(part, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names),
                    pa.array(np.full(len(names), batch.column(0)[0].as_py())),
                    pa.array([_squeeze(x) for x in np.split(entries, begin[1:])], pa.binary()),
                ],
                ["part", "first_row", "entries"],
            )

    def count(table: pa.Table) -> pa.Table:
        words = shared.value
        blobs = table.column("entries").to_pylist()
        pair, n, _ = _pairs(np.concatenate([_restore(b) for b in blobs]))
        context, sums = _context_sums(pair, n, words)
        columns = np.vstack([context, sums.T]).reshape(-1).view(np.uint64)
        return pa.table(
            {
                "first_rows": pa.array([table.column("first_row").to_pylist()], pa.list_(pa.int64())),
                "entries": pa.array([blobs], pa.list_(pa.binary())),
                "repeats": pa.array([np.bincount(np.minimum(n, LARGEST + 2), minlength=LARGEST + 3).tolist()]),
                "contexts": pa.array([_squeeze(columns)], pa.binary()),
            }
        )

    def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            for data in batch.column(0).to_pylist():
                context, *sums = _restore(data).view(float).reshape(len(SUMS) + 1, -1)
                word = words.word[context.astype(np.int64)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), *map(pa.array, sums)], ["context", *SUMS])

    described = checkpointed(
        numbered.mapInArrow(
            describe,
            "row long, doc_id long, train boolean, n_tokens long, n_known long, base_score double, "
            "loose array<struct<context: bigint, word: bigint>>",
        )
    )
    counted = checkpointed(
        numbered.mapInArrow(deal, "part int, first_row long, entries binary")
        .groupBy("part")
        .applyInArrow(count, "first_rows array<long>, entries array<binary>, repeats array<long>, contexts binary")
    )
    loose = described.select("row", "train", F.inline("loose"))
    n, word_count = F.col("n"), F.col("word_count")
    pairs = checkpointed(
        loose.groupBy("context", "word")
        .agg(F.count_if("train").alias("n"))
        .join(counts.select("word", n.alias("word_count")), "word", "left")
        .select("context", "word", "n", F.coalesce(word_count, F.lit(0)).alias("word_count"))
    )
    repeats = np.zeros(LARGEST + 3)
    for r, some in (
        counted.select(F.posexplode("repeats").alias("r", "pairs"))
        .union(pairs.groupBy(F.least(n, F.lit(LARGEST + 2)).cast("int")).count())
        .groupBy("r")
        .agg(F.sum("pairs"))
        .collect()
    ):
        repeats[r] = some
    factor = discounts(repeats)

    p = (word_count + 0.5) / float(known.scale)
    loose_sums = [F.when(n == r, 1.0).otherwise(0.0) for r in range(1, LARGEST + 1)]
    loose_sums += [F.when(n > LARGEST, n.cast("double")).otherwise(0.0), p]
    times = sum((r * F.col(SUMS[r - 1]) for r in range(1, LARGEST + 1)), F.col("higher"))
    backoff = F.arrow_udf(
        lambda times, *sums: pa.array(_backoff(times.to_numpy(), np.stack([x.to_numpy() for x in sums], 1), factor)),
        "double",
    )
    contexts = checkpointed(
        counted.select("contexts")
        .mapInArrow(context_rows, ", ".join(["context long", *(f"{x} double" for x in SUMS)]))
        .union(pairs.where("n > 0").select("context", *loose_sums))
        .groupBy("context")
        .agg(*(F.sum(x).alias(x) for x in SUMS))
        .withColumn("times", times)
        .select("context", "times", backoff("times", *SUMS).alias("backoff"))
    )
    coded = contexts.where(F.col("times") >= least).toArrow()  # the words with ids
    of_coded = np.zeros(len(known.count))
    of_coded[known.ids(coded.column("context").to_numpy().view(np.uint64))] = coded.column("backoff").to_numpy()
    shared_backoff = spark.sparkContext.broadcast(of_coded)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, backoff = shared.value, shared_backoff.value
        result: dict[int, np.ndarray] = {}
        for batch in batches:
            for first_rows, blobs in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blobs = [_restore(b) for b in blobs.as_py()]
                entries = np.concatenate(blobs)
                pair, n, place = _pairs(entries)
                before = (pair >> _ID_BITS).astype(np.int64)
                second = (pair & np.uint64((1 << int(_ID_BITS)) - 1)).astype(np.int64)
                seen = factor[np.minimum(n, LARGEST + 1)] * n / (words.count[before] + 0.5)
                value = np.where(n > 0, np.log10(np.maximum(seen, 1e-300)), backoff[before] + np.log10(words.p[second]))
                row = (entries >> np.uint64(1) & np.uint64((1 << int(_ROW_BITS)) - 1)).astype(np.int64)
                ends = np.cumsum([len(b) for b in blobs])
                for first, low, high in zip(first_rows, [0, *ends[:-1]], ends, strict=True):
                    total = np.bincount(row[low:high], value[place[low:high]])
                    old = result.get(first, np.zeros(0))
                    longer, shorter = (total, old) if len(total) > len(old) else (old, total)
                    longer[: len(shorter)] += shorter
                    result[first] = longer
        for first, total in result.items():
            row = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first]), pa.array([row.astype("<i4").tobytes()]), pa.array([total[row].tobytes()])],
                ["first_row", "rows", "pairs"],
            )

    def add_up(table: pa.Table) -> pa.Table:
        rows, values = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("rows", "<i4"), ("pairs", float)))
        total = np.bincount(rows, values)
        row = np.flatnonzero(total)
        return pa.table({"row": table.column("first_row")[0].as_py() + row, "pairs": total[row]})

    # A run of texts has one row per task here, which holds only the texts that the task met.
    partial = counted.select("first_rows", "entries").mapInArrow(score, "first_row long, rows binary, pairs binary")
    scored = partial.groupBy("first_row").applyInArrow(add_up, "row long, pairs double")
    # Pairs with a word that has no id. A context never seen leaves all to single words.
    zero, log_p = F.lit(0.0), F.log10(p)
    share = F.get(F.array(*map(F.lit, factor.tolist())), F.least(n, F.lit(LARGEST + 1)).cast("int"))
    valued = pairs.join(contexts, "context", "left").select(
        "context",
        "word",
        F.when((word_count > 0) & (word_count < least), 1).otherwise(0).alias("known"),
        F.when(word_count < least, log_p).otherwise(zero).alias("base"),
        F.when(n > 0, F.log10(share * n / (F.col("times") + 0.5)))
        .otherwise(F.coalesce("backoff", zero) + log_p)
        .alias("pairs"),
    )
    extra = (
        loose.join(valued, ["context", "word"])
        .select("row", "known", "base", "pairs")
        .union(scored.select("row", F.lit(0), zero, "pairs"))
        .groupBy("row")
        .agg(F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("pairs").alias("pairs"))
    )
    return described.drop("loose", "train").join(extra, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        F.coalesce("pairs", zero).alias("score"),
    )
