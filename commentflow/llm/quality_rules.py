"""Quality rules: simple text statistics, then a comparison of n-gram models.

The second rule asks whether a document looks more like trusted text or like the
raw corpus. Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted, one from trusted documents and one
from all documents. A document's score is the mean log ratio of the two over its
words and pairs, so length does not matter, and a fixed threshold decides.

Everything runs as built-in expressions. Per document, repeated three-word
windows are found by sorting one number per window that holds its hash and its
position; the hash keeps 64 bits less those that the position needs.

Defined results: a null text is an empty one; it has no words, fails the base
rules and scores 0. Repeated rows are judged alike. An empty table gives no rows.
Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.operators.lookup import lookup_join

BUCKETS = 1 << 14

_WORDS = r"array_remove(split(coalesce(text, ''), '[ \\t-\\r]+'), '')"


def _hashed_words(docs: DataFrame) -> DataFrame:
    """doc_id, text, words and their hashes h."""
    return docs.select(F.col("doc_id").cast("long"), "text").selectExpr(
        "doc_id", "text", f"transform({_WORDS}, w -> xxhash64(w)) AS h"
    )


def _buckets(buckets: int) -> str:
    """The bucket of every word and of every pair of neighbours in ``h``."""
    return (
        f"concat(transform(h, x -> int(pmod(x, {buckets}))), "
        f"transform(slice(h, 2, size(h)), (x, i) -> int(pmod(xxhash64(x, h[i]), {buckets}))))"
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: its word hashes ``h``, word and line counts, and repeated words."""
    counted = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counted = counted.selectExpr(
        "doc_id", "text", f"{_WORDS} AS words", r"split(text, '\n') AS lines"
    ).selectExpr(
        "doc_id",
        "transform(words, w -> xxhash64(w)) AS h",
        "bigint(size(words)) AS n_words",
        "bigint(char_length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        r"filter(lines, x -> x RLIKE '[^ \\t-\\r]') AS lines",
    )
    # Numbers that hold a window's hash above and its position in the low bits.
    windows = counted.selectExpr(
        "doc_id", "h", "n_words", "word_chars", "n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "int(length(bin(n_words))) AS bits",
    ).selectExpr(
        "*",
        "sort_array(transform(slice(h, 3, size(h)), "
        "(x, i) -> shiftleft(xxhash64(x, h[i], h[i + 1]), bits) | i)) AS windows",
    )
    repeated = windows.selectExpr(
        "*",
        "array_sort(transform(filter(windows, (x, i) -> "
        "shiftright(x, bits) = shiftright(get(windows, i - 1), bits) "
        "OR shiftright(x, bits) = shiftright(get(windows, i + 1), bits)), "
        "x -> x & (shiftleft(1L, bits) - 1))) AS places",
    )
    return repeated.selectExpr(
        "doc_id", "h", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "aggregate(transform(places, (p, i) -> least(3L, p - coalesce(get(places, i - 1), -3L))), "
        "0L, (n, x) -> n + x) AS n_repeat_words",
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """How many words and pairs of ``docs`` fall into each bucket, with one added."""
    counts = (
        _hashed_words(docs)
        .selectExpr(f"explode({_buckets(buckets)}) AS bucket")
        .groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .collect()  # at most one row per bucket
    )
    found = [1] * buckets
    for row in counts:
        found[row.bucket] += row.n
    return found


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id and text of the documents that ``trusted`` names.

    The trusted ids, measured, are sent to all tasks if they are few enough, so that no text
    is shuffled.
    """
    named = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return lookup_join(texts, named.withColumn("trusted", F.lit(True)), ["doc_id"]).where("trusted").drop("trusted")


def bucket_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(p_trusted / p_raw) for each bucket, both with one added to every count.

    The raw counts cover all of ``docs``, the trusted ones all of those that ``trusted`` names.
    """
    raw, kept = _bucket_counts(docs, buckets), _bucket_counts(trusted_texts(docs, trusted), buckets)
    level = math.log(sum(raw) / sum(kept))
    return [round(math.log(k / r) + level, 6) for k, r in zip(kept, raw, strict=True)]


def judge(docs: DataFrame, log_ratios: list[float], threshold: float) -> DataFrame:
    """Statistics, base rules, score and verdict of every document."""
    buckets = len(log_ratios)
    table = F.split(F.lit(" ".join(map(str, log_ratios))), " ").cast("array<double>")
    scored = (
        text_statistics(docs)
        .withColumn("features", F.expr(_buckets(buckets)))
        .withColumn("total", F.aggregate("features", F.lit(0.0), lambda s, b: s + F.get(table, b)))
        .withColumn("score", F.when(F.size("features") > 0, F.col("total") / F.size("features")).otherwise(0.0))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= threshold)).alias("kept"),
        "score",
    )


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = -0.1) -> DataFrame:
    """Judge all of ``docs`` (doc_id, text) against the documents that ``trusted`` names."""
    return judge(docs, bucket_log_ratios(docs, trusted), threshold)
