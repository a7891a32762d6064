"""Removes lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, in lower case. It is removed if an earlier line (by
doc_id, then place in the text) has a Jaccard similarity of ``percent`` or more.

Words are ordered by rarity. Two similar lines then share one of their first, rarest
words: of n words, the first n - ceil(percent * n) + 1. Lines that share such
words are compared only if their sizes, the words' positions and number and the
parities of 128 word groups still allow the similarity.

Copies are settled before that join, so that a passage with many of them is not
compared with itself: equal sets count as one line, and each line is first compared
with the earliest line that has the same least or greatest word hash. Only lines that
this leaves open look for their partners, among all earlier lines. Each of them is compared
with its likeliest partner, and with the others only if that one is not similar.

That is enough to remove lines. ``line_links`` skips none of these comparisons and finds
every link between different word sets.

One table holds a short record of each line; the word sets are built again from the
texts, and only for lines that are compared. Built-in expressions only. A word is a
number of 64 bits: how often its hash bucket occurs, above 40 bits of its hash.

Defined results: short lines count like others, so only the first of many equal
headings stays; lines of fewer than ``min_words`` different words, by default those
without any, are always kept; a null text stays null; rows without doc_id stay as they are; rows that repeat a doc_id are the same
document; all columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.session import new_work_dir

BUCKETS = 1 << 18
MIN_WORDS = 1
_SPACE = r"[ \t-\r]+"
AT = ["doc_id", "line"]
PARITY = ["parity0", "parity1"]


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written under the checkpoint folder and read again, so that its size is known."""
    folder = new_work_dir(df.sparkSession, "lines")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """doc_id, line and the text of each line in lower case, with ``columns`` of the document."""
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *columns,
        F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "text"),
    )


def _word_hashes() -> Column:
    """The hashes of the different words of the column ``text``."""
    words = F.array_remove(F.split("text", _SPACE), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _bucket_counts(docs: DataFrame) -> Column:
    """How many words of all texts fall into each hash bucket, as a constant array."""
    counts = (
        docs.select(F.explode(F.split(F.lower("text"), _SPACE)).alias("word"))
        .groupBy(F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket"))
        .count()
        .collect()  # one row per bucket
    )
    often = [0] * BUCKETS
    for row in counts:
        often[row.bucket] = min(row["count"], (1 << 23) - 1)
    return F.split(F.lit(" ".join(map(str, often))), " ").cast("array<bigint>")


def _parity(half: int) -> Column:
    """64 of 128 bits: whether an odd number of words falls on each. Bit 6 of a word says in which half it falls."""
    bit = f"shiftleft(if((w & 64) = {64 * half}, 1L, 0L), int(w & 63))"
    return F.expr(f"aggregate(words, 0L, (bits, w) -> bits ^ {bit})")


def _line_records(docs: DataFrame, percent: int) -> DataFrame:
    """Each line's place, size n, set hashes h and g, least and greatest word hash,
    word parities and rarest words, as 32 bits of their hashes."""
    often = _bucket_counts(docs)

    def number(w: Column) -> Column:
        count = F.coalesce(F.get(often, F.pmod(w, F.lit(BUCKETS)).cast("int")), F.lit(0))
        return F.shiftleft(count, 40).bitwiseOR(F.shiftrightunsigned(w, 24))

    hashed = _lines(docs).select(*AT, _word_hashes().alias("hashes"))
    words = hashed.select(
        *AT,
        F.array_min("hashes").alias("least"),
        F.array_max("hashes").alias("greatest"),
        F.sort_array(F.transform("hashes", number)).alias("words"),
    )
    n = F.size("words")
    return words.select(
        *AT,
        n.alias("n"),
        F.xxhash64("words").alias("h"),
        F.hash("words").alias("g"),
        "least",
        "greatest",
        _parity(0).alias("parity0"),
        _parity(1).alias("parity1"),
        F.transform(
            F.slice("words", F.lit(1), (n - F.ceil(n * percent / 100) + 1).cast("int")),
            lambda w: F.hash(w),  # words that share it only add lines to compare
        ).alias("rare"),
    )


def _differing() -> Column:
    """Parity bits in which lines ``a`` and ``b`` differ: at least so many words are in one only."""
    return sum(F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY)


def _may_be_similar(percent: int) -> Column:
    """Whether lines ``a`` and ``b`` can be similar by their sizes and parities."""
    return (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (
        (100 + percent) * _differing() <= (100 - percent) * (F.col("a.n") + F.col("b.n"))
    )


def _b_is_earlier() -> Column:
    return (F.col("b.doc_id") < F.col("a.doc_id")) | (
        (F.col("b.doc_id") == F.col("a.doc_id")) & (F.col("b.line") < F.col("a.line"))
    )


def _pair() -> list[Column]:
    return [F.struct(*(F.col(f"{side}.{c}") for c in AT)).alias(side) for side in ("a", "b")]


def _word_sets(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """at and words of every line that ``pairs`` (a, b) names."""
    places = pairs.select("a").distinct().union(pairs.select("b").distinct()).select("a.*")
    compared = _stored(
        places.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_set("line").alias("compared"))
    )
    wanted = docs.select("doc_id", "text").join(compared, F.col("doc_id").cast("long") == F.col("doc"))
    sets = _lines(wanted, "compared").where(F.array_contains("compared", F.col("line")))
    return sets.select(F.struct(*AT).alias("at"), _word_hashes().alias("words"))


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose word sets reach the similarity."""
    common = F.size(F.array_intersect("x.words", "y.words"))
    return (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.at"))
        .join(sets.alias("y"), F.col("b") == F.col("y.at"))
        .where(100 * common >= percent * (F.size("x.words") + F.size("y.words") - common))
        .select("a", "b")
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Places of the lines ``a`` that are similar to a line ``b`` of ``pairs``."""
    return _similar_pairs(pairs, sets, percent).select("a.*").distinct()


def _by_rare_word(lines: DataFrame) -> DataFrame:
    return lines.select(*AT, "n", *PARITY, F.posexplode("rare").alias("i", "word"))


def _sharing(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """A row for each rare word that a line ``a`` shares with an earlier line ``b``, if they can be similar."""
    # At best all words before and after the shared one are common too.
    common = F.least("a.i", "b.i") + F.least(F.col("a.n") - F.col("a.i"), F.col("b.n") - F.col("b.i"))
    return (
        later.alias("a")
        .join(earlier.alias("b"), F.col("a.word") == F.col("b.word"))
        .where(_b_is_earlier() & _may_be_similar(percent))
        .where(100 * common >= percent * (F.col("a.n") + F.col("b.n") - common))
        .select(*_pair(), F.col("a.n").alias("n"), F.col("b.n").alias("m"), _differing().alias("differing"))
    )


def _candidates(sharing: DataFrame, percent: int) -> DataFrame:
    """The different pairs of ``sharing`` that have enough rare words in common."""
    pairs = sharing.groupBy("a", "b", "n", "m", "differing").count()
    # Of the common words, one line has all but the shared rare ones behind its rarest words.
    behind = F.ceil(F.greatest("n", "m") * percent / 100) - 1
    return pairs.where((100 + percent) * (F.col("count") + behind) >= percent * (F.col("n") + F.col("m")))


def line_links(docs: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """Every line of ``docs`` with at least ``min_words`` different words, and its links.

    Columns: doc_id, line (from 0); first_doc_id and first_line, the earliest line with the
    same set of words; n_links, how many other word sets are similar to it; and repeated,
    whether the line nearly repeats an earlier one. Lines with equal sets are not linked
    with each other: they share their first line and its links.
    """
    lines = _stored(_line_records(docs, percent).where(F.col("n") >= min_words).dropDuplicates(AT))
    firsts = _stored(lines.groupBy("h", "g").agg(F.min(F.struct(*AT)).alias("first")))
    distinct = _by_rare_word(lines.join(firsts.select("first.*"), AT, "left_semi"))
    pairs = _stored(_candidates(_sharing(distinct, distinct, percent), percent).select("a", "b"))
    links = _stored(_similar_pairs(pairs, _stored(_word_sets(pairs, docs)), percent))
    ends = links.select(F.col("a").alias("first"), F.lit(True).alias("later")).union(
        links.select("b", F.lit(False))
    )
    counts = ends.groupBy("first").agg(F.count("*").alias("n_links"), F.max("later").alias("later"))
    return (
        lines.select(*AT, "h", "g")
        .join(firsts.join(counts, "first", "left"), ["h", "g"])
        .select(
            *AT,
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.line").alias("first_line"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (F.coalesce("later", F.lit(False)) | (F.struct(*AT) > F.col("first"))).alias("repeated"),
        )
    )


def repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id and line (from 0) of every line of ``docs`` that nearly repeats an earlier one."""
    lines = _stored(_line_records(docs, percent)).where(F.col("n") >= min_words)
    may = _may_be_similar(percent)

    firsts = lines.groupBy("h", "g").agg(F.min(F.struct(*AT)).alias("first"), F.count("*").alias("lines"))
    firsts = _stored(firsts.where("lines > 1").drop("lines"))
    equal = lines.select(*AT, "h", "g").join(firsts, ["h", "g"]).where(F.struct(*AT) > F.col("first"))
    equal = _stored(equal.select(*AT).distinct())
    distinct = lines.join(equal, AT, "left_anti")

    record = F.struct(*AT, "n", *PARITY)
    keyed = distinct.select(F.explode(F.array("least", "greatest")).alias("key"), record.alias("a"))
    hubs = keyed.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("lines")).where("lines > 1")
    near_hubs = _stored(keyed.join(hubs, "key").where(_b_is_earlier() & may).select(*_pair()).distinct())
    settled = _stored(_similar(near_hubs, _word_sets(near_hubs, docs), percent))

    # Both sides of the first join are the same rows, so they are shuffled once.
    # Settled lines are partners of open ones, but never meet each other.
    open_ = _by_rare_word(distinct.join(settled, AT, "left_anti"))
    closed = _by_rare_word(distinct.join(settled, AT, "left_semi"))
    pairs = _candidates(_sharing(open_, open_, percent).union(_sharing(open_, closed, percent)), percent)
    pairs = _stored(pairs.select("a", "b", (F.col("differing") / (F.col("n") + F.col("m"))).alias("apart")))
    sets = _stored(_word_sets(pairs, docs))
    likeliest = pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    found = _stored(_similar(likeliest, sets, percent))
    others = pairs.join(found, F.col("a") == F.struct(*(found[c] for c in AT)), "left_anti")
    return equal.union(settled).union(found).union(_similar(others, sets, percent)).distinct()


def without_repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that nearly repeat an earlier one; no row is dropped."""
    dropped = (
        repeated_lines(docs, percent, min_words)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_lines"))
    )
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    joined = docs.join(dropped, F.col("doc_id").cast("long") == F.col("_doc"), "left")
    return joined.withColumn("text", text).select(docs.columns)
