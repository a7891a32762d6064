"""Deals rows into shards of nearly equal size, by sampled splitters.

The rows are ordered by a key. A sample in which a row's chance grows with its
size gives the quantiles of that order by size; they split the rows into ranges.
A range that is still overfull is sampled again and subdivided. Exact sums per
range then place every row on a line from 0 to the total size, and shard s takes
what lies between s and s + 1 shares.

Rows with equal keys stay in one shard if together they are small (5% of a
shard); a larger group is cut where a shard is full, so no hot key can overfill
one. Shard sizes then differ by about such a group or one row at most.

Built-in expressions only. The driver sees samples and range totals, whose number
depends on the number of ranges, not of rows. Defined results: null keys count as
the least, null sizes as 0; repeated rows are separate rows; an empty table gives
no rows; all columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.session import checkpointed

SAMPLES_PER_RANGE = 32
MAX_FANOUT = 512
GROUP_SHARE = 0.05


def _draws(rows: DataFrame, ranges: DataFrame) -> dict[str, list]:
    """Splitters of each overfull range: quantiles by size of a sample of its rows."""
    drawn = rows.join(F.broadcast(ranges), "_range").where(
        F.pmod(F.xxhash64("_at", "_range"), F.lit(1 << 40)) / (1 << 40)
        < F.col("_size") * F.col("_wanted") / F.col("_bytes")
    )
    weight = F.greatest("_size", F.col("_bytes") / F.col("_wanted"))
    samples: dict[str, list] = {}
    for row in drawn.select("_range", "_at", weight.alias("w"), "_fanout").orderBy("_range", "_at").collect():
        samples.setdefault(row._range, []).append(row)
    splitters: dict[str, list] = {r[0]: [] for r in ranges.select("_range").collect()}
    for name, found in samples.items():
        total, done, next_cut = sum(r.w for r in found), 0.0, 1
        cuts: list = []
        for row in found:
            if done >= next_cut * total / row["_fanout"]:
                # The first cut at a key comes before all its rows; others cut it.
                old = row["_at"][0] == (cuts[-1] if cuts else found[0]["_at"])[0]
                cuts.append(tuple(row["_at"]) if old else (row["_at"][0], None))
                next_cut = int(done * row["_fanout"] / total) + 1
            done += row.w
        splitters[name] = sorted(set(cuts), key=lambda c: (c[0], -1 if c[1] is None else c[1]))
    return splitters


def _split_ranges(rows: DataFrame, limit: float) -> tuple[DataFrame, list]:
    """``rows`` with a ``_range`` whose text order is key order, and each range's totals."""
    spark = rows.sparkSession
    rows = rows.withColumn("_range", F.lit(""))
    rows_of: dict[str, int] = {}
    while True:
        totals = (
            rows.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n")).orderBy("_range")
        ).collect()
        overfull = [
            (r["_range"], float(r.bytes), fanout, fanout * SAMPLES_PER_RANGE)
            for r in totals
            if r.bytes > limit and 1 < r.n < rows_of.get(r["_range"][:-4], r.n + 1)
            for fanout in [min(MAX_FANOUT, int(2 * r.bytes / limit) + 1)]
        ]
        if not overfull:
            return rows, totals
        rows_of |= {r["_range"]: r.n for r in totals}
        ranges = spark.createDataFrame(overfull, "_range string, _bytes double, _fanout int, _wanted int")
        splitters = _draws(rows, ranges)
        table = spark.createDataFrame(
            list(splitters.items()), "_range string, _cuts array<struct<key: bigint, row: bigint>>"
        )
        below = F.size(F.filter("_cuts", lambda cut: cut <= F.col("_at")))
        rows = (
            rows.join(F.broadcast(table), "_range", "left")
            .withColumn(
                "_range",
                F.when(F.col("_cuts").isNull(), F.col("_range")).otherwise(
                    F.concat("_range", F.lpad(below.cast("string"), 4, "0"))
                ),
            )
            .drop("_cuts")
        )


def range_shards(
    rows: DataFrame, key: Column, size: Column, n_shards: int, range_bytes: int = 4 << 30
) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` is a number; ``size`` is the row's size. No range that one task
    sorts is much larger than ``range_bytes`` in size.
    """
    row = F.monotonically_increasing_id()
    least = F.lit(-(2**63)).cast("long")
    saved = checkpointed(
        rows.withColumns(
            {"_at": F.struct(F.coalesce(key.cast("long"), least).alias("key"), row.alias("row")),
             "_size": F.coalesce(size.cast("long"), F.lit(0))}
        )
    )
    total = saved.agg(F.sum("_size")).first()[0] or 1
    share = total / n_shards
    ranged, totals = _split_ranges(saved, min(share / 4, range_bytes))
    before, offsets = (0, 0), []
    for r in totals:
        offsets.append((r["_range"], *before))
        before = (before[0] + r.bytes, before[1] + r.n)
    table = rows.sparkSession.createDataFrame(offsets, "_range string, _bytes_before long, _rows_before long")
    in_order = Window.partitionBy("_range").orderBy("_at")
    group = Window.partitionBy("_range", "_at.key")
    placed = (
        ranged.withColumns(
            {"_end": F.sum("_size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
             "_nth": F.row_number().over(in_order) - 1}
        )
        .withColumns(
            {"_group": F.sum("_size").over(group), "_group_end": F.max("_end").over(group)}
        )
        .join(F.broadcast(table), "_range")
        .withColumn(
            "_middle",
            F.col("_bytes_before")
            + F.when(F.col("_group") <= GROUP_SHARE * share, F.col("_group_end") - F.col("_group") / 2).otherwise(
                F.col("_end") - F.col("_size") / 2
            ),
        )
        .withColumn("shard", F.least(F.floor(F.col("_middle") / share), F.lit(n_shards - 1)).cast("int"))
        .withColumn("_nth", F.col("_nth") + F.col("_rows_before"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_nth").alias("_first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        *(F.col(f"`{c}`") for c in rows.columns), "shard", (F.col("_nth") - F.col("_first")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of Parquet per shard, its rows in slot order, in one file."""
    n = sharded.agg(F.max("shard")).first()[0]
    if n is not None:
        dealt = sharded.repartition(n + 1, "shard").sortWithinPartitions("shard", "slot")
        dealt.write.partitionBy("shard").parquet(path)
