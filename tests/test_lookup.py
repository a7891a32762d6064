"""The lookup join: broadcast and salted paths give the same rows, under skew."""

from __future__ import annotations

from pyspark.sql import functions as F

from commentflow.operators import find_hot_keys, lookup_join, measure
from commentflow.operators.lookup import TableSize
from table_helpers import bag


def _skewed(spark, n=30_000):
    """One key holds a third of the rows; some keys are incomplete; some miss."""
    return spark.range(n).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 17 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("k1"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5).cast("int").alias("k2"),
    )


def _lookup(spark):
    keys = spark.range(1000).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("k1"),
        F.lit(0).cast("int").alias("k2"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("value"),
    )
    hot = spark.createDataFrame([("hot", 0, "v_hot")], "k1 string, k2 int, value string")
    return keys.unionByName(hot)


def test_salted_join_equals_broadcast_join(spark):
    left, right = _skewed(spark), _lookup(spark)
    size = measure(right)
    broadcast = lookup_join(left, right, ["k1", "k2"], right_size=size)
    salted = lookup_join(
        left, right, ["k1", "k2"], right_size=size,
        broadcast_limit_bytes=0, hot_key_share=0.01, min_hot_rows=1,
    )
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert broadcast.columns == salted.columns == ["row", "k1", "k2", "value"]
    b, s = bag(broadcast.collect()), bag(salted.collect())
    assert b == s
    assert sum(s.values()) == left.count()
    assert sum(1 for r in s if r[3] == "v_hot") == 10_000


def test_hot_keys_are_bounded_and_sliced(spark):
    hot = find_hot_keys(_skewed(spark), ["k1", "k2"], hot_key_share=0.01, min_hot_rows=1)
    assert len(hot) <= 100
    by_key = {h.key: h for h in hot}
    assert ("hot", 0) in by_key
    top = by_key[("hot", 0)]
    assert top.rows == 10_000 and top.salts == 34
    assert all(None not in h.key for h in hot)


def test_salted_rows_spread_over_partitions(spark):
    left, right = _skewed(spark), _lookup(spark)
    salted = lookup_join(
        left, right, ["k1", "k2"], right_size=TableSize(1, 10**12),
        broadcast_limit_bytes=0, hot_key_share=0.01, min_hot_rows=1,
    )
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        sizes = salted.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(key)
    assert max(r["count"] for r in sizes) < 0.25 * left.count()


def test_measure_counts_string_bytes(spark):
    df = spark.createDataFrame([("abc", 1), (None, 2), ("", 3)], "s string, n int")
    size = measure(df)
    assert size.rows == 3
    assert size.bytes == 3 * 24 + 8


def test_default_threshold_follows_shuffle_partitions(spark):
    left = _skewed(spark)
    n = left.count()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(1_000, -(-n // (4 * partitions)))
    hot = find_hot_keys(left, ["k1", "k2"], min_hot_rows=1_000)
    assert [h.key for h in hot] == [("hot", 0)]
    assert hot[0].salts == -(-10_000 // threshold)
    assert len(hot) <= 4 * partitions


def test_only_the_needed_lookup_rows_are_broadcast(spark):
    """A large lookup side of which the left side asks for few keys."""
    left = _skewed(spark)
    wide = spark.range(200_000).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("k1"),
        F.lit(0).cast("int").alias("k2"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("value"),
    ).unionByName(spark.createDataFrame([("hot", 0, "v_hot")], "k1 string, k2 int, value string"))
    full, needed = measure(wide), measure(wide.where(F.col("k1").isin(
        *[f"k{i}" for i in range(997)], "hot")))
    limit = (full.bytes + needed.bytes) // 2
    joined = lookup_join(left, wide, ["k1", "k2"], right_size=full, broadcast_limit_bytes=limit)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    expected = lookup_join(left, wide, ["k1", "k2"], right_size=TableSize(1, 0))
    assert bag(joined.collect()) == bag(expected.collect())


def test_without_a_checkpoint_folder_the_salted_join_still_holds(spark, monkeypatch):
    import commentflow.operators.lookup as lookup_module
    import commentflow.session as session_module

    monkeypatch.setattr(lookup_module, "has_checkpoint_dir", lambda _spark: False)
    monkeypatch.setattr(session_module, "has_checkpoint_dir", lambda _spark: False)
    left, right = _skewed(spark), _lookup(spark)
    salted = lookup_join(
        left, right, ["k1", "k2"], right_size=TableSize(1, 10**12),
        hot_key_share=0.01, min_hot_rows=1,
    )
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    expected = lookup_join(left, right, ["k1", "k2"], right_size=TableSize(1, 0))
    assert bag(salted.collect()) == bag(expected.collect())
