"""Left lookup of a large, possibly skewed table against a table unique on the key.

Every request looks up at most one row of a table that is unique on the key:
a subject by (owner, repo, pull_number), or a saved answer by request_id. The
lookup side may be small enough to broadcast, or as large as the request side.

* **Broadcast** when the lookup side's size is *measured* (an exact aggregate
  of its row footprint, not an estimate) and below a limit. The request side
  is then never shuffled, so skew cannot hurt.
* **Broadcast of the needed rows** when the lookup side is too large, but the
  rows the left side actually asks for are not. The requested keys are
  counted (an aggregation that combines map-side, so only distinct keys
  travel); a left semi join keeps the lookup rows among them. That reduced
  side is checkpointed to the shared checkpoint folder and measured. If it
  fits, it is broadcast, and the large left side, bodies and all, is never
  shuffled. The same counts give the hot keys for the next tier.
* **Salted shuffle join** otherwise, against the reduced lookup side. Two
  kinds of rows would pile up in one shuffle partition: rows of a hot key
  (one pull request may draw a third of all requests) and rows whose key is
  incomplete (null keys hash alike). Hot
  keys are found by an exact, map-side-combined count; each gets a number of
  salts so that no slice holds more than a threshold of rows, and the lookup
  row of a hot key is copied once per salt. A key is hot when it holds more
  rows than a quarter of an average shuffle partition (all rows over
  ``spark.sql.shuffle.partitions``), and its slices are about that size, so
  no task gets much more than its share. Rows with incomplete keys, which
  can match nothing, are spread over all partitions. The hot-key list holds
  at most four keys per shuffle partition, so its broadcast is bounded by
  configuration, not by the data size.

Rows are never dropped, capped or sampled: the salt only decides where a row
is joined, and every salt of a hot key finds the same lookup row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from commentflow.session import has_checkpoint_dir

DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
# A key is hot above max(min_hot_rows, hot_key_share * rows). With no share
# given, it is a quarter of one shuffle partition's share: slices of a quarter
# partition land evenly enough when they hash into partitions, and at most
# four hot keys per partition keep the broadcast hot-key list small.
DEFAULT_HOT_KEY_SHARE: float | None = None
SLICES_PER_PARTITION = 4
DEFAULT_MIN_HOT_ROWS = 50_000
_SALT = "_lookup_salt"
_N_SALTS = "_lookup_n_salts"


@dataclass(frozen=True)
class TableSize:
    """Exact row count and in-memory footprint (bytes) of a table."""

    rows: int
    bytes: int


@dataclass(frozen=True)
class HotKey:
    """A key drawing many rows, and the number of slices its rows are cut into."""

    key: tuple
    rows: int
    salts: int


def row_bytes(df: DataFrame) -> Column:
    """Footprint of one row in Spark's binary row format.

    A null bitmap word per 64 fields, one 8-byte slot per field, and string
    bytes rounded up to whole words.
    """
    fields = df.schema.fields
    fixed = 8 * math.ceil(len(fields) / 64) + 8 * len(fields)
    total = F.lit(fixed).cast("long")
    for field in fields:
        if isinstance(field.dataType, StringType):
            words = F.ceil(F.octet_length(F.col(field.name)) / 8)
            total = total + F.coalesce(words * 8, F.lit(0)).cast("long")
    return total


def measure(df: DataFrame) -> TableSize:
    """Count rows and bytes of ``df`` in one aggregation."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes"),
    ).first()
    return TableSize(int(row["rows"]), int(row["bytes"]))


def _complete(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _shuffle_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def find_hot_keys(
    df: DataFrame,
    keys: list[str],
    hot_key_share: float | None = DEFAULT_HOT_KEY_SHARE,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> list[HotKey]:
    """Keys of ``df`` with at least ``max(min_hot_rows, share * rows)`` rows.

    The share defaults to a quarter of one shuffle partition's. The count is a grouped
    aggregation with map-side combine, so a hot key is one partial row per
    task before the shuffle. At most ``1 / share`` keys can pass the
    threshold, which bounds what reaches the driver.
    """
    return _hot_keys_from_counts(
        _key_counts(df, keys), keys, df.count(), hot_key_share, min_hot_rows, df
    )


def _key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per complete key of ``df``, combined map-side."""
    return df.where(_complete(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def _hot_keys_from_counts(
    counts: DataFrame,
    keys: list[str],
    total: int,
    hot_key_share: float | None,
    min_hot_rows: int,
    df: DataFrame,
) -> list[HotKey]:
    if hot_key_share is None:
        hot_key_share = 1.0 / (SLICES_PER_PARTITION * _shuffle_partitions(df))
    threshold = max(int(min_hot_rows), math.ceil(hot_key_share * total), 1)
    if total < threshold:
        return []
    hot = counts.where(F.col("rows") >= threshold)
    return [
        HotKey(tuple(r[k] for k in keys), int(r["rows"]), math.ceil(r["rows"] / threshold))
        for r in hot.collect()
    ]


def _hot_key_frame(left: DataFrame, keys: list[str], hot_keys: list[HotKey]) -> DataFrame:
    types = {f.name: f.dataType for f in left.schema.fields}
    schema = StructType(
        [StructField(k, types[k]) for k in keys] + [StructField(_N_SALTS, IntegerType())]
    )
    rows = [tuple(h.key) + (int(h.salts),) for h in hot_keys]
    return left.sparkSession.createDataFrame(rows, schema)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    *,
    right_size: TableSize | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    hot_keys: list[HotKey] | None = None,
    hot_key_share: float | None = DEFAULT_HOT_KEY_SHARE,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    seed: int = 7,
    co_located: bool = False,
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``keys``; ``right`` must be unique on them.

    Output: the columns of ``left`` then the non-key columns of ``right`` (null
    where nothing matches). Left rows are neither multiplied nor dropped.

    ``right_size`` is measured when not given. Past the broadcast limit, a
    batch ``left`` is counted per key once: the counts select the lookup rows
    needed, and give the hot keys unless ``hot_keys`` is passed. That tier
    keeps its results in the session's checkpoint folder; a session without
    one goes straight to the salted join against the whole lookup side. A
    streaming ``left`` cannot be counted, so it joins the whole lookup side,
    salting only the given hot keys and spreading incomplete keys.

    ``co_located`` says ``right`` is a table bucketed by ``keys``: past the
    broadcast limit, the join is then a plain one on the keys, so only
    ``left`` is shuffled. It suits a stream, whose skew is bounded by the
    size of a micro-batch.
    """
    left_columns = list(left.columns)
    values = [c for c in right.columns if c not in keys]
    output = left_columns + values
    if right_size is None:
        right_size = measure(right)

    if right_size.bytes <= broadcast_limit_bytes:
        return left.join(F.broadcast(right), keys, "left").select(*output)
    if co_located:
        # A sort-merge join keeps the bucketing of ``right``; Spark would
        # otherwise broadcast it whenever its own estimate looks small.
        return left.join(right.hint("merge"), keys, "left").select(*output)

    if not left.isStreaming and has_checkpoint_dir(left.sparkSession):
        counts = _key_counts(left, keys).checkpoint()
        needed = right.join(counts.select(*keys), keys, "left_semi").checkpoint()
        if measure(needed).bytes <= broadcast_limit_bytes:
            return left.join(F.broadcast(needed), keys, "left").select(*output)
        right = needed
        if hot_keys is None:
            hot_keys = _hot_keys_from_counts(
                counts, keys, left.count(), hot_key_share, min_hot_rows, left
            )
    elif not left.isStreaming and hot_keys is None:
        hot_keys = find_hot_keys(left, keys, hot_key_share, min_hot_rows)
    if hot_keys is None:
        hot_keys = []
    spread = _shuffle_partitions(left)

    if hot_keys:
        hot = F.broadcast(_hot_key_frame(left, keys, hot_keys))
        left = left.join(hot, keys, "left")
        right = right.join(hot, keys, "left")
    else:
        left = left.withColumn(_N_SALTS, F.lit(None).cast("int"))
        right = right.withColumn(_N_SALTS, F.lit(None).cast("int"))

    n_salts = F.col(_N_SALTS)
    salt = (
        F.when(~_complete(keys), F.floor(F.rand(seed) * spread))
        .when(n_salts.isNotNull(), F.floor(F.rand(seed) * n_salts))
        .otherwise(F.lit(0))
        .cast("int")
    )
    salted_left = left.withColumn(_SALT, salt).drop(_N_SALTS)
    salted_right = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(n_salts, F.lit(1)) - 1))
    ).drop(_N_SALTS)
    return salted_left.join(salted_right, keys + [_SALT], "left").select(*output)
