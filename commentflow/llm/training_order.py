"""Writes token sequences in a fixed random training order, as binary shards.

The corpus is one long run of tokens, document after document, cut into sequences
of ``length`` tokens. A keyed Feistel permutation sends each sequence number to a
slot: a number is scrambled within the next power of four and again until it falls
below the number of sequences (cycle walking), so every slot is taken exactly once
and can be computed without a shuffle or a table. Slots are cut into shards of
equal size.

``write_shards`` writes each shard as one file of fixed-size records: the ids of a
sequence as little-endian unsigned numbers, then a line feed. Record k of
shard s is slot ``s * shard_slots + k``, so a reader can seek to any slot and go on
from there.

Defined results: the last sequence is filled up with ``end_id``; a null text is an
empty document, which is its end id alone; repeated rows are separate documents; an
empty table gives no sequences; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.packing import token_pieces
from commentflow.llm.words import mix
from commentflow.operators.lookup import TableSize, lookup_join
from commentflow.session import checkpointed, data_files, new_work_dir

ROUNDS = 4


def feistel_slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots, 0 to n - 1, of sequence ``numbers``: a permutation chosen by ``key``."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.uint64(key % 2**64) ^ np.arange(1, ROUNDS + 1, dtype=np.uint64))
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= np.uint64(n)]
    return slots.astype(np.int64)


def training_sequences(
    docs: DataFrame,
    tokenizer: str,
    key: int = 1,
    length: int = 2048,
    shard_slots: int = 4096,
    end_id: int = 1,
    id_bytes: int = 4,
) -> DataFrame:
    """sequence, slot, shard, record, doc_ids and ids (binary) of every sequence of ``docs``."""
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, length, end_id, id_bytes)
    folder = new_work_dir(spark, "tokens")
    numbered = pieces.select(F.spark_partition_id().alias("part"), "run_start", "length", "doc_id", "ids")
    # The copy lies on disk beside the shuffled ids and the shards, so it is packed tightly.
    packed = numbered.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", 7)
    packed.parquet(folder)
    saved = spark.read.schema(numbered.schema).parquet(folder)
    before, starts = 0, []
    for part, n in saved.groupBy("part").agg(F.sum("length")).orderBy("part").collect():
        starts.append((part, before))
        before += n
    n_sequences = -(-before // length)
    start = spark.createDataFrame(starts, "part int, part_start long")  # one row per partition
    at = F.col("part_start") + F.col("run_start")
    room = (length - at % length) * id_bytes
    number = F.floor(at / length)
    # A piece lies in one sequence or in two neighbours.
    first = F.struct(number.alias("sequence"), (at % length).alias("at"), F.substring("ids", F.lit(1), room).alias("ids"))
    rest = F.substring(F.col("ids"), room + 1, F.octet_length("ids"))
    second = F.struct((number + 1).alias("sequence"), F.lit(0).cast("long").alias("at"), rest.alias("ids"))
    halves = F.filter(F.array(first, second), lambda half: F.octet_length(half.ids) > 0)
    slot = F.arrow_udf(
        lambda x: pa.array(feistel_slots(x.to_numpy(zero_copy_only=False), n_sequences, key)), "long"
    )
    padding = F.lit(int(end_id).to_bytes(id_bytes, "little") * length)
    shards = -(-n_sequences // shard_slots)
    # Dealt out by shard, the pieces of a sequence meet where its shard is written.
    return (
        saved.join(F.broadcast(start), "part")
        .select("doc_id", F.inline(halves))
        .withColumn("slot", slot("sequence"))
        .withColumn("shard", F.floor(F.col("slot") / shard_slots))
        .repartition(max(shards, 1), "shard")
        .groupBy("shard", "slot", "sequence")
        .agg(  # two lists, so that the ids are not moved where only doc_ids are asked for
            F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"),
            F.sort_array(F.collect_list(F.struct("at", "doc_id"))).alias("docs"),
        )
        .select(
            "sequence",
            "slot",
            "shard",
            (F.col("slot") % shard_slots).alias("record"),
            F.array_distinct("docs.doc_id").alias("doc_ids"),
            F.substring(
                F.concat(F.expr("aggregate(parts, X'', (all, part) -> concat(all, part.ids))"), padding),
                1,
                length * id_bytes,
            ).alias("ids"),
        )
    )


def write_shards(sequences: DataFrame, path: str) -> None:
    """One file of fixed-size records per shard, under ``path``/shard=<number>.

    ``sequences`` are those of ``training_sequences``, which has each shard in one task.
    """
    dealt = sequences.select("shard", "slot", F.col("ids").cast("string").alias("value"))
    ordered = dealt.sortWithinPartitions("shard", "slot")
    ordered.select("shard", "value").write.partitionBy("shard").text(path)


def read_shards(spark: SparkSession, path: str, length: int = 2048, id_bytes: int = 4) -> DataFrame:
    """shard, record and ids of every record that ``write_shards`` wrote under ``path``."""
    size = length * id_bytes
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    numbers = F.sequence(F.lit(0), F.expr(f"cast(length div {size + 1} as int) - 1"))
    # A column is copied at each use; as the element of an array, the content is copied once.
    records = F.transform(
        F.array("content"),
        lambda content: F.transform(numbers, lambda k: F.substring(content, k * (size + 1) + 1, F.lit(size))),
    )[0]
    found = files.select(F.col("shard").cast("long"), F.posexplode(records).alias("record", "ids"))
    return found.withColumn("record", F.col("record").cast("long"))


def stored_sequences(sequences: DataFrame, path: str, length: int = 2048, id_bytes: int = 4) -> DataFrame:
    """``sequences`` written as shards under ``path``, with the ids that the files hold."""
    write_shards(sequences, path)
    if not data_files(sequences.sparkSession, path):  # no sequences, no shards
        return sequences
    records = read_shards(sequences.sparkSession, path, length, id_bytes)
    rest = checkpointed(sequences.drop("ids"))
    n, documents = rest.agg(F.count("*"), F.sum(F.size("doc_ids"))).first()
    size = TableSize(n, 64 * n + 8 * documents)  # the records stay in place if this is small
    return lookup_join(records, rest, ["shard", "record"], right_size=size).select(sequences.columns)
