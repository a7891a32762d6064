"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder (``documents.parquet``, and where
needed ``labels.parquet`` or ``benchmark.parquet``) and covers the whole tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import (
    decontamination,
    katz,
    line_dedup,
    near_dedup,
    packing,
    periodic_runs,
    quality_model,
    sharding,
    suffix_dedup,
    toxicity,
    training_order,
)
from commentflow.llm import quality_rules as rules
from commentflow.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training windows."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_definition())
    digests = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack(digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group, linked at 85% of common three-word shingles."""
    return near_dedup.near_duplicate_groups(
        _table(spark, data_dir, "documents"), shingle=3, percent=85
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and a verdict for every document; labelled good documents are trusted."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return rules.quality_rules(_table(spark, data_dir, "documents"), trusted)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    digests = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return sharding.range_shards(digests, F.col("text_key"), F.col("size"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _folds(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Labels outside the held-out part, which is cut by the checksum of the id."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % folds != held_out)


def _scores(docs: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3 on)."""
    return docs.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"),
        score.alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; a fifth of the labels is held out of the training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_model.train_quality_model(docs, _folds(labels, 5, 0))
    return _scores(docs, quality_model.quality_score(model), 5, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score; a quarter of the labels is held out of the training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train_toxicity_model(docs, _folds(labels, 4, 2))
    return _scores(docs, toxicity.toxicity_score(model), 4, 2)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark question found in a document, with the number of matching windows."""
    found = decontamination.benchmark_matches(_table(spark, data_dir, "benchmark"))
    return (
        _table(spark, data_dir, "documents")
        .select("doc_id", F.explode(found).alias("found"))
        .select("doc_id", "found.item_id", "found.windows")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with words: the first line with the same ones, its number of links, and whether it repeats."""
    return line_dedup.line_links(_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as fixed-length token sequences in training order, read back from its shards.

    The binary shards stay in a folder of their own under the checkpoint folder.
    """
    # The vocabulary has fewer than 65,536 ids, so two bytes hold one.
    sequences = training_order.training_sequences(
        _table(spark, data_dir, "documents"), tokenizer_definition(), id_bytes=2
    )
    return training_order.stored_sequences(sequences, new_work_dir(spark, "shards"), id_bytes=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's log10 probability; a fifth of the documents is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = katz.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's strongest run of repeated words, and digests of all its runs.

    The strongest run has the most periods; the columns that describe it are null
    where a text has no run.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs().alias("found")).select("doc_id", "found.*")
    strongest = F.array_max(
        F.transform(
            "runs",
            lambda run: F.struct(
                run.length / run.period, -run.start, -run.period, run.start, run.length, run.period
            ),
        )
    )
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    return found.withColumn("strongest", strongest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats a passage of 400 bytes, and a digest of the rest."""
    cut = suffix_dedup.without_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.length).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
