"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it
as Parquet and gives it to the next stage. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import decontamination, line_dedup, near_dedup, packing, quality_model
from commentflow.llm.queries import tokenizer_definition
from commentflow.session import new_work_dir

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_model.train_quality_model(docs, labels)
    return docs.where(quality_model.quality_score(model) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the least doc_id, of each near-duplicate group."""
    repeats = near_dedup.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    questions = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_matches(questions)) == 0)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document, with its token ids, in a training window."""
    return packing.pack(packing.token_pieces(docs, tokenizer_definition()).drop("run_start"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored under the checkpoint folder."""
    data_dir = data_dir.rstrip("/")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        folder = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
