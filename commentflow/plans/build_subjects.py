"""A subjects table made from requests and the host's saved answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators.lookups import subject_evidence
from commentflow.schemas import SUBJECT_SCHEMA
from commentflow.sources.tables import read_table

EVIDENCE_SCHEMA = "owner string, repo string, pull_number int, subject_id string, other_subject_id string"


def build_subjects(requests: DataFrame, responses: DataFrame, folder: str) -> None:
    """Write the subjects that saved answers agree on, and apart from them the conflicts.

    A target whose answers name one id becomes a row of ``<folder>/subjects``. One whose
    answers contradict each other goes to ``<folder>/conflicts`` with two of its ids, since
    a lookup could not tell which is right. ``<folder>`` must be new. The subjects serve as
    those of the comment job: no key repeats and no id is null.
    """
    # The join runs once, for both outputs.
    evidence_folder = f"{folder.rstrip('/')}/evidence"
    subject_evidence(requests, responses).write.parquet(evidence_folder)
    evidence = requests.sparkSession.read.schema(EVIDENCE_SCHEMA).parquet(evidence_folder)
    agreed = F.col("subject_id") == F.col("other_subject_id")
    evidence.where(agreed).select(*SUBJECT_SCHEMA.names).write.parquet(f"{folder.rstrip('/')}/subjects")
    evidence.where(~agreed).write.parquet(f"{folder.rstrip('/')}/conflicts")


def read_built_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The subjects table of :func:`build_subjects`."""
    return read_table(spark, f"{folder.rstrip('/')}/subjects", SUBJECT_SCHEMA)


def read_subject_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Targets whose saved answers contradict each other, with two of the ids."""
    return spark.read.schema(EVIDENCE_SCHEMA).parquet(f"{folder.rstrip('/')}/conflicts")
