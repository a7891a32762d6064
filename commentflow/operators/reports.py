"""Reports over a run's outcomes and over stored comments.

Every aggregate here is a grouped aggregation with partial (map-side)
aggregation, so a hot repository or pull request collapses to one partial row
per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.functions.responses import comment_receipt
from commentflow.schemas import (
    COMMENT_COLUMNS,
    FAILURE_COLUMNS,
    SUBJECT_KEY,
    SUBJECT_NOT_FOUND,
)

# Bits of the distinct-count sketch's register number. The estimate must stay within
# 5% of the exact count; 13 bits give a standard error near 1%.
SKETCH_BITS = 13


def _succeeded(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("error_code").isNull())


def comments_of(outcomes: DataFrame) -> DataFrame:
    """The comment each successful outcome creates; created_at is requested_at."""
    return _succeeded(outcomes).select(
        "request_id",
        "subject_id",
        "body",
        F.col("requested_at").alias("created_at"),
    )


def failed_requests(outcomes: DataFrame) -> DataFrame:
    """Each request row that got no comment, with its first failure reason."""
    return outcomes.where(F.col("error_code").isNotNull()).select(*FAILURE_COLUMNS)


def comment_receipts(comments: DataFrame) -> DataFrame:
    """Each stored comment shaped as the host's nested receipt."""
    return comments.select(
        "request_id",
        comment_receipt(F.col("created_at"), F.col("body"), F.col("subject_id")).alias(
            "receipt"
        ),
    )


def request_receipt_or_reason(outcomes: DataFrame) -> DataFrame:
    """Every request row with either its comment's receipt or its failure reason."""
    receipt = comment_receipt(F.col("requested_at"), F.col("body"), F.col("subject_id"))
    return outcomes.select(
        "request_id",
        "requested_at",
        F.when(F.col("error_code").isNull(), receipt).alias("receipt"),
        "error_code",
    )


def outcome_error_counts(outcomes: DataFrame) -> DataFrame:
    """Request rows per outcome: error_code (null for success), n_requests."""
    return outcomes.groupBy("error_code").agg(F.count(F.lit(1)).alias("n_requests"))


def commented_subject_count(outcomes: DataFrame) -> DataFrame:
    """Number of distinct pull requests that receive at least one comment."""
    return _succeeded(outcomes).agg(F.count_distinct("subject_id").alias("n_subjects"))


def approx_commented_subject_count(
    outcomes: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """HyperLogLog estimate of :func:`commented_subject_count`, one pass, no shuffle of ids."""
    sketch = F.hll_sketch_agg("subject_id", sketch_bits)
    return _succeeded(outcomes).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("long")).alias("n_subjects")
    )


def comments_per_subject(outcomes: DataFrame) -> DataFrame:
    """Comments each commented pull request receives: subject_id, n_comments."""
    return (
        _succeeded(outcomes)
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("n_comments"))
    )


def unresolved_subject_keys(outcomes: DataFrame) -> DataFrame:
    """Parsed targets that match no subject, with the number of rows asking."""
    return (
        outcomes.where(F.col("error_code") == F.lit(SUBJECT_NOT_FOUND))
        .groupBy(*SUBJECT_KEY)
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def repository_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Per stored repository value: requests, comments made and failures."""
    return outcomes.groupBy("repository").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("error_code").isNull()).alias("n_comments"),
        F.count_if(F.col("error_code").isNotNull()).alias("n_failed"),
    )


def busiest_targets(outcomes: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` parsed targets drawing the most request rows.

    Columns: owner, repo, pull_number, n_requests, share (of all request
    rows). Rows without a complete key are left out. Ties are broken by the
    key, so the report is the same on every run. The grouping combines
    map-side, and the top-k is taken per partition before one small merge.
    This shows which keys the lookup will salt, and which pull requests a
    looping workflow floods.
    """
    total = outcomes.agg(F.count(F.lit(1))).scalar()
    keyed = outcomes.where(
        F.col("owner").isNotNull() & F.col("repo").isNotNull() & F.col("pull_number").isNotNull()
    )
    counts = keyed.groupBy(*SUBJECT_KEY).agg(F.count(F.lit(1)).alias("n_requests"))
    order = [F.col("n_requests").desc(), *SUBJECT_KEY]
    return (
        counts.orderBy(*order)
        .limit(top)
        .select(*SUBJECT_KEY, "n_requests", (F.col("n_requests") / total).alias("share"))
        .orderBy(*order)
    )


def comment_history_per_subject(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Comments per pull request over earlier comments plus one run's new ones.

    Columns: subject_id, n_comments, first_created_at, last_created_at.
    Nothing is deduplicated: a comment stored twice counts twice.
    """
    comments = history.select(*COMMENT_COLUMNS).unionByName(comments_of(outcomes))
    return comments.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def finished_runs(outcomes: DataFrame) -> DataFrame:
    """One row per run: its requests, comments and failures, and its subjects old and new.

    ``outcomes`` are stored outcomes with their run_id; only three of their columns are
    read. n_subjects counts the distinct subjects commented, n_subjects_again those of
    them that a run with a lesser run_id had commented too. Runs are not compared with
    each other: outcomes are counted per run and subject first, combining map-side, and a
    window over each subject's few rows tells its first run.
    """
    subject = F.when(F.col("error_code").isNull(), F.col("subject_id")).alias("subject_id")
    counts = outcomes.groupBy("run_id", subject).agg(F.count(F.lit(1)).alias("n"))
    failed = F.col("subject_id").isNull()
    # Failures have no subject here; the run keeps those of all runs from meeting in one task.
    by_subject = Window.partitionBy("subject_id", F.when(failed, F.col("run_id")))
    return (
        counts.withColumn("first_run", F.min("run_id").over(by_subject))
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("n_requests"),
            F.sum(F.when(failed, 0).otherwise(F.col("n"))).alias("n_comments"),
            F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
            F.count("subject_id").alias("n_subjects"),
            F.count_if(~failed & (F.col("first_run") < F.col("run_id"))).alias("n_subjects_again"),
        )
    )
