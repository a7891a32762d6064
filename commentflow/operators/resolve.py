"""Resolution of request targets against the subjects table."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.operators.lookup import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    DEFAULT_HOT_KEY_SHARE,
    DEFAULT_MIN_HOT_ROWS,
    HotKey,
    TableSize,
    find_hot_keys,
    lookup_join,
    row_bytes,
)
from commentflow.operators.validate import validate_requests
from commentflow.schemas import OUTCOME_COLUMNS, SUBJECT_KEY, SUBJECT_NOT_FOUND


class SubjectKeyConflictError(ValueError):
    """The subjects table repeats a key or lacks a subject id; nothing may be written."""


def subject_key_conflicts(subjects: DataFrame) -> DataFrame:
    """Keys that name more than one row, or any row without a subject id.

    Columns: owner, repo, pull_number, n_rows. Keys compare exactly and null
    key values group together. An empty result means the table may be used.
    """
    return (
        subjects.groupBy(*SUBJECT_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("subject_id").isNull()).alias("n_null_ids"),
        )
        .where((F.col("n_rows") > 1) | (F.col("n_null_ids") > 0))
        .select(*SUBJECT_KEY, "n_rows")
    )


def check_subjects(subjects: DataFrame) -> TableSize:
    """Verify the subjects table and measure its lookup side in one job.

    Raises :class:`SubjectKeyConflictError` when a key repeats or a subject id
    is null, so that a job stops before it writes anything. Returns the exact
    size of ``(owner, repo, pull_number, subject_id)``, which decides whether
    the lookup may be broadcast.
    """
    lookup_side = subjects.select(*SUBJECT_KEY, "subject_id")
    # Keys are told apart by a checksum, and compared in full only if one occurs twice.
    per_key = lookup_side.groupBy(F.xxhash64(*SUBJECT_KEY)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("subject_id").isNull()).alias("n_null_ids"),
        F.sum(row_bytes(lookup_side)).alias("bytes"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.count_if((F.col("n_rows") > 1) | (F.col("n_null_ids") > 0)).alias("doubtful"),
    ).first()
    if totals["doubtful"]:
        conflicts = subject_key_conflicts(subjects)
        examples = [tuple(r) for r in conflicts.limit(5).collect()]
        if examples:
            raise SubjectKeyConflictError(
                f"{conflicts.count()} subject keys repeat or lack an id, e.g. {examples}"
            )
    return TableSize(int(totals["rows"]), int(totals["bytes"]))


def resolve_subjects(
    validated: DataFrame,
    subjects: DataFrame,
    *,
    subject_size: TableSize | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    hot_keys: list[HotKey] | None = None,
    hot_key_share: float | None = DEFAULT_HOT_KEY_SHARE,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    co_located: bool = False,
) -> DataFrame:
    """Add the subject id matching each row's exact (owner, repo, pull_number).

    Rows with a null key part match nothing. An earlier ``error_code`` is
    kept; otherwise a miss becomes ``subject_not_found``. The subjects table is
    checked first unless ``subject_size`` says it already was.
    """
    if subject_size is None:
        subject_size = check_subjects(subjects)
    joined = lookup_join(
        validated,
        subjects.select(*SUBJECT_KEY, "subject_id"),
        SUBJECT_KEY,
        right_size=subject_size,
        broadcast_limit_bytes=broadcast_limit_bytes,
        hot_keys=hot_keys,
        hot_key_share=hot_key_share,
        min_hot_rows=min_hot_rows,
        co_located=co_located,
    )
    not_found = F.when(F.col("subject_id").isNull(), F.lit(SUBJECT_NOT_FOUND))
    return joined.withColumn(
        "error_code", F.coalesce(F.col("error_code"), not_found)
    ).select(*OUTCOME_COLUMNS)


def _folded(name: Column) -> Column:
    """A name with A-Z as a-z and without outer spaces, tabs and line ends; the rest counts."""
    return F.translate(F.btrim(name, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def suggest_missed_subjects(missed: DataFrame, subjects: DataFrame) -> DataFrame:
    """Subjects that a missed target may have meant: equal but for case or outer white space.

    ``missed`` has a row for each target without a subject (owner, repo, pull_number) and
    its n_requests. One row per target and such subject: the target, subject_id,
    known_owner, known_repo and n_requests. Only A-Z are folded: ``É`` and ``é`` stay
    different letters.
    """
    known = subjects.select(
        _folded(F.col("owner")).alias("owner_folded"),
        _folded(F.col("repo")).alias("repo_folded"),
        "pull_number",
        "subject_id",
        F.col("owner").alias("known_owner"),
        F.col("repo").alias("known_repo"),
    )
    wanted = missed.withColumns(
        {"owner_folded": _folded(F.col("owner")), "repo_folded": _folded(F.col("repo"))}
    )
    return wanted.join(known, ["owner_folded", "repo_folded", "pull_number"]).select(
        *SUBJECT_KEY, "subject_id", "known_owner", "known_repo", "n_requests"
    )


def hot_subject_keys(
    requests: DataFrame,
    hot_key_share: float | None = DEFAULT_HOT_KEY_SHARE,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> list[HotKey]:
    """The hot (owner, repo, pull_number) keys of a batch of requests.

    For a stream that starts against a subjects table too large to
    broadcast: count the requests of an earlier period and pass the result as
    ``hot_keys``.
    """
    keys = validate_requests(requests).select(*SUBJECT_KEY)
    return find_hot_keys(keys, SUBJECT_KEY, hot_key_share, min_hot_rows)
