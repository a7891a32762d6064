"""Retries of the requests that a finished run could not comment on.

A run's attempts are runs of their own, named ``<run>.retry-1``, ``<run>.retry-2`` and so
on. Each takes the failed outcomes of the attempt before it, bodies and repeated rows
included, and looks them up in the subjects as they are known now. Its comments are
appended as a new partition; what still fails becomes its failures, with the present
reason. The open failures of a run are therefore those of its last attempt, and nothing
that has a comment is ever tried again.

The names follow from the run's own, so a retry that was stopped is finished by the next
call, which takes up the same attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentflow.plans.comment_job import CommentJob, CommentRun, CommentStore
from commentflow.schemas import REQUEST_COLUMNS
from commentflow.session import path_exists
from commentflow.sources.sinks import read_outcomes


def _is_finished(spark: SparkSession, store: CommentStore, run_id: str) -> bool:
    return all(path_exists(spark, store.step_marker(run_id, step)) for step in CommentJob.STEPS)


def last_attempt(spark: SparkSession, store: CommentStore | str, run_id: str) -> tuple[int, CommentRun]:
    """The last finished attempt of a run and its number; 0 is the run itself."""
    store = store if isinstance(store, CommentStore) else CommentStore(store)
    if not _is_finished(spark, store, run_id):
        raise ValueError(f"run {run_id} has not finished; run it again before a retry")
    number, attempt = 0, run_id
    while _is_finished(spark, store, following := f"{run_id}.retry-{number + 1}"):
        number, attempt = number + 1, following
    return number, CommentRun(spark, store, attempt)


def open_failures(spark: SparkSession, store: CommentStore | str, run_id: str) -> DataFrame:
    """The requests of a run that still have no comment, with their present reason."""
    return last_attempt(spark, store, run_id)[1].failures()


def retry_failed_requests(
    subjects: DataFrame, store: CommentStore | str, run_id: str, **options
) -> CommentRun:
    """Try the open failures of a finished run against ``subjects``; comment on what succeeds.

    A failed request stored on n rows gives n comments. The texts are those of the run,
    so they need not be given again. ``options`` are those of :class:`CommentJob`.
    """
    spark = subjects.sparkSession
    number, last = last_attempt(spark, store, run_id)
    failed = read_outcomes(spark, last.store.outcomes(last.run_id), ok=False)
    requests = failed.select(*REQUEST_COLUMNS)
    return CommentJob(requests, subjects, last.store, f"{run_id}.retry-{number + 1}", **options).run()
