"""The batch comment job: resolve requests, append comments, record failures.

A job run works in a *store*, a folder holding three things::

    <store>/comments/run_id=<id>/...            the comments table (all runs)
    <store>/failures/run_id=<id>/...            the failures table (all runs)
    <store>/outcomes/run_id=<id>/ok=true|false/ the outcomes of all runs

Steps, each safe to repeat:

1. Check the subjects table; a repeated key or a null id stops the job
   before anything is written.
2. Write the run's outcomes. The expensive join runs once; reading the
   written table back cuts the lineage for the two steps after it.
3. Replace the run's partition of the comments table with its successful
   outcomes.
4. Replace the run's partition of the failures table with its failed ones.

After each of steps 2 to 4 has committed, an empty marker file records it
(``<store>/runs/<id>/done/<step>``). A job stopped anywhere is finished by
running it again with the same run id: finished steps are skipped, and an
unfinished step overwrites only its own run's data, so the tables end as if
the run had finished once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from commentflow.operators.lookup import DEFAULT_BROADCAST_LIMIT_BYTES
from commentflow.operators.reports import comments_of, failed_requests
from commentflow.operators.resolve import check_subjects
from commentflow.plans.annotate import annotate
from commentflow.session import check_name, path_exists, touch
from commentflow.sources.sinks import (
    append_comments,
    read_comments,
    read_failures,
    read_outcomes,
    write_failures,
    write_outcomes,
)


@dataclass(frozen=True)
class CommentStore:
    """Folder layout of the comments and failures tables and per-run outcomes."""

    root: str

    @property
    def comments(self) -> str:
        return f"{self.root.rstrip('/')}/comments"

    @property
    def failures(self) -> str:
        return f"{self.root.rstrip('/')}/failures"

    @property
    def all_outcomes(self) -> str:
        return f"{self.root.rstrip('/')}/outcomes"

    def outcomes(self, run_id: str) -> str:
        return f"{self.all_outcomes}/run_id={check_name(run_id)}"

    def step_marker(self, run_id: str, step: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{check_name(run_id)}/done/{check_name(step)}"


@dataclass(frozen=True)
class CommentRun:
    """Handle on one run's results in a store."""

    spark: SparkSession
    store: CommentStore
    run_id: str

    def outcomes(self) -> DataFrame:
        return read_outcomes(self.spark, self.store.outcomes(self.run_id))

    def comments(self) -> DataFrame:
        """The comments this run appended."""
        return read_comments(self.spark, self.store.comments, self.run_id)

    def failures(self) -> DataFrame:
        """The failed requests this run recorded."""
        return read_failures(self.spark, self.store.failures, self.run_id)

    def history(self) -> DataFrame:
        """The whole comments table, every run included."""
        return read_comments(self.spark, self.store.comments)


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


class CommentJob:
    """One run of the comment job, step by step or all at once."""

    def __init__(
        self,
        requests: DataFrame,
        subjects: DataFrame,
        store: CommentStore | str,
        run_id: str | None = None,
        body: str | Column | None = None,
        *,
        broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
        **join_options,
    ) -> None:
        self.spark = requests.sparkSession
        self.requests = requests
        self.subjects = subjects
        self.store = store if isinstance(store, CommentStore) else CommentStore(store)
        self.run_id = check_name(run_id or new_run_id())
        self.body = body
        self.broadcast_limit_bytes = broadcast_limit_bytes
        self.join_options = join_options

    STEPS = ("outcomes", "comments", "failures")

    @property
    def result(self) -> CommentRun:
        return CommentRun(self.spark, self.store, self.run_id)

    def is_done(self, step: str) -> bool:
        """Whether ``step`` of this run has committed."""
        return path_exists(self.spark, self.store.step_marker(self.run_id, step))

    def status(self) -> dict[str, bool]:
        """Which steps of this run have committed."""
        return {step: self.is_done(step) for step in self.STEPS}

    def _mark_done(self, step: str) -> None:
        touch(self.spark, self.store.step_marker(self.run_id, step))

    def write_outcomes(self) -> DataFrame:
        """Steps 1 and 2, unless done; returns the written outcomes."""
        folder = self.store.outcomes(self.run_id)
        if not self.is_done("outcomes"):
            subject_size = check_subjects(self.subjects)
            outcomes = annotate(
                self.requests,
                self.subjects,
                self.body,
                subject_size=subject_size,
                broadcast_limit_bytes=self.broadcast_limit_bytes,
                **self.join_options,
            )
            write_outcomes(outcomes, folder)
            self._mark_done("outcomes")
        return read_outcomes(self.spark, folder)

    def append_comments(self) -> None:
        """Step 3, unless done: the run's comments, one per successful request row."""
        if self.is_done("comments"):
            return
        outcomes = read_outcomes(self.spark, self.store.outcomes(self.run_id), ok=True)
        append_comments(comments_of(outcomes), self.store.comments, self.run_id)
        self._mark_done("comments")

    def write_failures(self) -> None:
        """Step 4, unless done: the run's failed request rows with their first reason."""
        if self.is_done("failures"):
            return
        outcomes = read_outcomes(self.spark, self.store.outcomes(self.run_id), ok=False)
        write_failures(failed_requests(outcomes), self.store.failures, self.run_id)
        self._mark_done("failures")

    def run(self) -> CommentRun:
        """All steps not yet done; finishes a stopped run given the same run id."""
        self.write_outcomes()
        self.append_comments()
        self.write_failures()
        return self.result


def run_comment_job(
    requests: DataFrame,
    subjects: DataFrame,
    store: CommentStore | str,
    run_id: str | None = None,
    body: str | Column | None = None,
    **options,
) -> CommentRun:
    """Run (or finish) one comment job and return a handle on its results."""
    return CommentJob(requests, subjects, store, run_id, body, **options).run()

