"""The comment job without repeated texts: a pull request gets each text once.

A run posts a text only where no comment of the store, whichever run made it, carries
exactly that text on that pull request. Of the requests that want the same new comment, the
earliest makes it. The others are recorded as skipped, apart from the failures.

Texts are compared by their SHA-256 digests: the history is read, but its long texts are
never shuffled or rewritten. Both sides of the comparison are reduced to distinct pairs
before the shuffle, so one text repeated on one pull request by a looping workflow is one
row for each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.plans.comment_job import CommentJob
from commentflow.schemas import COMMENT_COLUMNS, COMMENT_SCHEMA, SKIPPED_SCHEMA
from commentflow.session import path_exists
from commentflow.sources.sinks import (
    append_comments,
    read_comments,
    read_outcomes,
    read_run_table,
    write_run_partition,
)



def _digest() -> Column:
    return F.sha2("body", 256).alias("text_digest")


def new_comments(outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """The comments that successful ``outcomes`` add to ``history``.

    One for each subject and text that the history lacks, from the request with the
    earliest requested_at and, at a tie, the least request_id.
    """
    wanted = outcomes.where("error_code IS NULL").select("*", _digest())
    first = F.min(F.struct("requested_at", "request_id", "body")).alias("first")
    wanted = wanted.groupBy("subject_id", "text_digest").agg(first)
    known = history.select("subject_id", _digest()).distinct()
    return wanted.join(known, ["subject_id", "text_digest"], "left_anti").select(
        "first.request_id", "subject_id", "first.body", F.col("first.requested_at").alias("created_at")
    )


class NewCommentJob(CommentJob):
    """A comment job that appends only texts which the pull request does not carry yet."""

    STEPS = ("outcomes", "comments", "skipped", "failures")

    @property
    def skipped(self) -> str:
        """The table of skipped requests, partitioned by run like the comments."""
        return f"{self.store.root.rstrip('/')}/skipped"

    def append_comments(self) -> None:
        """The run's new comments, then the successful requests that made none."""
        outcomes = read_outcomes(self.spark, self.store.outcomes(self.run_id), ok=True)
        if not self.is_done("comments"):
            # A stopped attempt of this run may have left comments, which don't count.
            history = self.spark.createDataFrame([], COMMENT_SCHEMA)
            if path_exists(self.spark, self.store.comments):
                stored = read_comments(self.spark, self.store.comments, with_run=True)
                history = stored.where(F.col("run_id") != self.run_id)
            posted = new_comments(outcomes, history).select(*COMMENT_COLUMNS)
            append_comments(posted, self.store.comments, self.run_id)
            self._mark_done("comments")
        if not self.is_done("skipped"):
            posted = self.result.comments().select("request_id")
            skipped = outcomes.select("request_id", "subject_id").distinct()
            write_run_partition(skipped.join(posted, "request_id", "left_anti"), self.skipped, self.run_id)
            self._mark_done("skipped")

    def skipped_requests(self) -> DataFrame:
        """Requests of this run whose text their pull request already carried."""
        return read_run_table(self.spark, self.skipped, SKIPPED_SCHEMA, self.run_id)
