"""One digest comment per pull request and day instead of a comment per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.plans.comment_job import CommentJob
from commentflow.schemas import DIGEST_SCHEMA
from commentflow.sources.sinks import (
    append_comments,
    read_outcomes,
    read_run_table,
    write_run_partition,
)


def daily_digests(outcomes: DataFrame) -> DataFrame:
    """Each pull request's texts of a day, every different one once, in one body.

    The texts stand in the order of the earliest request for each, with an empty line
    between them. n_requests counts the successful outcomes gathered, repeated rows
    included. request_id is that of the first request, created_at the time of the last.
    Equal texts are counted before they are gathered, so a digest takes no more memory
    than its body.
    """
    texts = (
        outcomes.where("error_code IS NULL")
        .groupBy("subject_id", F.to_date("requested_at").alias("day"), "body")
        .agg(
            F.min(F.struct("requested_at", "request_id")).alias("first"),
            F.max("requested_at").alias("last_at"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    ordered = F.sort_array(F.collect_list(F.struct("first", "body")))
    return (
        texts.groupBy("subject_id", "day")
        .agg(
            ordered.alias("texts"),
            F.count(F.lit(1)).alias("n_texts"),
            F.sum("n").alias("n_requests"),
            F.max("last_at").alias("created_at"),
        )
        .withColumn("request_id", F.col("texts")[0]["first"]["request_id"])
        .withColumn("body", F.array_join("texts.body", "\n\n"))
        .select(*DIGEST_SCHEMA.names)
    )


class DigestJob(CommentJob):
    """A comment job that appends one comment per pull request and day."""

    STEPS = ("outcomes", "digests", "comments", "failures")

    @property
    def digest_table(self) -> str:
        """The table of digests, partitioned by run."""
        return f"{self.store.root.rstrip('/')}/digests"

    def append_comments(self) -> None:
        """The run's digests, then the comment that each of them makes."""
        if not self.is_done("digests"):
            outcomes = read_outcomes(self.spark, self.store.outcomes(self.run_id), ok=True)
            write_run_partition(daily_digests(outcomes), self.digest_table, self.run_id)
            self._mark_done("digests")
        if not self.is_done("comments"):
            append_comments(self.digests(), self.store.comments, self.run_id)
            self._mark_done("comments")

    def digests(self) -> DataFrame:
        """The digests of this run."""
        return read_run_table(self.spark, self.digest_table, DIGEST_SCHEMA, self.run_id)
