"""One standing comment per pull request, edited to the newest text.

A run reduces its comments to the newest one of each pull request and lays them over the
standing comments of the run before. The result is a new partition of the standing table:
the former one stays as it is, so a run that fails changes nothing. A late request, older
than what stands, edits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.operators.reports import comments_of
from commentflow.plans.comment_job import CommentJob
from commentflow.schemas import STANDING_SCHEMA
from commentflow.sources.sinks import read_outcomes, read_run_table, write_run_partition


def standing_comments(comments: DataFrame, former: DataFrame) -> DataFrame:
    """The comment that stands on each pull request after ``comments`` were made.

    ``former`` holds earlier comments, or standing comments, which have updated_at too.
    The newest comment has the latest time, then the greatest request_id, then the last
    body in code-point order. ``change`` is 'created', 'edited' or 'unchanged'.
    """

    def sides(df: DataFrame, is_former: bool) -> DataFrame:
        updated = F.col("updated_at") if "updated_at" in df.columns else F.col("created_at")
        newest = F.struct(updated.alias("updated_at"), "request_id", "body")
        return df.select("subject_id", "created_at", newest.alias("newest"), F.lit(is_former).alias("former"))

    stood = F.max(F.when(F.col("former"), F.col("newest")))
    change = F.when(F.col("stood").isNull(), "created").when(F.col("stood.body") == F.col("newest.body"), "unchanged")
    return (
        sides(comments, False)
        .union(sides(former, True))
        .groupBy("subject_id")
        .agg(F.max("newest").alias("newest"), stood.alias("stood"), F.min("created_at").alias("created_at"))
        .select("subject_id", "newest.*", "created_at", change.otherwise("edited").alias("change"))
        .select(*STANDING_SCHEMA.names)
    )


class StandingCommentJob(CommentJob):
    """A comment job that edits standing comments instead of appending further ones.

    ``former`` is the comment history at first, and later the ``standing()`` of the run
    before.
    """

    STEPS = ("outcomes", "comments", "failures")

    def __init__(self, requests: DataFrame, subjects: DataFrame, former: DataFrame, *args, **options) -> None:
        super().__init__(requests, subjects, *args, **options)
        self.former = former

    @property
    def standing_table(self) -> str:
        """The table of standing comments, partitioned by run."""
        return f"{self.store.root.rstrip('/')}/standing"

    def append_comments(self) -> None:
        """Store the standing comments as they are after this run."""
        if not self.is_done("comments"):
            outcomes = read_outcomes(self.spark, self.store.outcomes(self.run_id), ok=True)
            standing = standing_comments(comments_of(outcomes), self.former)
            write_run_partition(standing, self.standing_table, self.run_id)
            self._mark_done("comments")

    def standing(self) -> DataFrame:
        """The comment that stands on each pull request after this run."""
        return read_run_table(self.spark, self.standing_table, STANDING_SCHEMA, self.run_id)
