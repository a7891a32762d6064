"""Intake of request files from many senders: what can't be used is set aside, not guessed.

Every file's columns are checked. A misfit file is moved, unchanged, to a folder of
rejected files, and does not stop the others. Of the rest, rows whose target does not
parse go to a quarantine table with their reason, and only the other rows are looked up
and commented.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from commentflow.operators.validate import invalid_requests, valid_requests
from commentflow.plans.comment_job import CommentJob, CommentRun
from commentflow.schemas import QUARANTINE_SCHEMA, REQUEST_COLUMNS, REQUEST_SCHEMA
from commentflow.session import data_files, move_files
from commentflow.sources.sinks import read_run_table, write_run_partition
from commentflow.sources.tables import misfit_files, read_requests


class QuarantineJob(CommentJob):
    """A comment job that sets aside rows whose target does not parse before the lookup.

    Quarantined rows and outcomes together account for every request row once.
    """

    STEPS = ("quarantine", "outcomes", "comments", "failures")

    def __init__(self, requests: DataFrame, *args, **options) -> None:
        super().__init__(valid_requests(requests).select(*REQUEST_COLUMNS), *args, **options)
        self.delivered = requests

    @property
    def quarantine(self) -> str:
        """The table of quarantined rows, partitioned by run like the comments."""
        return f"{self.store.root.rstrip('/')}/quarantine"

    def write_outcomes(self) -> DataFrame:
        """The quarantined rows with their reason, then the outcomes of the others."""
        if not self.is_done("quarantine"):
            write_run_partition(invalid_requests(self.delivered), self.quarantine, self.run_id)
            self._mark_done("quarantine")
        return super().write_outcomes()

    def quarantined(self) -> DataFrame:
        """The rows that this run set aside, as stored, with their reason."""
        return read_run_table(self.spark, self.quarantine, QUARANTINE_SCHEMA, self.run_id)


def set_aside_misfits(spark: SparkSession, inbox: str, rejected: str) -> dict[str, dict[str, str]]:
    """Move request files that don't fit the schema from ``inbox`` to ``rejected``.

    Returns each such file with its problems, by column.
    """
    misfits = misfit_files(spark, data_files(spark, inbox), REQUEST_SCHEMA)
    move_files(spark, list(misfits), rejected)
    return misfits


@dataclass(frozen=True)
class Intake:
    """What became of the files of one intake."""

    rejected: dict[str, dict[str, str]]
    job: QuarantineJob
    run: CommentRun


def import_request_files(
    inbox: str, subjects: DataFrame, store: str, run_id: str | None = None, **options
) -> Intake:
    """Take in all request files of ``inbox``: reject, quarantine, and comment on the rest.

    Rejected files go to ``<store>/rejected``. ``options`` are those of :class:`CommentJob`.
    """
    spark = subjects.sparkSession
    rejected = set_aside_misfits(spark, inbox, f"{store.rstrip('/')}/rejected")
    requests = spark.createDataFrame([], REQUEST_SCHEMA)
    if data_files(spark, inbox):
        requests = read_requests(spark, inbox, check_columns=False)
    job = QuarantineJob(requests, subjects, store, run_id, **options)
    return Intake(rejected, job, job.run())
