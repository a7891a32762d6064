"""Plans: the annotation plan, the batch comment job and the standard queries."""

from commentflow.plans.annotate import annotate
from commentflow.plans.comment_job import (
    CommentJob,
    CommentRun,
    CommentStore,
    new_run_id,
    run_comment_job,
)
from commentflow.plans.quarantine import quarantine_invalid_requests

__all__ = [
    "CommentJob",
    "CommentRun",
    "CommentStore",
    "annotate",
    "new_run_id",
    "quarantine_invalid_requests",
    "run_comment_job",
]
