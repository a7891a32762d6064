"""Bulk pull request comments on Spark.

Given a table or stream of comment requests, each naming a repository path, a
git ref and a text, parse and validate the target, resolve it against a table
of known pull requests, append one comment per successful request to a
comments table, and give every request either a receipt or the first reason it
failed. Everything runs as built-in DataFrame and Structured Streaming
operations; no external service is called.
"""

from commentflow.plans import (
    CommentJob,
    CommentRun,
    CommentStore,
    annotate,
    run_comment_job,
)

__all__ = ["CommentJob", "CommentRun", "CommentStore", "annotate", "run_comment_job"]
