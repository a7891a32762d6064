"""Structured Streaming form of the comment job."""

from commentflow.streaming.annotate_stream import (
    StreamLayout,
    annotate_stream,
    hot_stream_keys,
    read_outcome_stream,
    read_sink,
    read_stream_comments,
    read_stream_failures,
    read_stream_outcomes,
    run_comment_stream,
    start_comment_stream,
    stream_comments,
    stream_failures,
    stream_requests,
)
from commentflow.streaming.comment_inbox import run_inbox_round

__all__ = [
    "StreamLayout",
    "annotate_stream",
    "hot_stream_keys",
    "read_outcome_stream",
    "read_sink",
    "read_stream_comments",
    "read_stream_failures",
    "read_stream_outcomes",
    "run_comment_stream",
    "run_inbox_round",
    "start_comment_stream",
    "stream_comments",
    "stream_failures",
    "stream_requests",
]
