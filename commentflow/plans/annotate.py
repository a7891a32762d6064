"""The annotation plan: validate, resolve, choose the text. One lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.operators.body import apply_comment_body
from commentflow.operators.lookup import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    DEFAULT_HOT_KEY_SHARE,
    DEFAULT_MIN_HOT_ROWS,
    HotKey,
    TableSize,
)
from commentflow.operators.resolve import check_subjects, resolve_subjects
from commentflow.operators.validate import validate_requests

# How a validated key is usually written in the request's columns.
USUAL_SPELLING = {
    "repository": "concat(owner, '/', repo)",
    "ref": "concat('refs/pull/', pull_number, '/merge')",
}


def drop_usual_spelling(validated: DataFrame) -> DataFrame:
    """``validated`` with a null repository or ref where the parsed key tells its text.

    A lookup that shuffles the requests then moves each name once.
    """
    return validated.withColumns({c: F.expr(f"nullif({c}, {text})") for c, text in USUAL_SPELLING.items()})


def restore_usual_spelling(rows: DataFrame) -> DataFrame:
    """Undo :func:`drop_usual_spelling`; a text that was null has no complete key, and stays null."""
    return rows.withColumns({c: F.expr(f"coalesce({c}, {text})") for c, text in USUAL_SPELLING.items()})


def annotate(
    requests: DataFrame,
    subjects: DataFrame,
    body: str | Column | None = None,
    *,
    subject_size: TableSize | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    hot_keys: list[HotKey] | None = None,
    hot_key_share: float | None = DEFAULT_HOT_KEY_SHARE,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    co_located: bool = False,
) -> DataFrame:
    """Outcomes: every request row with its key, subject id and first failure.

    The steps run in the order a single request meets them: validation, the
    subject lookup, then the body, so ``missing_body`` never hides an earlier
    failure. ``body`` is the stored column by default, or one constant text.
    Works on batch and streaming ``requests`` alike; ``subjects`` is static.
    """
    if subject_size is None:
        subject_size = check_subjects(subjects)
    validated = validate_requests(requests)
    shuffled = subject_size.bytes > broadcast_limit_bytes
    resolved = resolve_subjects(
        drop_usual_spelling(validated) if shuffled else validated,
        subjects,
        subject_size=subject_size,
        broadcast_limit_bytes=broadcast_limit_bytes,
        hot_keys=hot_keys,
        hot_key_share=hot_key_share,
        min_hot_rows=min_hot_rows,
        co_located=co_located,
    )
    return apply_comment_body(restore_usual_spelling(resolved) if shuffled else resolved, body)
