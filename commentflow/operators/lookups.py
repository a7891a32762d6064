"""Operators over saved lookup responses: decoding, annotation and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.functions.responses import decode_subject_id
from commentflow.operators.body import apply_comment_body
from commentflow.operators.lookup import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    lookup_join,
    measure,
)
from commentflow.operators.validate import validate_requests
from commentflow.session import checkpointed
from commentflow.schemas import OUTCOME_COLUMNS, SUBJECT_KEY, SUBJECT_NOT_FOUND


def decode_lookup_responses(responses: DataFrame) -> DataFrame:
    """One row per response: request_id and the decoded subject id (or null)."""
    return responses.select(
        "request_id", decode_subject_id(F.col("response")).alias("subject_id")
    )


def saved_subject_ids(responses: DataFrame) -> DataFrame:
    """One decoded subject id per request_id that has any.

    Where retries saved different ids, the smallest is kept, so the choice is
    the same on every run. The aggregation combines map-side, so a request_id
    answered many times costs one partial row per task.
    """
    return (
        decode_lookup_responses(responses)
        .where(F.col("subject_id").isNotNull())
        .groupBy("request_id")
        .agg(F.min("subject_id").alias("subject_id"))
    )


def conflicting_saved_lookups(responses: DataFrame) -> DataFrame:
    """Request_ids whose saved responses disagree: two ids, or an id and none.

    Columns: request_id; n_ids, the distinct decoded ids; n_without_id, the
    responses that carry no id; n_responses, all responses, repeats counted.
    A retry that got another answer shows up here; for such requests a saved
    lookup cannot be trusted blindly.
    """
    n_ids = F.count_distinct("subject_id")
    n_without_id = F.count_if(F.col("subject_id").isNull())
    return (
        decode_lookup_responses(responses)
        .groupBy("request_id")
        .agg(
            n_ids.alias("n_ids"),
            n_without_id.alias("n_without_id"),
            F.count(F.lit(1)).alias("n_responses"),
        )
        .where((F.col("n_ids") > 1) | ((F.col("n_ids") == 1) & (F.col("n_without_id") > 0)))
    )


def annotate_from_saved_lookups(
    requests: DataFrame,
    responses: DataFrame,
    body: str | Column | None = None,
    *,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Outcomes whose subject id comes from saved responses, not the subjects table.

    The key columns and validation codes are those of validate_requests; the
    subject id is the decoded id saved for the request_id, and a request with
    none fails with ``subject_not_found``, after any validation failure and
    before ``missing_body``. A request that fails validation is never looked up. Responses for unknown request_ids are ignored.
    The decoded ids are kept in the session's checkpoint folder when it names
    one.
    """
    # Written once to the shared checkpoint folder: the size measurement and
    # the join then read the decoded ids instead of parsing the JSON twice.
    ids = checkpointed(saved_subject_ids(responses))
    joined = lookup_join(
        validate_requests(requests),
        ids,
        ["request_id"],
        right_size=measure(ids),
        broadcast_limit_bytes=broadcast_limit_bytes,
    ).withColumn("subject_id", F.when(F.col("error_code").isNull(), F.col("subject_id")))
    not_found = F.when(F.col("subject_id").isNull(), F.lit(SUBJECT_NOT_FOUND))
    resolved = joined.withColumn("error_code", F.coalesce(F.col("error_code"), not_found))
    return apply_comment_body(resolved.select(*OUTCOME_COLUMNS), body)


def subject_evidence(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """What the saved responses say about each target: the least and greatest id decoded.

    Columns: owner, repo, pull_number, subject_id, other_subject_id. The two ids are equal
    where all answers agree. A response answers for the target of the request with its
    request_id. Targets without a decoded id, and requests that fail validation, are absent.
    """
    targets = (
        validate_requests(requests)
        .where(F.col("error_code").isNull())
        .select("request_id", *SUBJECT_KEY)
        .distinct()
    )
    ids = decode_lookup_responses(responses).where(F.col("subject_id").isNotNull()).distinct()
    return (
        targets.join(ids, "request_id")
        .groupBy(*SUBJECT_KEY)
        .agg(F.min("subject_id").alias("subject_id"), F.max("subject_id").alias("other_subject_id"))
    )


def lookup_subject_agreement(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Does each saved subject id equal the one resolved from the request's key?

    One row per distinct (request_id, decoded id) whose request_id is among
    the outcomes: request_id, lookup_id, resolved_id, agrees. Both sides are
    reduced to distinct rows, combining map-side, before they are joined on
    request_id, so repeated responses and repeated requests add nothing.
    """
    saved = (
        decode_lookup_responses(responses)
        .where(F.col("subject_id").isNotNull())
        .select("request_id", F.col("subject_id").alias("lookup_id"))
        .dropDuplicates(["request_id", "lookup_id"])
    )
    # Rows equal in request_id are copies of one request, so they resolve alike
    # and one distinct (request_id, subject_id) pair remains per request. The
    # dedup is hash-based (no sort) and combines map-side, so even a request
    # copied onto a third of all rows is one partial row per task before the
    # shuffle.
    resolved = outcomes.select(
        "request_id", F.col("subject_id").alias("resolved_id")
    ).dropDuplicates(["request_id", "resolved_id"])
    return saved.join(resolved, "request_id", "inner").select(
        "request_id",
        "lookup_id",
        "resolved_id",
        F.coalesce(F.col("lookup_id") == F.col("resolved_id"), F.lit(False)).alias(
            "agrees"
        ),
    )
