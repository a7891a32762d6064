"""Each standard query equals the SQL stated beside it, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from commentflow.plans import queries as q
from commentflow.plans.annotate import annotate
from commentflow.operators import annotate_from_saved_lookups
from table_helpers import bag, data_dir, duck_views

QUERY_SQL = {
    "read_requests": q.STORED_REQUESTS_SQL,
    "split_repository": q.SPLIT_REPOSITORY_SQL,
    "parse_pull_number": q.PARSE_PULL_NUMBER_SQL,
    "decode_lookup_responses": q.DECODED_RESPONSES_SQL,
    "validate_requests": q.VALIDATED_SQL,
    "valid_requests": q.VALID_REQUESTS_SQL,
    "quarantine_invalid_requests": q.QUARANTINED_REQUESTS_SQL,
    "apply_comment_body": q.COMMENT_BODY_SQL,
    "resolve_subjects": q.RESOLVED_SQL,
    "subject_key_conflicts": q.SUBJECT_KEY_CONFLICTS_SQL,
    "annotate_requests": q.OUTCOMES_SQL,
    "annotate_requests_fixed_body": q.FIXED_BODY_OUTCOMES_SQL,
    "post_request_comments": q.APPENDED_COMMENTS_SQL,
    "failed_requests": q.FAILED_REQUESTS_SQL,
    "comment_receipts": q.COMMENT_RECEIPTS_SQL,
    "request_receipt_or_reason": q.RECEIPT_OR_REASON_SQL,
    "outcome_error_counts": q.OUTCOME_ERROR_COUNTS_SQL,
    "commented_subject_count": q.COMMENTED_SUBJECT_COUNT_SQL,
    "comments_per_subject": q.COMMENTS_PER_SUBJECT_SQL,
    "unresolved_subject_keys": q.UNRESOLVED_SUBJECT_KEYS_SQL,
    "repository_outcome_counts": q.REPOSITORY_OUTCOME_COUNTS_SQL,
    "lookup_subject_agreement": q.LOOKUP_SUBJECT_AGREEMENT_SQL,
    "annotate_from_saved_lookups": q.SAVED_LOOKUP_OUTCOMES_SQL,
    "repeated_request_rows": q.REPEATED_REQUEST_ROWS_SQL,
    "conflicting_saved_lookups": q.CONFLICTING_SAVED_LOOKUPS_SQL,
    "busiest_targets": q.BUSIEST_TARGETS_SQL,
    "comment_history_per_subject": q.COMMENT_HISTORY_PER_SUBJECT_SQL,
    "build_subjects_from_lookups": q.BUILT_SUBJECTS_SQL,
    "suggest_missed_subjects": q.SUGGESTED_SUBJECTS_SQL,
    "keep_standing_comments": q.STANDING_COMMENTS_SQL,
    "post_daily_digests": q.DAILY_DIGESTS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return data_dir(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_equals_stated_sql(spark, folder, name):
    got = getattr(q, name)(spark, folder)
    expected = duck_views(folder).execute(QUERY_SQL[name]).fetchall()
    assert bag(got.collect()) == bag(expected)


def test_salted_plan_equals_stated_sql(spark, data_root):
    """The shuffle path, forced, with every repeated key salted, on dirty data."""
    folder = data_dir(data_root, "odd")
    outcomes = annotate(
        q.requests_table(spark, folder),
        q.subjects_table(spark, folder),
        broadcast_limit_bytes=0,
        hot_key_share=0.001,
        min_hot_rows=2,
    )
    plan = outcomes._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange" in plan
    expected = duck_views(folder).execute(q.OUTCOMES_SQL).fetchall()
    assert bag(outcomes.collect()) == bag(expected)


def test_saved_lookup_shuffle_path_equals_stated_sql(spark, data_root):
    folder = data_dir(data_root, "odd")
    got = annotate_from_saved_lookups(
        q.requests_table(spark, folder), q.responses_table(spark, folder), broadcast_limit_bytes=0
    )
    expected = duck_views(folder).execute(q.SAVED_LOOKUP_OUTCOMES_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)


def test_counts_at_larger_scale(spark, data_root):
    folder = data_dir(data_root, "sf0.01")
    got = q.outcome_error_counts(spark, folder)
    expected = duck_views(folder).execute(q.OUTCOME_ERROR_COUNTS_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)
    assert sum(r.n_requests for r in got.collect()) == q.requests_table(spark, folder).count()
