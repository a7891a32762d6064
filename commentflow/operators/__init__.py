"""Table operators: validation, lookup, body choice, reports and audits."""

from commentflow.operators.body import apply_comment_body, with_body
from commentflow.operators.lookup import (
    HotKey,
    TableSize,
    find_hot_keys,
    lookup_join,
    measure,
)
from commentflow.operators.lookups import (
    annotate_from_saved_lookups,
    conflicting_saved_lookups,
    decode_lookup_responses,
    lookup_subject_agreement,
    saved_subject_ids,
)
from commentflow.operators.reports import (
    approx_commented_subject_count,
    busiest_targets,
    comment_history_per_subject,
    comment_receipts,
    commented_subject_count,
    comments_of,
    comments_per_subject,
    failed_requests,
    outcome_error_counts,
    repository_outcome_counts,
    request_receipt_or_reason,
    unresolved_subject_keys,
)
from commentflow.operators.resolve import (
    SubjectKeyConflictError,
    check_subjects,
    hot_subject_keys,
    resolve_subjects,
    subject_key_conflicts,
)
from commentflow.operators.validate import (
    invalid_requests,
    repeated_request_rows,
    valid_requests,
    validate_requests,
)

__all__ = [
    "HotKey",
    "SubjectKeyConflictError",
    "TableSize",
    "annotate_from_saved_lookups",
    "apply_comment_body",
    "approx_commented_subject_count",
    "busiest_targets",
    "check_subjects",
    "comment_history_per_subject",
    "comment_receipts",
    "commented_subject_count",
    "comments_of",
    "comments_per_subject",
    "conflicting_saved_lookups",
    "decode_lookup_responses",
    "failed_requests",
    "find_hot_keys",
    "hot_subject_keys",
    "invalid_requests",
    "lookup_join",
    "lookup_subject_agreement",
    "measure",
    "outcome_error_counts",
    "repository_outcome_counts",
    "repeated_request_rows",
    "request_receipt_or_reason",
    "resolve_subjects",
    "saved_subject_ids",
    "subject_key_conflicts",
    "unresolved_subject_keys",
    "valid_requests",
    "validate_requests",
    "with_body",
]
