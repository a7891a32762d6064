"""Declared schemas, key columns and error codes of the comment job.

Every table is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("repository", StringType()),
        StructField("ref", StringType()),
        StructField("body", StringType()),
    ]
)

SUBJECT_SCHEMA = StructType(
    [
        StructField("subject_id", StringType()),
        StructField("owner", StringType()),
        StructField("repo", StringType()),
        StructField("pull_number", IntegerType()),
    ]
)

LOOKUP_RESPONSE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("response", StringType()),
    ]
)

COMMENT_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("subject_id", StringType()),
        StructField("body", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]
SUBJECT_KEY = ["owner", "repo", "pull_number"]

VALIDATED_COLUMNS = REQUEST_COLUMNS + SUBJECT_KEY + ["error_code"]
OUTCOME_COLUMNS = REQUEST_COLUMNS + SUBJECT_KEY + ["subject_id", "error_code"]
COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]
FAILURE_COLUMNS = ["request_id", "repository", "ref", "error_code"]

OUTCOME_SCHEMA = StructType(
    REQUEST_SCHEMA.fields
    + [
        StructField("owner", StringType()),
        StructField("repo", StringType()),
        StructField("pull_number", IntegerType()),
        StructField("subject_id", StringType()),
        StructField("error_code", StringType()),
    ]
)

FAILURE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("repository", StringType()),
        StructField("ref", StringType()),
        StructField("error_code", StringType()),
    ]
)

# Successful requests whose text the pull request already carried.
SKIPPED_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("subject_id", StringType())]
)

# The one comment that stands on a pull request, since when and as of when.
STANDING_SCHEMA = StructType(
    [
        StructField("subject_id", StringType()),
        StructField("request_id", LongType()),
        StructField("body", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("updated_at", TimestampNTZType()),
        StructField("change", StringType()),
    ]
)

# A pull request's texts of one day in one comment.
DIGEST_SCHEMA = StructType(
    [
        StructField("subject_id", StringType()),
        StructField("day", DateType()),
        StructField("body", StringType()),
        StructField("n_texts", LongType()),
        StructField("n_requests", LongType()),
        StructField("request_id", LongType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    REQUEST_SCHEMA.fields + [StructField("error_code", StringType())]
)

# Failure reasons, in the order a request meets them. A request carries only
# the first one that applies.
MISSING_REPOSITORY = "missing_repository"
MISSING_REF = "missing_ref"
INVALID_REPOSITORY = "invalid_repository"
INVALID_PULL_NUMBER = "invalid_pull_number"
SUBJECT_NOT_FOUND = "subject_not_found"
MISSING_BODY = "missing_body"

ERROR_CODES = [
    MISSING_REPOSITORY,
    MISSING_REF,
    INVALID_REPOSITORY,
    INVALID_PULL_NUMBER,
    SUBJECT_NOT_FOUND,
    MISSING_BODY,
]
VALIDATION_ERROR_CODES = ERROR_CODES[:4]

# Standard file names of the four tables inside a data folder.
TABLE_FILES = {
    "comment_requests": "comment_requests.parquet",
    "pull_subjects": "pull_subjects.parquet",
    "lookup_responses": "lookup_responses.parquet",
    "posted_comments": "posted_comments.parquet",
}
