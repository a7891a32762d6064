"""Validation of request targets, before any lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.functions.keys import parse_pull_number, split_repository
from commentflow.schemas import (
    INVALID_PULL_NUMBER,
    INVALID_REPOSITORY,
    MISSING_REF,
    MISSING_REPOSITORY,
    REQUEST_COLUMNS,
    SUBJECT_KEY,
    VALIDATED_COLUMNS,
)


def _missing(col: Column) -> Column:
    return col.isNull() | (col == F.lit(""))


def validation_error() -> Column:
    """First validation failure of a row with parsed key columns, else null."""
    return (
        F.when(_missing(F.col("repository")), F.lit(MISSING_REPOSITORY))
        .when(_missing(F.col("ref")), F.lit(MISSING_REF))
        .when(F.col("repo").isNull(), F.lit(INVALID_REPOSITORY))
        .when(F.col("pull_number").isNull(), F.lit(INVALID_PULL_NUMBER))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests plus owner, repo, pull_number and their first validation error.

    Empty owner or repo (``/b``, ``a/``) is valid here; body is not checked.
    A row with no error has a complete, non-null key.
    """
    target = split_repository(F.col("repository"))
    parsed = requests.select(
        *REQUEST_COLUMNS,
        target.getField("owner").alias("owner"),
        target.getField("repo").alias("repo"),
        parse_pull_number(F.col("ref")).alias("pull_number"),
    )
    return parsed.withColumn("error_code", validation_error()).select(*VALIDATED_COLUMNS)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Rows whose target parses, with their key, ready for the lookup."""
    return (
        validate_requests(requests)
        .where(F.col("error_code").isNull())
        .select(*REQUEST_COLUMNS, *SUBJECT_KEY)
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Rows whose target does not parse: the stored columns and the reason."""
    return (
        validate_requests(requests)
        .where(F.col("error_code").isNotNull())
        .select(*REQUEST_COLUMNS, "error_code")
    )


def repeated_request_rows(requests: DataFrame) -> DataFrame:
    """Request_ids stored on more than one row: request_id, n_rows.

    Repeated rows are each commented, as the host would do for a request
    delivered twice; this report shows how many such copies a table carries.
    """
    return (
        requests.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
