"""Reports over outcomes: counts that add up, and the distinct-count estimate."""

from __future__ import annotations

import datetime as dt

import pytest

from commentflow.operators import (
    approx_commented_subject_count,
    commented_subject_count,
    comments_per_subject,
    outcome_error_counts,
    repository_outcome_counts,
)
from commentflow.plans import queries as q
from commentflow.plans.annotate import annotate
from commentflow.schemas import REQUEST_SCHEMA, SUBJECT_SCHEMA
from table_helpers import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_estimate_within_five_percent(spark, data_root, name):
    folder = data_dir(data_root, name)
    outcomes = q.outcomes(spark, folder)
    exact = commented_subject_count(outcomes).first()[0]
    estimate = approx_commented_subject_count(outcomes).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_estimate_is_zero_without_successes(spark):
    at = dt.datetime(2026, 3, 2)
    requests = spark.createDataFrame([(1, at, "a/b", "refs/heads/main", "x")], REQUEST_SCHEMA)
    subjects = spark.createDataFrame([("PR_1", "a", "b", 1)], SUBJECT_SCHEMA)
    outcomes = annotate(requests, subjects)
    assert approx_commented_subject_count(outcomes).first()[0] == 0
    assert commented_subject_count(outcomes).first()[0] == 0


def test_counts_add_up(spark, data_root):
    outcomes = q.outcomes(spark, data_dir(data_root, "odd"))
    n = outcomes.count()
    assert sum(r.n_requests for r in outcome_error_counts(outcomes).collect()) == n
    ok = outcomes.where("error_code IS NULL").count()
    assert sum(r.n_comments for r in comments_per_subject(outcomes).collect()) == ok
    per_repo = repository_outcome_counts(outcomes).collect()
    assert sum(r.n_requests for r in per_repo) == n
    assert all(r.n_comments + r.n_failed == r.n_requests for r in per_repo)
    assert sum(1 for r in per_repo if r.repository is None) == 1
