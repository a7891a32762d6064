"""Plan shape: no Python in the hot path, no pair-producing joins, pruned scans."""

from __future__ import annotations

from datetime import datetime

import pytest

from commentflow.operators import validate_requests
from commentflow.plans import queries as q
from commentflow.plans.annotate import annotate, drop_usual_spelling
from commentflow.schemas import REQUEST_SCHEMA, SUBJECT_SCHEMA
from table_helpers import bag, data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin",
             "CartesianProduct", "FlatMapGroupsInPandas", "MapInPandas"]

LAZY_QUERIES = [
    "split_repository", "parse_pull_number", "decode_lookup_responses", "validate_requests",
    "valid_requests", "apply_comment_body", "resolve_subjects", "subject_key_conflicts",
    "comment_receipts", "request_receipt_or_reason", "outcome_error_counts",
    "commented_subject_count", "approx_commented_subject_count", "comments_per_subject",
    "unresolved_subject_keys", "repository_outcome_counts", "lookup_subject_agreement",
    "annotate_from_saved_lookups", "busiest_targets", "comment_history_per_subject",
    "repeated_request_rows", "conflicting_saved_lookups",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir(data_root, "sf0.001")


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_and_no_pair_joins(spark, folder, name):
    plan = plan_text(getattr(q, name)(spark, folder))
    assert not [f for f in FORBIDDEN if f in plan]


def test_shuffle_path_has_no_python_and_no_pair_joins(spark, folder):
    outcomes = annotate(
        q.requests_table(spark, folder), q.subjects_table(spark, folder),
        broadcast_limit_bytes=0, min_hot_rows=1,
    )
    plan = plan_text(outcomes)
    assert not [f for f in FORBIDDEN if f in plan]
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_shuffled_requests_carry_each_name_once_and_keep_their_spelling(spark):
    at = datetime(2026, 3, 2)
    usual = ("a/b", "refs/pull/7/merge")
    targets = [
        usual, usual, ("a/b/c", usual[1]), ("a/b", "refs/pull/07/merge"), ("a/b", "refs/pull/7/head"),
        ("/b", usual[1]), ("a/", usual[1]), ("/", usual[1]), ("a", usual[1]), ("", usual[1]), (None, usual[1]),
        ("a/b", "refs/heads/main"), ("a/b", ""), ("a/b", None), (None, None), ("A/b", usual[1]),
    ]
    rows = [(i, at, repository, ref, "text") for i, (repository, ref) in enumerate(targets)]
    requests = spark.createDataFrame(rows, REQUEST_SCHEMA)
    subjects = spark.createDataFrame([("s1", "a", "b", 7), ("s2", "", "b", 7)], SUBJECT_SCHEMA)
    moved = drop_usual_spelling(validate_requests(requests)).where("request_id < 2").collect()
    assert [(r.owner, r.repo, r.pull_number, r.repository, r.ref) for r in moved] == [("a", "b", 7, None, None)] * 2
    shuffled = annotate(requests, subjects, broadcast_limit_bytes=-1, min_hot_rows=1)
    assert "SortMergeJoin" in plan_text(shuffled)
    assert bag(shuffled.collect()) == bag(annotate(requests, subjects).collect())
    assert sorted((r.request_id, r.repository, r.ref) for r in shuffled.collect()) == [
        (i, *target) for i, target in enumerate(targets)
    ]


def test_projection_reaches_the_scan(spark, folder):
    df = q.split_repository(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<request_id:bigint,repository:string>" in plan


def test_saved_lookup_audit_never_reads_bodies(spark, folder):
    plan = plan_text(q.lookup_subject_agreement(spark, folder))
    assert all("body" not in part.split("\n")[0] for part in plan.split("ReadSchema:")[1:])


def test_job_reads_only_the_partitions_it_needs(spark, folder):
    run = q.comment_run(spark, folder, "plan-check")
    comments_plan = plan_text(run.comments())
    failures_plan = plan_text(run.failures())
    assert "PartitionFilters: [isnotnull(run_id" in comments_plan
    assert all("body" not in part.split("\n")[0] for part in failures_plan.split("ReadSchema:")[1:])


def test_audit_dedups_map_side_before_any_shuffle(spark, folder):
    plan = q.lookup_subject_agreement(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") >= 4


def test_outcome_reads_prune_by_success(spark, folder):
    from commentflow.sources.sinks import read_outcomes

    run = q.comment_run(spark, folder, "prune-check")
    ok_plan = plan_text(read_outcomes(spark, run.store.outcomes(run.run_id), ok=True))
    failed_plan = plan_text(read_outcomes(spark, run.store.outcomes(run.run_id), ok=False))
    assert "PartitionFilters: [isnotnull(ok" in ok_plan and "NOT ok" not in ok_plan
    assert "PartitionFilters: [isnotnull(ok" in failed_plan and "NOT ok" in failed_plan
