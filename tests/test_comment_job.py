"""The batch comment job: writes, invariants, rejection and resumption."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from commentflow.operators import SubjectKeyConflictError, check_subjects, subject_key_conflicts
from commentflow.plans import CommentJob, CommentStore, run_comment_job
from commentflow.plans import queries as q
from commentflow.schemas import SUBJECT_SCHEMA
from commentflow.session import new_work_dir, path_exists
from table_helpers import bag, data_dir, duck_views


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir(data_root, "odd")


def test_comments_and_failures_partition_the_requests(spark, folder):
    run = run_comment_job(
        q.requests_table(spark, folder), q.subjects_table(spark, folder), new_work_dir(spark, "t")
    )
    outcomes, comments, failures = run.outcomes(), run.comments(), run.failures()
    n = q.requests_table(spark, folder).count()
    assert outcomes.count() == n
    assert comments.count() + failures.count() == n
    assert comments.where(F.col("body").isNull()).count() == 0
    con = duck_views(folder)
    assert bag(comments.collect()) == bag(con.execute(q.APPENDED_COMMENTS_SQL).fetchall())
    assert bag(failures.collect()) == bag(con.execute(q.FAILED_REQUESTS_SQL).fetchall())


def test_two_runs_leave_every_comment_twice(spark, folder):
    store = CommentStore(new_work_dir(spark, "twice"))
    requests, subjects = q.requests_table(spark, folder), q.subjects_table(spark, folder)
    first = run_comment_job(requests, subjects, store)
    second = run_comment_job(requests, subjects, store)
    assert first.run_id != second.run_id
    once = bag(first.comments().collect())
    assert bag(second.history().collect()) == once + once


def test_resumed_run_is_in_the_table_once(spark, folder):
    store = CommentStore(new_work_dir(spark, "resume"))
    requests, subjects = q.requests_table(spark, folder), q.subjects_table(spark, folder)
    job = CommentJob(requests, subjects, store)
    job.write_outcomes()
    # A stopped first attempt: part of the run's comments were written, but
    # the step never committed. A made-up partial partition stands for it.
    partial = q.outcomes(spark, folder).where("error_code IS NULL").limit(5)
    from commentflow.sources import append_comments

    append_comments(partial, store.comments, job.run_id)
    assert not job.is_done("comments")
    again = CommentJob(requests, subjects, store, run_id=job.run_id).run()
    expected = duck_views(folder).execute(q.APPENDED_COMMENTS_SQL).fetchall()
    assert bag(again.history().collect()) == bag(expected)
    assert bag(again.failures().collect()) == bag(
        duck_views(folder).execute(q.FAILED_REQUESTS_SQL).fetchall()
    )


def test_repartitioned_input_gives_the_same_outcomes(spark, folder):
    requests = q.requests_table(spark, folder)
    subjects = q.subjects_table(spark, folder)
    a = run_comment_job(requests, subjects, new_work_dir(spark, "a")).outcomes()
    b = run_comment_job(
        requests.repartition(13).sortWithinPartitions(F.rand(3)),
        subjects.repartition(5),
        new_work_dir(spark, "b"),
    ).outcomes()
    assert bag(a.collect()) == bag(b.collect())


def _conflicting_subjects(spark):
    # Made-up subjects: one key twice, one id missing.
    return spark.createDataFrame(
        [("PR_1", "acme", "app", 1), ("PR_2", "acme", "app", 1), (None, "acme", "app", 2),
         ("PR_3", "acme", "app", 3)],
        SUBJECT_SCHEMA,
    )


def test_subject_key_conflicts_lists_bad_keys(spark):
    got = sorted(tuple(r) for r in subject_key_conflicts(_conflicting_subjects(spark)).collect())
    assert got == [("acme", "app", 1, 2), ("acme", "app", 2, 1)]


def test_keys_with_one_checksum_do_not_conflict(spark):
    rows = [("PR_1", "acme", None, 1), ("PR_2", None, "acme", 1)]  # a checksum passes over nulls
    assert check_subjects(spark.createDataFrame(rows, SUBJECT_SCHEMA)).rows == 2


def test_conflicting_subjects_stop_the_job_before_any_write(spark, folder):
    root = new_work_dir(spark, "conflict")
    with pytest.raises(SubjectKeyConflictError):
        run_comment_job(q.requests_table(spark, folder), _conflicting_subjects(spark), root)
    assert not path_exists(spark, root)


def test_store_layout_partitions_by_run(spark, folder):
    run = run_comment_job(
        q.requests_table(spark, folder), q.subjects_table(spark, folder),
        new_work_dir(spark, "layout"), run_id="nightly-1",
    )
    comments_dir = run.store.comments
    assert os.path.isdir(comments_dir.replace("file:", "") + "/run_id=nightly-1")
    outcomes_dir = run.store.outcomes("nightly-1").replace("file:", "")
    parts = sorted(os.listdir(outcomes_dir))
    assert "ok=true" in parts and "ok=false" in parts
    assert "_SUCCESS" in parts


def test_quarantine_and_valid_rows_account_for_every_request(spark, folder):
    from commentflow.plans import quarantine_invalid_requests
    from commentflow.sources import read_quarantine

    quarantine = new_work_dir(spark, "quarantine")
    requests = q.requests_table(spark, folder)
    valid = quarantine_invalid_requests(requests, quarantine)
    held = read_quarantine(spark, quarantine)
    assert valid.count() + held.count() == requests.count()
    assert held.where(F.col("error_code").isNull()).count() == 0
    assert bag(held.collect()) == bag(duck_views(folder).execute(q.QUARANTINED_REQUESTS_SQL).fetchall())


def test_append_comments_takes_outcomes_or_comments(spark, folder):
    from commentflow.operators import comments_of
    from commentflow.sources import append_comments, read_comments

    outcomes = q.outcomes(spark, folder)
    table = new_work_dir(spark, "append")
    append_comments(outcomes, table, "from-outcomes")
    append_comments(comments_of(outcomes), table, "from-comments")
    a = read_comments(spark, table, "from-outcomes").collect()
    b = read_comments(spark, table, "from-comments").collect()
    assert bag(a) == bag(b)
    assert bag(a) == bag(duck_views(folder).execute(q.APPENDED_COMMENTS_SQL).fetchall())


def test_resumed_run_skips_finished_steps(spark, folder):
    store = CommentStore(new_work_dir(spark, "skip"))
    requests, subjects = q.requests_table(spark, folder), q.subjects_table(spark, folder)
    job = CommentJob(requests, subjects, store)
    assert job.status() == {"outcomes": False, "comments": False, "failures": False}
    job.write_outcomes()
    job.append_comments()
    assert job.status() == {"outcomes": True, "comments": True, "failures": False}
    partition = store.comments.replace("file:", "") + f"/run_id={job.run_id}"
    before = {f: os.path.getmtime(os.path.join(partition, f)) for f in os.listdir(partition)}
    again = CommentJob(requests, subjects, store, run_id=job.run_id)
    again.run()
    after = {f: os.path.getmtime(os.path.join(partition, f)) for f in os.listdir(partition)}
    assert before == after
    assert again.status() == {"outcomes": True, "comments": True, "failures": True}
    expected = duck_views(folder).execute(q.FAILED_REQUESTS_SQL).fetchall()
    assert bag(again.result.failures().collect()) == bag(expected)
