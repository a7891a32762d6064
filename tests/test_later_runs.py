"""What later runs do with what earlier ones stored: retries, new texts only, reports, inbox rounds."""

from __future__ import annotations

import datetime as dt

import pytest

from commentflow.operators.confirmations import owed_comments, surplus_receipts
from commentflow.operators.reports import comment_receipts, finished_runs
from commentflow.operators.resolve import (
    SubjectKeyConflictError,
    subject_key_conflicts,
    suggest_missed_subjects,
)
from commentflow.plans import CommentStore, run_comment_job
from commentflow.plans.build_subjects import (
    build_subjects,
    read_built_subjects,
    read_subject_conflicts,
)
from commentflow.plans.daily_digests import DigestJob
from commentflow.plans.intake import QuarantineJob, import_request_files
from commentflow.plans.new_comments import NewCommentJob
from commentflow.plans.retry import open_failures, retry_failed_requests
from commentflow.plans.standing_comments import StandingCommentJob
from commentflow.schemas import COMMENT_SCHEMA, LOOKUP_RESPONSE_SCHEMA, REQUEST_SCHEMA, SUBJECT_SCHEMA
from commentflow.session import data_files, new_work_dir
from commentflow.sources.sinks import read_all_outcomes
from commentflow.streaming import run_inbox_round
from table_helpers import bag


def at(hour):
    return dt.datetime(2026, 3, 2, hour)


# Made-up requests: pull 1 is known from the start, pull 2 later, pull 9 never.
REQUESTS = [
    (1, at(3), "a/b", "refs/pull/1/merge", "hello"),
    (2, at(1), "a/b", "refs/pull/1/merge", "hello"),
    (3, at(2), "a/b", "refs/pull/2/merge", "hello"),
    (3, at(2), "a/b", "refs/pull/2/merge", "hello"),
    (4, at(4), "a/b", "refs/pull/9/merge", "late"),
    (5, at(5), "a/b", "refs/pull/2/merge", None),
    (6, at(6), None, "refs/pull/1/merge", "x"),
    (7, at(7), "a/b", "refs/pull/1/merge", ""),
]
SUBJECTS = [("PR_1", "a", "b", 1), ("PR_2", "a", "b", 2)]


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)


@pytest.fixture
def subjects(spark):
    return spark.createDataFrame(SUBJECTS, SUBJECT_SCHEMA)


@pytest.fixture
def store(spark):
    return CommentStore(new_work_dir(spark, "later-runs"))


def test_retry_posts_each_failed_row_once(spark, requests, subjects, store):
    run = run_comment_job(requests, subjects.where("pull_number = 1"), store)
    first = run.comments().collect()
    second = retry_failed_requests(subjects, store, run.run_id)
    assert [r.request_id for r in second.comments().collect()] == [3, 3]
    reasons = {r.request_id: r.error_code for r in open_failures(spark, store, run.run_id).collect()}
    assert reasons == {4: "subject_not_found", 5: "missing_body", 6: "missing_repository"}
    third = retry_failed_requests(subjects, store, run.run_id)
    assert third.comments().count() == 0 and third.failures().count() == 3
    once = run_comment_job(requests, subjects, new_work_dir(spark, "once"))
    assert bag(run.history().collect()) == bag(once.comments().collect())
    assert bag(run.comments().collect()) == bag(first)


def test_stopped_retry_is_finished_by_the_next_call(spark, requests, subjects, store, monkeypatch):
    run = run_comment_job(requests, subjects.where("pull_number = 1"), store)
    with monkeypatch.context() as patch:
        patch.setattr("commentflow.plans.comment_job.write_failures", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retry_failed_requests(subjects, store, run.run_id)
    assert open_failures(spark, store, run.run_id).count() == 5
    again = retry_failed_requests(subjects, store, run.run_id)
    assert again.run_id.endswith("retry-1") and run.history().count() == 5
    with pytest.raises(ValueError, match="not finished"):
        retry_failed_requests(subjects, store, "unknown")
    with pytest.raises(SubjectKeyConflictError):
        retry_failed_requests(subjects.union(subjects), store, run.run_id)


def test_only_new_texts_are_posted(spark, requests, subjects, store):
    job = NewCommentJob(requests, subjects, store)
    posted = job.run().comments().collect()
    assert {(r.request_id, r.subject_id, r.body) for r in posted} == {
        (2, "PR_1", "hello"), (3, "PR_2", "hello"), (7, "PR_1", "")
    }
    assert [r.request_id for r in job.skipped_requests().collect()] == [1]
    assert job.result.failures().count() == 3
    again = NewCommentJob(requests, subjects, store)
    assert again.run().comments().count() == 0
    assert again.skipped_requests().count() == 4
    other = requests.selectExpr("request_id", "requested_at", "repository", "ref", "upper(body) AS body")
    assert NewCommentJob(other, subjects, store).run().comments().count() == 2
    assert job.result.comments().count() == 3


def test_report_reads_stored_outcomes_without_bodies(spark, requests, subjects, store):
    run_comment_job(requests, subjects, store, "2026-02")
    run_comment_job(requests.where("request_id <= 2"), subjects, store, "2026-01")
    run_comment_job(requests.where("request_id = 6"), subjects, store, "2026-03")
    report = finished_runs(read_all_outcomes(spark, store.all_outcomes))
    assert sorted(map(tuple, report.collect())) == [
        ("2026-01", 2, 2, 0, 1, 0), ("2026-02", 8, 5, 3, 2, 1), ("2026-03", 1, 0, 1, 0, 0)
    ]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "repository" not in plan


def test_intake_sets_aside_misfit_files_and_unparsed_rows(spark, requests, subjects, store):
    inbox = new_work_dir(spark, "senders")
    requests.coalesce(1).write.parquet(inbox)
    requests.drop("body").coalesce(1).write.mode("append").parquet(inbox)
    intake = import_request_files(inbox, subjects, store.root)
    assert [problems for problems in intake.rejected.values()] == [{"body": "missing"}]
    assert spark.read.parquet(f"{store.root}/rejected").count() == len(REQUESTS)
    assert len(data_files(spark, inbox)) == 1
    assert [tuple(r)[:1] + (r.error_code,) for r in intake.job.quarantined().collect()] == [
        (6, "missing_repository")
    ]
    assert intake.run.outcomes().count() == 7 and intake.run.comments().count() == 5


def test_quarantine_takes_part_in_a_resumed_run(spark, requests, subjects, store):
    first = QuarantineJob(requests, subjects, store)
    first.write_outcomes()
    run = QuarantineJob(requests, subjects, store, first.run_id)
    assert run.status() == {"quarantine": True, "outcomes": True, "comments": False, "failures": False}
    run.run()
    assert all(run.status().values()) and run.quarantined().count() == 1


def test_inbox_stopped_between_two_outputs(spark, requests, subjects, store, monkeypatch):
    inbox = new_work_dir(spark, "inbox")
    requests.coalesce(1).write.parquet(inbox)
    with monkeypatch.context() as patch:
        patch.setattr("commentflow.plans.comment_job.write_failures", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run_inbox_round(spark, inbox, lambda: subjects.where("pull_number = 1"), store)
    assert len(data_files(spark, inbox)) == 1
    # The unfinished batch is completed as it began; a new file meets the new subjects.
    requests.where("request_id = 3").coalesce(1).write.mode("append").parquet(inbox)
    run_inbox_round(spark, inbox, lambda: subjects, store)
    outcomes = read_all_outcomes(spark, store.all_outcomes)
    assert outcomes.count() == len(REQUESTS) + 2
    assert outcomes.where("request_id = 3 AND subject_id IS NULL").count() == 2
    comments = spark.read.parquet(store.comments)
    assert sorted(r.request_id for r in comments.collect()) == [1, 2, 3, 3, 7]
    assert spark.read.parquet(store.failures).count() == 5
    assert data_files(spark, inbox) == [] and len(data_files(spark, f"{store.root}/archive")) == 2
    run_inbox_round(spark, inbox, lambda: subjects, store)
    assert spark.read.parquet(store.comments).count() == 5


def test_inbox_refuses_a_name_that_was_processed(spark, requests, subjects, store):
    inbox = new_work_dir(spark, "inbox")
    requests.coalesce(1).write.parquet(inbox)
    run_inbox_round(spark, inbox, lambda: subjects, store)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    (done,) = data_files(spark, f"{store.root}/archive")
    source = fs.Path(done)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    system = source.getFileSystem(conf)
    fs.FileUtil.copy(system, source, system, fs.Path(f"{inbox}/{source.getName()}"), False, conf)
    with pytest.raises(FileExistsError):
        run_inbox_round(spark, inbox, lambda: subjects, store)


def test_suggestions_fold_ascii_letters_and_outer_white_space_only(spark):
    missed = spark.createDataFrame(
        [("ACME ", "App", 1, 4), ("\u00c9cole", "app", 1, 2), ("acme", "a pp", 1, 1), ("acme\u00a0", "app", 1, 1)],
        "owner string, repo string, pull_number int, n_requests long",
    )
    subjects = spark.createDataFrame(
        [("P1", "acme", "app\r\n", 1), ("P2", "\u00e9cole", "app", 1), ("P3", "acme", "app", 2), ("P4", "Acme", "aPP", 1)],
        SUBJECT_SCHEMA,
    )
    got = suggest_missed_subjects(missed, subjects).collect()
    assert sorted(map(tuple, got)) == [
        ("ACME ", "App", 1, "P1", "acme", "app\r\n", 4), ("ACME ", "App", 1, "P4", "Acme", "aPP", 4)
    ]


def test_built_subjects_have_no_conflicts(spark, requests):
    def answer(number):
        return f'{{"repository":{{"pullRequest":{{"id":"PR_{number}"}}}}}}'

    responses = spark.createDataFrame(
        [(1, answer(1)), (2, answer(1)), (2, None), (3, answer(2)), (3, answer(3)), (6, answer(6)), (99, answer(9))],
        LOOKUP_RESPONSE_SCHEMA,
    )
    folder = new_work_dir(spark, "built")
    build_subjects(requests, responses, folder)
    built = read_built_subjects(spark, folder)
    assert [tuple(r) for r in built.collect()] == [("PR_1", "a", "b", 1)]
    assert subject_key_conflicts(built).count() == 0
    assert [tuple(r) for r in read_subject_conflicts(spark, folder).collect()] == [("a", "b", 2, "PR_2", "PR_3")]


def test_standing_comments_are_edited_and_a_repeated_run_changes_nothing(spark, requests, subjects, store):
    history = spark.createDataFrame(
        [(90, "PR_1", "old", at(0)), (91, "PR_1", "older", at(0) - dt.timedelta(1)), (92, "PR_3", "x", at(20))],
        COMMENT_SCHEMA,
    )
    job = StandingCommentJob(requests, subjects, history, store)
    job.run()
    got = {r.subject_id: (r.request_id, r.body, r.created_at, r.updated_at, r.change) for r in job.standing().collect()}
    assert got == {
        "PR_1": (7, "", at(0) - dt.timedelta(1), at(7), "edited"),
        "PR_2": (3, "hello", at(2), at(2), "created"),
        "PR_3": (92, "x", at(20), at(20), "unchanged"),
    }
    again = StandingCommentJob(requests, subjects, job.standing(), store)
    again.run()
    assert {r.change for r in again.standing().collect()} == {"unchanged"}
    assert bag(again.standing().drop("change").collect()) == bag(job.standing().drop("change").collect())


def test_digests_hold_each_text_once_in_order(spark, requests, subjects, store):
    late = spark.createDataFrame([(8, at(0), "a/b", "refs/pull/1/merge", "first")], REQUEST_SCHEMA)
    job = DigestJob(requests.union(late), subjects, store)
    comments = {r.subject_id: r for r in job.run().comments().collect()}
    assert comments["PR_1"].body == "first\n\nhello\n\n" and comments["PR_1"].request_id == 8
    assert {(r.subject_id, r.n_texts, r.n_requests) for r in job.digests().collect()} == {
        ("PR_1", 3, 4), ("PR_2", 1, 2)
    }


def test_what_is_owed_is_settled_by_its_own_receipts(spark):
    rows = [(i, f"PR_{i % 2}", "ab"[i % 3 == 0], dt.datetime(2026, 3, 2, i % 5, i % 7)) for i in range(60)]
    comments = spark.createDataFrame([*rows, *rows[:9]], COMMENT_SCHEMA)
    receipts = comment_receipts(comments.where("request_id % 4 = 1"))
    owed = owed_comments(comments, receipts)
    expected = []
    for pair in {(r[1], r[2]) for r in rows}:
        own = sorted((r for r in [*rows, *rows[:9]] if r[1:3] == pair), key=lambda r: (r[3], r[0]), reverse=True)
        expected += own[: len(own) - sum(r[0] % 4 == 1 for r in own)]
    assert bag(owed.collect()) == bag(expected)
    assert owed_comments(comments, receipts.union(comment_receipts(owed))).count() == 0
    assert surplus_receipts(comments, receipts).count() == 0
    one = comments.where("request_id = 1")
    sent_twice = surplus_receipts(one, comment_receipts(one.union(one)))
    assert [(r.n_comments, r.n_receipts) for r in sent_twice.collect()] == [(2, 4)]
