"""Validation, body choice and the first-error rule."""

from __future__ import annotations

import datetime as dt

from commentflow.operators import apply_comment_body, validate_requests
from commentflow.plans.annotate import annotate
from commentflow.schemas import REQUEST_SCHEMA, SUBJECT_SCHEMA

AT = dt.datetime(2026, 4, 1, 12, 0, 0, 1)

# Made-up requests, one per rule, each with the code it must get.
REQUESTS = [
    (1, None, "refs/pull/1/merge", "x", "missing_repository"),
    (2, "", None, None, "missing_repository"),
    (3, "acme/app", None, "x", "missing_ref"),
    (4, "acme/app", "", "x", "missing_ref"),
    (5, "acme", "refs/pull/1/merge", "x", "invalid_repository"),
    (6, " ", "refs/heads/main", "x", "invalid_repository"),
    (7, "acme/app", "refs/heads/main", "x", "invalid_pull_number"),
    (8, "acme/app", "refs/pull", None, "invalid_pull_number"),
    (9, "acme/app", "refs/pull/2/merge", "x", "subject_not_found"),
    (10, "Acme/app", "refs/pull/1/merge", "x", "subject_not_found"),
    (11, "acme/app ", "refs/pull/1/merge", "x", "subject_not_found"),
    (12, "acme/app", "refs/pull/1/merge", None, "missing_body"),
    (13, "acme/app", "refs/pull/1/merge", "", None),
    (14, "acme/app/tree", "refs/heads/1-fix", "  \n", None),
    (15, "/app", "refs/pull/3/merge", "x", None),
    (16, "acme/", "refs/pull/0x4/merge", "x", None),
    (16, "acme/", "refs/pull/0x4/merge", "x", None),
]

SUBJECTS = [
    ("PR_1", "acme", "app", 1),
    ("PR_3", "", "app", 3),
    ("PR_4", "acme", "", 4),
    ("PR_other", "acme", "app", 5),
]


def _requests(spark):
    rows = [(i, AT, repo, ref, body) for i, repo, ref, body, _ in REQUESTS]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_validation_codes(spark):
    got = {r.request_id: r.error_code for r in validate_requests(_requests(spark)).collect()}
    validation = {"missing_repository", "missing_ref", "invalid_repository", "invalid_pull_number"}
    assert got == {i: (c if c in validation else None) for i, _, _, _, c in REQUESTS}


def test_first_error_rule(spark):
    subjects = spark.createDataFrame(SUBJECTS, SUBJECT_SCHEMA)
    out = annotate(_requests(spark), subjects).collect()
    assert len(out) == len(REQUESTS)
    assert sorted((r.request_id, r.error_code) for r in out) == sorted(
        (i, c) for i, _, _, _, c in REQUESTS
    )
    ids = {r.request_id: r.subject_id for r in out}
    assert ids[12] == "PR_1" and ids[13] == "PR_1" and ids[14] == "PR_1"
    assert ids[15] == "PR_3" and ids[16] == "PR_4"
    assert ids[10] is None and ids[11] is None


def test_constant_body_replaces_text_and_never_misses(spark):
    subjects = spark.createDataFrame(SUBJECTS, SUBJECT_SCHEMA)
    out = annotate(_requests(spark), subjects, body="Some Comment").collect()
    assert {r.body for r in out} == {"Some Comment"}
    assert {r.request_id for r in out if r.error_code is None} == {12, 13, 14, 15, 16}


def test_apply_comment_body_without_error_column(spark):
    df = _requests(spark).select("request_id", "body")
    got = {r.request_id: (r.body, r.error_code) for r in apply_comment_body(df).collect()}
    assert got[12] == (None, "missing_body")
    assert got[13] == ("", None)
    assert got[14] == ("  \n", None)


def test_with_body_is_apply_comment_body(spark):
    from commentflow.operators import with_body

    df = _requests(spark).select("request_id", "body")
    assert with_body(df, "t").collect() == apply_comment_body(df, "t").collect()


def _expected_code(repository, ref, body, subjects):
    """The first failure of one request, worked out in plain Python."""
    from test_keys import pull_number_of

    if not repository:
        return "missing_repository", None
    if not ref:
        return "missing_ref", None
    pieces = repository.split("/")
    owner, repo = pieces[0], (pieces[1] if len(pieces) > 1 else None)
    if repo is None:
        return "invalid_repository", None
    number = pull_number_of(ref)
    if number is None:
        return "invalid_pull_number", None
    subject = subjects.get((owner, repo, number))
    if subject is None:
        return "subject_not_found", None
    if body is None:
        return "missing_body", subject
    return None, subject


def test_first_error_rule_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    subjects = {(o, r, n): f"PR_{o}_{r}_{n}" for o in ("acme", "") for r in ("app", "") for n in (1, 2, -3)}
    subject_frame = spark.createDataFrame(
        [(sid, o, r, n) for (o, r, n), sid in subjects.items()], SUBJECT_SCHEMA
    )
    repositories = st.one_of(
        st.none(), st.sampled_from(["", "acme", "acme/app", "acme/app/x", "/app", "acme/", "/", "Acme/app", " acme/app"])
    )
    refs = st.one_of(
        st.none(),
        st.sampled_from(["", "refs/pull", "refs/pull/1/merge", "refs/pull/ 2", "refs/pull/-3/m",
                         "refs/heads/main", "refs/pull/0x1/merge", "refs/pull/4/merge", "x/y/+1e3"]),
    )
    bodies = st.one_of(st.none(), st.sampled_from(["", "text"]))

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.tuples(repositories, refs, bodies), min_size=1, max_size=60))
    def check(rows):
        requests = spark.createDataFrame(
            [(i, AT, repo, ref, body) for i, (repo, ref, body) in enumerate(rows)], REQUEST_SCHEMA
        )
        got = {r.request_id: (r.error_code, r.subject_id) for r in annotate(requests, subject_frame).collect()}
        assert got == {i: _expected_code(*row, subjects) for i, row in enumerate(rows)}

    check()
