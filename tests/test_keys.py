"""Key parsing: the repository split and JavaScript's parseInt on the ref."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commentflow.functions import parse_pull_number, split_repository

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def js_parse_int(text: str):
    """parseInt(text) with no radix, then GraphQL Int: None for NaN or overflow."""
    i = 0
    while i < len(text) and (
        text[i] in "\t\n\x0b\x0c\r\u2028\u2029\ufeff" or _is_space_separator(text[i])
    ):
        i += 1
    sign = 1
    if i < len(text) and text[i] in "+-":
        sign = -1 if text[i] == "-" else 1
        i += 1
    radix, digits = 10, "0123456789"
    if text[i : i + 2] in ("0x", "0X"):
        radix, digits = 16, "0123456789abcdefABCDEF"
        i += 2
    j = i
    while j < len(text) and text[j] in digits:
        j += 1
    if j == i:
        return None
    value = sign * int(text[i:j], radix)
    return value if INT_MIN <= value <= INT_MAX else None


def _is_space_separator(ch: str) -> bool:
    import unicodedata

    return unicodedata.category(ch) == "Zs"


def pull_number_of(ref):
    """The expected number of a whole ref: parseInt of its third '/'-piece."""
    if not ref:
        return None
    pieces = ref.split("/")
    return js_parse_int(pieces[2]) if len(pieces) > 2 else None


REPOSITORY_CASES = [
    ("a/b", "a", "b"),
    ("a/b/c", "a", "b"),
    ("a", "a", None),
    ("a/", "a", ""),
    ("a//c", "a", ""),
    ("/b", "", "b"),
    (" ", " ", None),
    ("a /b", "a ", "b"),
    ("Acme/App\n", "Acme", "App\n"),
    ("", None, None),
    (None, None, None),
]


def test_split_repository_cases(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in REPOSITORY_CASES], "repository string")
    got = df.select("repository", split_repository(F.col("repository")).alias("t")).collect()
    assert [(r.repository, r.t.owner, r.t.repo) for r in got] == REPOSITORY_CASES


REF_CASES = [
    ("refs/pull/42/merge", 42),
    ("refs/pull/42/head", 42),
    ("refs/pull/42", 42),
    ("refs/heads/123-fix", 123),
    ("refs/tags/1.2.3", 1),
    ("refs/pull/1e3/merge", 1),
    ("refs/pull/12e3/merge", 12),
    ("refs/pull/007/merge", 7),
    ("refs/pull/ 12/merge", 12),
    ("refs/pull/\u00a012/merge", 12),
    ("refs/pull/\t14/merge", 14),
    ("refs/pull/\u3000\ufeff\u20289/merge", 9),
    ("refs/pull/+5/merge", 5),
    ("refs/pull/-5/merge", -5),
    ("refs/pull/0x1F/merge", 31),
    ("refs/pull/-0X1f/merge", -31),
    ("refs/pull/0x0/merge", 0),
    ("refs/pull/0x00000000001f/merge", 31),
    ("refs/pull/0x7FFFFFFF/merge", 2147483647),
    ("refs/pull/-0x80000000/merge", -2147483648),
    ("refs/pull/0x80000000/merge", None),
    ("refs/pull/2147483647/merge", 2147483647),
    ("refs/pull/-2147483648/merge", -2147483648),
    ("refs/pull/2147483648/merge", None),
    ("refs/pull/99999999999/merge", None),
    ("refs/pull/0xFFFFFFFFFFFFFFFFFF/merge", None),
    ("refs/heads/main", None),
    ("refs/tags/v1.2.3", None),
    ("refs/pull/0x/merge", None),
    ("refs/pull/0xg/merge", None),
    ("refs/pull/#12/merge", None),
    ("refs/pull/+/merge", None),
    ("/refs/pull/42", None),
    ("pull/42", None),
    ("refs/pull", None),
    ("refs/pull//merge", None),
    ("", None),
    (None, None),
]


def test_parse_pull_number_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in REF_CASES], "ref string")
    got = df.select("ref", parse_pull_number(F.col("ref")).alias("n")).collect()
    assert [(r.ref, r.n) for r in got] == REF_CASES


def test_expected_values_follow_parse_int():
    assert all(pull_number_of(ref) == expected for ref, expected in REF_CASES)


_TOKENS = list("0123456789abfxX+-. #e\t\n") + ["0x", "0X", "\u00a0", "\u3000", "\ufeff", "\u2028"]
_PIECE = st.lists(st.sampled_from(_TOKENS), max_size=8).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_PIECE, _PIECE), min_size=1, max_size=40))
def test_parse_pull_number_matches_brute_force(spark, pairs):
    refs = [f"refs/{a}/{b}" for a, b in pairs] + [a for a, _ in pairs]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "i int, ref string")
    got = {r.i: r.n for r in df.select("i", parse_pull_number(F.col("ref")).alias("n")).collect()}
    assert got == {i: pull_number_of(r) for i, r in enumerate(refs)}


@pytest.mark.parametrize("ref", ["refs/pull/12345678901234567890/x", "refs/pull/0x" + "f" * 40])
def test_overlong_numbers_do_not_raise_under_ansi(spark, ref):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(ref,)], "ref string")
    assert df.select(parse_pull_number(F.col("ref"))).first()[0] is None


def test_split_matches_javascript_split():
    for repository, owner, repo in REPOSITORY_CASES:
        if repository:
            pieces = re.split("/", repository)
            assert (pieces[0], pieces[1] if len(pieces) > 1 else None) == (owner, repo)


_PATH = st.lists(st.sampled_from(list("ab/ \n\tÉ.-_") + [" ", "/x/", "//"]), max_size=8).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), _PATH), min_size=1, max_size=40))
def test_split_repository_matches_python_split(spark, paths):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, repository string")
    got = {
        r.i: (r.t.owner, r.t.repo)
        for r in df.select("i", split_repository(F.col("repository")).alias("t")).collect()
    }
    expected = {}
    for i, path in enumerate(paths):
        if not path:
            expected[i] = (None, None)
        else:
            pieces = path.split("/")
            expected[i] = (pieces[0], pieces[1] if len(pieces) > 1 else None)
    assert got == expected


def test_same_results_with_ansi_mode_off(spark):
    df = spark.createDataFrame([(r,) for r, _ in REF_CASES], "ref string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = df.select("ref", parse_pull_number(F.col("ref")).alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [(r.ref, r.n) for r in got] == REF_CASES
