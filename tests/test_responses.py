"""Decoding of saved lookup responses, and receipt shape."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from commentflow.functions import RECEIPT_TYPE, comment_receipt, decode_subject_id

RESPONSE_CASES = [
    ('{"repository":{"pullRequest":{"id":"PR_1"}}}', "PR_1"),
    ('{"repository":{"pullRequest":null}}', None),
    ('{"repository":null}', None),
    ("{}", None),
    ("not json", None),
    (None, None),
    ("", None),
    ("[]", None),
    ("null", None),
    ('{"repository":{"pullRequest":{"id":"PR_trunc"', None),
    ('{"repository":{"pullRequest":{"id":263010}}}', "263010"),
    ('{"repository":{"pullRequest":{"id":"\\u0050\\u0052\\u005fx"}}}', "PR_x"),
    ('{\n  "repository": {\n    "pullRequest": {\n      "id": "PR_p"\n    }\n  }\n}', "PR_p"),
    ('{"repository":{"nameWithOwner":"a/b","pullRequest":{"number":7,"id":"PR_e"}}}', "PR_e"),
    ('{"repository":{"pullRequest":{"id":null}}}', None),
    ("<html><body><h1>502 Bad Gateway</h1></body></html>", None),
    ('[{"repository":{"pullRequest":{"id":"PR_in_array"}}}]', None),
    ('{"repository":{"pullRequest":{"id":" Pr_Case "}}}', " Pr_Case "),
    # Made-up answers with text around the object, and numbers written in odd ways.
    ('{"repository":{"pullRequest":{"id":"PR_1"}}},"x":1', None),
    ('1,"response":{"repository":{"pullRequest":{"id":"PR_1"}}}', None),
    ('{"repository":{"pullRequest":{"id":"PR_1"}}}] ,[1', None),
    ('{"repository":{"pullRequest":{"id":"PR_1"}}} x', None),
    ('{"repository":{"pullRequest":{"id":-0}}}', "-0"),
    ('{"id":1.5,"repository":{"id":1.5,"pullRequest":{"id": 1.50 }}}', "1.50"),
    ('{"repository":{"pullRequest":{"id":1E+3,"n":2}}}', "1E+3"),
    ('{"repository":{"pullRequest":{"id":01}}}', None),
    ('{"repository":{"pullRequest":{"id":1.}}}', None),
    ('{"repository":{"pullRequest":{"id":true}}}', None),
    ('{"repository":{"pullRequest":{"id":"true"}}}', "true"),
    ('{"repository":{"pullRequest":{"id":{"id":5}}}}', None),
    ('{"note":"\\"id\\": 7, no","repository":{"pullRequest":{"id":"\\"id\\": 7 }"}}}', '"id": 7 }'),
]


def test_decode_subject_id_cases(spark):
    df = spark.createDataFrame([(r,) for r, _ in RESPONSE_CASES], "response string")
    got = [r[0] for r in df.select(decode_subject_id(F.col("response"))).collect()]
    assert got == [expected for _, expected in RESPONSE_CASES]


def brute_force_decode(text):
    """The same rule with Python's JSON parser: a string or number id, else None."""
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    node = doc
    for key in ("repository", "pullRequest", "id"):
        if not isinstance(node, dict) or node.get(key) is None:
            return None
        node = node[key]
    if isinstance(node, bool) or not isinstance(node, (str, int)):
        return None
    return str(node)


def test_decode_agrees_with_python_json_on_stored_responses(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/lookup_responses.parquet")
    got = df.select("response", decode_subject_id(F.col("response")).alias("id")).collect()
    mismatches = [(r.response, r.id) for r in got if brute_force_decode(r.response) != r.id]
    assert not mismatches[:5]


def test_receipt_shape(spark):
    at = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    df = spark.createDataFrame([(at, "  text\n", "PR_9")], "at timestamp_ntz, body string, id string")
    out = df.select(comment_receipt(F.col("at"), F.col("body"), F.col("id")).alias("r"))
    assert out.schema["r"].dataType.simpleString() == RECEIPT_TYPE.simpleString()
    row = out.first().r
    assert row.commentEdge.node.createdAt == at
    assert row.commentEdge.node.body == "  text\n"
    assert row.subject.id == "PR_9"


def _responses():
    from hypothesis import strategies as st

    ids = st.one_of(
        st.text(alphabet=list("PR_abcXYZ019 é") + ["\\", '"'], max_size=8),
        st.integers(min_value=-(10**12), max_value=10**12),
        st.none(),
    )
    pull = st.one_of(st.none(), st.fixed_dictionaries({}, optional={"id": ids, "number": st.integers(0, 9)}))
    repository = st.one_of(
        st.none(), st.fixed_dictionaries({}, optional={"pullRequest": pull, "nameWithOwner": st.just("a/b")})
    )
    doc = st.one_of(
        st.fixed_dictionaries({}, optional={"repository": repository}),
        st.lists(st.integers(), max_size=2),
        st.none(),
    )
    return st.tuples(doc, st.booleans(), st.integers(min_value=0, max_value=3))


def test_decode_matches_python_json_on_random_documents(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(_responses(), min_size=1, max_size=40))
    def check(cases):
        texts = []
        for doc, pretty, cut in cases:
            text = json.dumps(doc, indent=2 if pretty else None, ensure_ascii=bool(cut % 2))
            texts.append(text[: len(text) - cut] if cut == 3 else text)
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, response string")
        got = {r.i: r.id for r in df.select("i", decode_subject_id(F.col("response")).alias("id")).collect()}
        assert got == {i: brute_force_decode(t) for i, t in enumerate(texts)}

    check()


WELL_FORMED = '{"repository":{"pullRequest":{"id":"PR_1"}}}'


@pytest.mark.parametrize(
    ("response", "expected"),
    [
        (f"{WELL_FORMED} trailing", None),
        (WELL_FORMED + "}", None),
        (WELL_FORMED * 2, None),
        (WELL_FORMED.replace('"', "'"), None),
        (WELL_FORMED.replace('"PR_1"', "true"), None),
        (WELL_FORMED.replace('"PR_1"', '{"a":1}'), None),
        (WELL_FORMED.replace('"PR_1"', '["x"]'), None),
        (WELL_FORMED.replace('"PR_1"', "1.50"), "1.50"),
        (WELL_FORMED.replace('"PR_1"', "1e3"), "1e3"),
    ],
)
def test_only_whole_json_with_a_string_or_number_id_counts(spark, response, expected):
    rows = spark.createDataFrame([(response,)], "response string")
    assert rows.select(decode_subject_id(F.col("response"))).first()[0] == expected
