"""The command line: a batch run and a report, in the test's own session."""

from __future__ import annotations

import json

from commentflow.cli import main
from commentflow.plans import queries as q
from commentflow.sources import read_comments
from commentflow.session import new_work_dir
from table_helpers import bag, data_dir, duck_views


def test_run_then_finish_again(spark, data_root, capsys):
    folder = data_dir(data_root, "sf0.001")
    store = new_work_dir(spark, "cli")
    args = ["run", "--requests", f"{folder}/comment_requests.parquet",
            "--subjects", f"{folder}/pull_subjects.parquet", "--store", store, "--run-id", "r1"]
    assert main(args) == 0
    assert main(args) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert json.loads(lines[-1]) == {
        "run_id": "r1", "steps_done": {"outcomes": True, "comments": True, "failures": True}
    }
    expected = duck_views(folder).execute(q.APPENDED_COMMENTS_SQL).fetchall()
    assert bag(read_comments(spark, f"{store}/comments").collect()) == bag(expected)


def test_report_prints_json_lines(spark, data_root, capsys):
    folder = data_dir(data_root, "sf0.001")
    assert main(["report", "outcome_error_counts", "--data-dir", folder]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()]
    expected = duck_views(folder).execute(q.OUTCOME_ERROR_COUNTS_SQL).fetchall()
    assert sorted((r["error_code"] or "", r["n_requests"]) for r in rows) == sorted(
        (code or "", n) for code, n in expected
    )


def test_stream_arguments():
    import pytest

    from commentflow.cli import _parser

    args = _parser().parse_args(
        ["stream", "--inbox", "in", "--subjects-table", "subjects_b", "--root", "r", "--co-located"]
    )
    assert (args.subjects_table, args.subjects, args.co_located) == ("subjects_b", None, True)
    with pytest.raises(SystemExit):
        _parser().parse_args(["stream", "--inbox", "in", "--root", "r"])
