"""Declared-schema reads: values untouched, misfit files rejected, JSON round trip."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from commentflow.schemas import OUTCOME_SCHEMA, REQUEST_SCHEMA
from commentflow.session import data_files, new_work_dir
from commentflow.sources import SchemaMismatchError, read_requests
from commentflow.sources.sinks import read_outcomes, write_outcomes
from table_helpers import bag

# Made-up requests with the awkward values the reader must keep as they are.
ODD_ROWS = [
    (1, dt.datetime(2026, 3, 2, 0, 0, 0, 1), None, "", None),
    (2, dt.datetime(2026, 5, 31, 23, 59, 59, 999999), "", None, ""),
    (3, dt.datetime(2026, 4, 1), " acme/app\r\n", "refs/pull/ 7/merge", "  \n\t "),
    (3, dt.datetime(2026, 4, 1), " acme/app\r\n", "refs/pull/ 7/merge", "  \n\t "),
    (4, dt.datetime(2026, 4, 2, 1, 2, 3, 40), "ACME/App", "refs/heads/1-fix",
     "```\ncode\n```\n👩‍💻 résumé 中文 Привет " + "x" * 100_000),
]


def test_parquet_round_trip_keeps_values(spark):
    folder = new_work_dir(spark, "parquet")
    spark.createDataFrame(ODD_ROWS, REQUEST_SCHEMA).write.parquet(folder)
    got = read_requests(spark, folder)
    assert got.schema == REQUEST_SCHEMA
    assert bag(got.collect()) == bag(ODD_ROWS)


def test_json_round_trip_keeps_values_and_nulls(spark):
    folder = new_work_dir(spark, "json")
    (
        spark.createDataFrame(ODD_ROWS, REQUEST_SCHEMA)
        .write.option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(folder)
    )
    assert bag(read_requests(spark, folder, format="json").collect()) == bag(ODD_ROWS)


@pytest.mark.parametrize("misfit_name", ["a", "z"])
@pytest.mark.parametrize("columns", [["request_id", "requested_at", "repository", "ref"], ["string(request_id) request_id", "requested_at", "repository", "ref", "body"]])
def test_one_misfit_file_fails_the_read(spark, columns, misfit_name):
    folder = new_work_dir(spark, "misfit")
    rows = spark.createDataFrame(ODD_ROWS, REQUEST_SCHEMA)
    rows.select(*reversed(rows.columns)).write.parquet(f"{folder}/m")
    assert read_requests(spark, folder + "/m").count() == len(ODD_ROWS)
    rows.selectExpr(*columns).write.parquet(f"{folder}/{misfit_name}")
    with pytest.raises(SchemaMismatchError, match="body" if len(columns) == 4 else "request_id"):
        read_requests(spark, folder)


def test_missing_column_fails_the_read(spark):
    folder = new_work_dir(spark, "misfit")
    spark.createDataFrame([(1, "a/b")], "request_id bigint, repository string").write.parquet(folder)
    with pytest.raises(SchemaMismatchError):
        read_requests(spark, folder)


def test_wrong_type_fails_the_read(spark):
    folder = new_work_dir(spark, "misfit-type")
    spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2), "a/b", "r", "b")],
        "request_id string, requested_at timestamp_ntz, repository string, ref string, body string",
    ).write.parquet(folder)
    with pytest.raises(SchemaMismatchError):
        read_requests(spark, folder)


def test_stored_table_reads_unchanged(spark, data_root):
    import duckdb

    path = f"{data_root}/odd/comment_requests.parquet"
    got = read_requests(spark, path)
    expected = duckdb.connect().execute(f"SELECT * FROM '{path}'").fetchall()
    assert bag(got.collect()) == bag(expected)


def test_writers_refuse_existing_targets(spark, data_root):
    import uuid

    from pyspark.errors import AnalysisException

    from commentflow.operators import invalid_requests
    from commentflow.sources import read_subjects, save_subjects_bucketed, write_quarantine

    folder = new_work_dir(spark, "refuse")
    rows = invalid_requests(read_requests(spark, f"{data_root}/odd/comment_requests.parquet"))
    write_quarantine(rows, folder)
    with pytest.raises(AnalysisException):
        write_quarantine(rows, folder)

    table = f"subjects_{uuid.uuid4().hex}"
    subjects = read_subjects(spark, f"{data_root}/odd/pull_subjects.parquet")
    save_subjects_bucketed(subjects, table, new_work_dir(spark, "bucketed"), 4)
    with pytest.raises(AnalysisException):
        save_subjects_bucketed(subjects, table, new_work_dir(spark, "bucketed"), 4)


def test_outcomes_are_written_compressed_and_unsorted(spark, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)

    def parquet(writer, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    reasons = [None, "missing_body"] * 3
    rows = [(i, None, "a/b", "r", "x", "a", "b", 1, "s", reason) for i, reason in enumerate(reasons)]
    folder = new_work_dir(spark, "outcomes")
    write_outcomes(spark.createDataFrame(rows, OUTCOME_SCHEMA), folder)
    # Both partitions stay open in a task, so its rows need no sort.
    assert seen == [2] and spark.conf.get(setting) == before
    assert bag(read_outcomes(spark, folder).collect()) == bag(rows)
    codecs = {
        pq.ParquetFile(file.removeprefix("file:")).metadata.row_group(0).column(0).compression
        for file in data_files(spark, folder)
    }
    assert codecs == {"ZSTD"}
