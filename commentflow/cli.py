"""Command line: run the comment job, start the stream, or print a report.

Meant for ``spark-submit``, which supplies the cluster settings; the
session is taken with ``SparkSession.builder.getOrCreate()``. Ship the
package with ``--py-files`` and submit this file::

    spark-submit --py-files commentflow.zip commentflow/cli.py run \
        --requests R --subjects S --store DIR --run-id ID
    spark-submit --py-files commentflow.zip commentflow/cli.py stream \
        --inbox DIR --subjects S --root DIR
    spark-submit --py-files commentflow.zip commentflow/cli.py report \
        outcome_error_counts --data-dir DIR

Locally, ``python -m commentflow ...`` does the same.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from commentflow.plans import queries
from commentflow.plans.comment_job import CommentJob
from commentflow.sources.tables import read_requests, read_subjects
from commentflow.streaming import StreamLayout, start_comment_stream

REPORTS = [
    "outcome_error_counts",
    "commented_subject_count",
    "approx_commented_subject_count",
    "comments_per_subject",
    "unresolved_subject_keys",
    "repository_outcome_counts",
    "subject_key_conflicts",
    "repeated_request_rows",
    "conflicting_saved_lookups",
    "busiest_targets",
    "comment_history_per_subject",
    "lookup_subject_agreement",
]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="commentflow")
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run", help="run (or finish) one batch comment job")
    run.add_argument("--requests", required=True, help="folder of request files")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--subjects", required=True, help="folder of subject files")
    run.add_argument("--store", required=True, help="folder of the comment tables")
    run.add_argument("--run-id", help="id of the run; give the same id to finish a stopped run")
    run.add_argument("--body", help="one text for every request instead of their own")

    stream = commands.add_parser("stream", help="start the streaming comment job")
    stream.add_argument("--inbox", required=True, help="folder request files arrive in")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--subjects", help="folder of subject files")
    source.add_argument("--subjects-table", help="catalog table of subjects")
    stream.add_argument(
        "--co-located",
        action="store_true",
        help="the subjects table is bucketed by its key; shuffle only the micro-batches",
    )
    stream.add_argument("--root", required=True, help="folder of the sinks and checkpoints")
    stream.add_argument("--trigger", default="1 minute")
    stream.add_argument("--max-files-per-trigger", type=int)

    report = commands.add_parser("report", help="print one report as JSON lines")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--data-dir", required=True, help="folder holding the four tables")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()

    if args.command == "run":
        job = CommentJob(
            read_requests(spark, args.requests, format=args.format),
            read_subjects(spark, args.subjects),
            args.store,
            run_id=args.run_id,
            body=args.body,
        )
        job.run()
        print(json.dumps({"run_id": job.run_id, "steps_done": job.status()}))
        return 0

    if args.command == "stream":
        subjects = (
            spark.table(args.subjects_table)
            if args.subjects_table
            else read_subjects(spark, args.subjects)
        )
        started = start_comment_stream(
            spark,
            args.inbox,
            subjects,
            StreamLayout(args.root),
            processing_time=args.trigger,
            max_files_per_trigger=args.max_files_per_trigger,
            co_located=args.co_located,
        )
        spark.streams.awaitAnyTermination()
        return 0 if all(q.exception() is None for q in started) else 1

    for row in getattr(queries, args.name)(spark, args.data_dir).toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
