"""Structured Streaming form of the comment job.

Requests arrive as files in a folder. One query annotates them with a
stream-static join against ``subjects`` and appends the outcomes to a Parquet
file sink; its checkpoint records which files were read and which batches were
committed, so a stop and restart neither loses nor repeats a row, while rows
repeated in the input stay repeated. Readers of a file sink see only the files
its log has committed.

Comments and failures are filters on the outcome sink, run as two further
queries that read that sink as a file stream, each with its own sink and
checkpoint. The join therefore runs once per request, and each output is
exactly-once on its own.

No state is kept between rows: a request is resolved once, against the
subjects as they stand then, and a late row is treated like any other, so no
watermark is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from commentflow.operators.lookup import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    DEFAULT_HOT_KEY_SHARE,
    DEFAULT_MIN_HOT_ROWS,
    HotKey,
    find_hot_keys,
)
from commentflow.operators.reports import comments_of, failed_requests
from commentflow.operators.resolve import check_subjects
from commentflow.operators.validate import validate_requests
from commentflow.plans.annotate import annotate
from commentflow.schemas import (
    COMMENT_SCHEMA,
    FAILURE_SCHEMA,
    OUTCOME_SCHEMA,
    SUBJECT_KEY,
)
from commentflow.session import path_exists, unsorted_partitions
from commentflow.sources.sinks import (
    COMPRESSION,
    OK_COLUMN,
    OUTCOME_PARTITIONED_SCHEMA,
    outcomes_where,
    with_ok,
)
from commentflow.sources.tables import MAX_FILE_AGE, read_requests


def _start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool,
    processing_time: str | None,
    name: str | None,
    partition_by: str | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with unsorted_partitions(df.sparkSession, values=2):
        return writer.start()


def annotate_stream(
    requests: DataFrame | str,
    subjects: DataFrame,
    outcomes_path: str,
    checkpoint: str,
    body: str | Column | None = None,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    hot_keys: list[HotKey] | None = None,
    hot_key_share: float | None = DEFAULT_HOT_KEY_SHARE,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    co_located: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the query that appends outcomes of arriving request files.

    ``requests`` is a streaming DataFrame of requests, or the folder the
    request files arrive in (read with the declared schema, at most
    ``max_files_per_trigger`` files per micro-batch). ``subjects`` is checked (unique keys, no null ids) and measured once at
    start. When it is too large to broadcast, rows with incomplete keys are
    spread and rows of hot keys are salted. A stream cannot be counted in
    advance, so the hot keys are the caller's ``hot_keys`` (for example
    :func:`commentflow.operators.hot_subject_keys` of earlier requests) or,
    failing those,
    learned at start from what is already there. A restart counts the outcomes
    this query has committed to its sink; a first start counts the request
    files already waiting in the folder. Either way only key columns are read.

    With ``co_located``, ``subjects`` is a table bucketed by the key (see
    :func:`commentflow.sources.save_subjects_bucketed`). A large one is then
    joined without salting, so only each micro-batch is shuffled and the
    subjects table is not shuffled again for every batch.
    """
    spark = subjects.sparkSession
    subject_size = check_subjects(subjects)
    if hot_keys is None:
        hot_keys = []
        if subject_size.bytes > broadcast_limit_bytes and not co_located:
            seen = _keys_seen_so_far(spark, requests, outcomes_path)
            if seen is not None:
                hot_keys = find_hot_keys(seen, SUBJECT_KEY, hot_key_share, min_hot_rows)
    if isinstance(requests, str):
        requests = read_requests(
            subjects.sparkSession,
            requests,
            streaming=True,
            max_files_per_trigger=max_files_per_trigger,
        )
    outcomes = annotate(
        requests,
        subjects,
        body,
        subject_size=subject_size,
        broadcast_limit_bytes=broadcast_limit_bytes,
        hot_keys=hot_keys,
        co_located=co_located,
    )
    return _start(
        with_ok(outcomes),
        outcomes_path,
        checkpoint,
        available_now,
        processing_time,
        query_name,
        partition_by=OK_COLUMN,
    )


def _keys_seen_so_far(
    spark: SparkSession, requests: DataFrame | str, outcomes_path: str
) -> DataFrame | None:
    """Parsed keys of the stream's history, or of its waiting backlog."""
    if path_exists(spark, f"{outcomes_path.rstrip('/')}/_spark_metadata"):
        return read_sink(spark, outcomes_path, OUTCOME_SCHEMA).select(*SUBJECT_KEY)
    if isinstance(requests, str) and path_exists(spark, requests):
        backlog = read_requests(spark, requests, check_columns=False)
        return validate_requests(backlog).select(*SUBJECT_KEY)
    return None


def read_outcome_stream(
    spark: SparkSession, outcomes_path: str, ok: bool | None = None
) -> DataFrame:
    """The outcome sink read as a stream; only committed files are seen.

    The sink is partitioned by ``ok``, so asking for successful (or failed)
    outcomes prunes whole folders: the comment stream reads no failed rows,
    and the failure stream no bodies.
    """
    reader = spark.readStream.schema(OUTCOME_PARTITIONED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    df = reader.parquet(outcomes_path)
    return outcomes_where(df, ok)


def stream_comments(
    spark: SparkSession,
    outcomes_path: str,
    comments_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append one comment per successful outcome to the comments folder."""
    comments = comments_of(read_outcome_stream(spark, outcomes_path, ok=True))
    return _start(
        comments, comments_path, checkpoint, available_now, processing_time, query_name
    )


def stream_failures(
    spark: SparkSession,
    outcomes_path: str,
    failures_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every failed outcome, with its first reason, to the failures folder."""
    failures = failed_requests(read_outcome_stream(spark, outcomes_path, ok=False))
    return _start(
        failures, failures_path, checkpoint, available_now, processing_time, query_name
    )


def stream_requests(
    spark: SparkSession,
    requests_dir: str,
    sink_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Copy arriving request files, values untouched, into a file sink."""
    requests = read_requests(
        spark, requests_dir, streaming=True, max_files_per_trigger=max_files_per_trigger
    )
    return _start(
        requests, sink_path, checkpoint, available_now, processing_time, query_name
    )


@dataclass(frozen=True)
class StreamLayout:
    """Sink and checkpoint folders of the three streaming queries under one root."""

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def outcomes(self) -> str:
        return self._path("outcomes")

    @property
    def comments(self) -> str:
        return self._path("comments")

    @property
    def failures(self) -> str:
        return self._path("failures")

    def checkpoint(self, name: str) -> str:
        return self._path(f"_checkpoints/{name}")


def run_comment_stream(
    spark: SparkSession,
    requests_dir: str,
    subjects: DataFrame,
    layout: StreamLayout | str,
    body: str | Column | None = None,
    **options,
) -> StreamLayout:
    """Process all request files present now: outcomes, then comments and failures.

    Each query uses ``availableNow``, so a call processes what has arrived and
    returns; calling it again later picks up only new files.
    """
    layout = layout if isinstance(layout, StreamLayout) else StreamLayout(layout)
    annotate_stream(
        requests_dir,
        subjects,
        layout.outcomes,
        layout.checkpoint("outcomes"),
        body,
        **options,
    ).awaitTermination()
    stream_comments(
        spark, layout.outcomes, layout.comments, layout.checkpoint("comments")
    ).awaitTermination()
    stream_failures(
        spark, layout.outcomes, layout.failures, layout.checkpoint("failures")
    ).awaitTermination()
    return layout


def start_comment_stream(
    spark: SparkSession,
    requests_dir: str,
    subjects: DataFrame,
    layout: StreamLayout | str,
    body: str | Column | None = None,
    *,
    processing_time: str = "1 minute",
    **options,
) -> list[StreamingQuery]:
    """Start the three queries to run continuously, each on its own trigger.

    The comment and failure queries pick up outcome files as the first query
    commits them. Stop them with ``StreamingQuery.stop``; starting again with
    the same layout resumes from the checkpoints.
    """
    layout = layout if isinstance(layout, StreamLayout) else StreamLayout(layout)
    continuous = {"available_now": False, "processing_time": processing_time}
    return [
        annotate_stream(
            requests_dir,
            subjects,
            layout.outcomes,
            layout.checkpoint("outcomes"),
            body,
            **continuous,
            **options,
        ),
        stream_comments(
            spark, layout.outcomes, layout.comments, layout.checkpoint("comments"), **continuous
        ),
        stream_failures(
            spark, layout.outcomes, layout.failures, layout.checkpoint("failures"), **continuous
        ),
    ]


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Committed content of a streaming file sink, in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stream_outcomes(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)


def hot_stream_keys(spark: SparkSession, layout: StreamLayout, **thresholds) -> list[HotKey]:
    """The keys that draw many of the requests committed so far, for the stream's next start.

    Passed as ``hot_keys``, they spread their rows where the subjects are too many to
    broadcast; the outcomes stay the same. ``thresholds`` are those of ``find_hot_keys``.
    """
    return find_hot_keys(read_stream_outcomes(spark, layout), SUBJECT_KEY, **thresholds)


def read_stream_comments(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_sink(spark, layout.comments, COMMENT_SCHEMA)


def read_stream_failures(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_sink(spark, layout.failures, FAILURE_SCHEMA)

