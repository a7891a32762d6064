"""Streaming: sinks equal the batch results; restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import time

import pytest

from commentflow.plans import queries as q
from commentflow.schemas import OUTCOME_SCHEMA, REQUEST_SCHEMA
from commentflow.session import new_work_dir
from commentflow.streaming import (
    StreamLayout,
    annotate_stream,
    read_sink,
    read_stream_comments,
    read_stream_failures,
    run_comment_stream,
    stream_requests,
)
from table_helpers import bag, data_dir, duck_views


class Inbox:
    """The odd request table as Parquet files, moved into a watched folder a few at a time."""

    def __init__(self, spark, folder, n_files=5):
        self.spark = spark
        root = new_work_dir(spark, "inbox")
        self.staged, self.path = f"{root}/staged", f"{root}/in"
        q.requests_table(spark, folder).repartition(n_files).write.parquet(self.staged)
        jvm = spark.sparkContext._jvm
        self.Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self.Path(self.staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.pending = sorted(
            s.getPath().toString()
            for s in self.fs.listStatus(self.Path(self.staged))
            if s.getPath().getName().endswith(".parquet")
        )
        self.fs.mkdirs(self.Path(self.path))

    def deliver(self, count=None):
        batch = self.pending if count is None else self.pending[:count]
        for source in batch:
            self.fs.rename(self.Path(source), self.Path(f"{self.path}/{source.rsplit('/', 1)[-1]}"))
        self.pending = self.pending[len(batch):]


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir(data_root, "odd")


def test_request_stream_reads_each_file_once(spark, folder):
    inbox = Inbox(spark, folder)
    root = new_work_dir(spark, "copy")
    inbox.deliver(2)
    stream_requests(spark, inbox.path, f"{root}/sink", f"{root}/cp", max_files_per_trigger=1).awaitTermination()
    inbox.deliver()
    stream_requests(spark, inbox.path, f"{root}/sink", f"{root}/cp").awaitTermination()
    stream_requests(spark, inbox.path, f"{root}/sink", f"{root}/cp").awaitTermination()
    got = read_sink(spark, f"{root}/sink", REQUEST_SCHEMA)
    assert bag(got.collect()) == bag(q.requests_table(spark, folder).collect())


def test_stopped_and_restarted_stream_equals_batch(spark, folder):
    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "restart"))
    subjects = q.subjects_table(spark, folder)
    inbox.deliver(3)
    query = annotate_stream(
        inbox.path, subjects, layout.outcomes, layout.checkpoint("outcomes"),
        available_now=False, processing_time="100 milliseconds", max_files_per_trigger=1,
    )
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    inbox.deliver()
    annotate_stream(
        inbox.path, subjects, layout.outcomes, layout.checkpoint("outcomes")
    ).awaitTermination()
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    expected = duck_views(folder).execute(q.OUTCOMES_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)


def test_comment_stream_outputs_equal_batch_job(spark, folder):
    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "comments"))
    subjects = q.subjects_table(spark, folder)
    inbox.deliver(2)
    run_comment_stream(spark, inbox.path, subjects, layout, max_files_per_trigger=1)
    inbox.deliver()
    run_comment_stream(spark, inbox.path, subjects, layout)
    run_comment_stream(spark, inbox.path, subjects, layout)
    con = duck_views(folder)
    assert bag(read_stream_comments(spark, layout).collect()) == bag(
        con.execute(q.APPENDED_COMMENTS_SQL).fetchall()
    )
    assert bag(read_stream_failures(spark, layout).collect()) == bag(
        con.execute(q.FAILED_REQUESTS_SQL).fetchall()
    )


def test_stream_shuffle_path_spreads_incomplete_keys(spark, folder):
    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "shuffle"))
    inbox.deliver()
    annotate_stream(
        inbox.path, q.subjects_table(spark, folder), layout.outcomes,
        layout.checkpoint("outcomes"), broadcast_limit_bytes=0,
    ).awaitTermination()
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    expected = duck_views(folder).execute(q.OUTCOMES_SQL).fetchall()
    assert bag(got.collect()) == bag(expected)


def test_continuous_queries_reach_the_batch_result(spark, folder):
    from commentflow.streaming import start_comment_stream

    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "continuous"))
    inbox.deliver()
    queries = start_comment_stream(
        spark, inbox.path, q.subjects_table(spark, folder), layout,
        processing_time="100 milliseconds",
    )
    try:
        for query in queries:
            query.processAllAvailable()
        queries[1].processAllAvailable()
        queries[2].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    con = duck_views(folder)
    assert bag(read_stream_comments(spark, layout).collect()) == bag(
        con.execute(q.APPENDED_COMMENTS_SQL).fetchall()
    )
    assert bag(read_stream_failures(spark, layout).collect()) == bag(
        con.execute(q.FAILED_REQUESTS_SQL).fetchall()
    )


def test_annotate_stream_takes_a_streaming_frame(spark, folder):
    from commentflow.sources import read_requests

    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "frame"))
    inbox.deliver()
    requests = read_requests(spark, inbox.path, streaming=True)
    annotate_stream(
        requests, q.subjects_table(spark, folder), layout.outcomes, layout.checkpoint("outcomes")
    ).awaitTermination()
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    assert bag(got.collect()) == bag(duck_views(folder).execute(q.OUTCOMES_SQL).fetchall())


def test_restarted_stream_learns_hot_keys_from_its_sink(spark, folder):
    from commentflow.operators import find_hot_keys
    from commentflow.schemas import SUBJECT_KEY

    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "learn"))
    subjects = q.subjects_table(spark, folder)
    options = {"broadcast_limit_bytes": 0, "hot_key_share": 0.01, "min_hot_rows": 20}
    inbox.deliver(2)
    annotate_stream(
        inbox.path, subjects, layout.outcomes, layout.checkpoint("outcomes"), **options
    ).awaitTermination()
    history = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA).select(*SUBJECT_KEY)
    assert find_hot_keys(history, SUBJECT_KEY, hot_key_share=0.01, min_hot_rows=20)
    inbox.deliver()
    query = annotate_stream(
        inbox.path, subjects, layout.outcomes, layout.checkpoint("outcomes"), **options
    )
    query.awaitTermination()
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    assert bag(got.collect()) == bag(duck_views(folder).execute(q.OUTCOMES_SQL).fetchall())


def test_first_start_counts_the_waiting_backlog(spark, folder):
    from commentflow.streaming.annotate_stream import _keys_seen_so_far

    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "backlog"))
    inbox.deliver()
    seen = _keys_seen_so_far(spark, inbox.path, layout.outcomes)
    assert seen is not None and seen.count() == q.requests_table(spark, folder).count()
    annotate_stream(
        inbox.path, q.subjects_table(spark, folder), layout.outcomes,
        layout.checkpoint("outcomes"), broadcast_limit_bytes=0, hot_key_share=0.01, min_hot_rows=20,
    ).awaitTermination()
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    assert bag(got.collect()) == bag(duck_views(folder).execute(q.OUTCOMES_SQL).fetchall())


def test_hot_keys_from_earlier_requests_feed_a_stream(spark, folder):
    from commentflow.operators import hot_subject_keys

    hot = hot_subject_keys(q.requests_table(spark, folder), hot_key_share=0.01, min_hot_rows=20)
    assert ("kestrelworks", "platform", 4096) in [h.key for h in hot]
    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "given-hot"))
    inbox.deliver()
    annotate_stream(
        inbox.path, q.subjects_table(spark, folder), layout.outcomes,
        layout.checkpoint("outcomes"), broadcast_limit_bytes=0, hot_keys=hot,
    ).awaitTermination()
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    assert bag(got.collect()) == bag(duck_views(folder).execute(q.OUTCOMES_SQL).fetchall())


def test_stream_co_located_with_bucketed_subjects(spark, folder):
    import uuid

    from commentflow.sources import save_subjects_bucketed

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"subjects_{uuid.uuid4().hex}"
    subjects = save_subjects_bucketed(
        q.subjects_table(spark, folder), table, new_work_dir(spark, "bucketed"), partitions
    )
    inbox = Inbox(spark, folder)
    layout = StreamLayout(new_work_dir(spark, "co-located"))
    inbox.deliver()
    query = annotate_stream(
        inbox.path, subjects, layout.outcomes, layout.checkpoint("outcomes"),
        broadcast_limit_bytes=0, co_located=True,
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False).split("== Initial Plan ==")[0]
    subject_scan = [line for line in plan.split("\n") if table in line]
    assert subject_scan and all("Bucketed: true" in line for line in subject_scan)
    assert plan.count("Exchange hashpartitioning") == 1
    got = read_sink(spark, layout.outcomes, OUTCOME_SCHEMA)
    assert bag(got.collect()) == bag(duck_views(folder).execute(q.OUTCOMES_SQL).fetchall())


def test_a_backfilled_file_with_an_old_date_is_read(spark, tmp_path):
    inbox, sink = tmp_path / "inbox", tmp_path / "sink"
    for round_, days_old in enumerate((0, 30)):
        one = tmp_path / f"file{round_}"
        spark.createDataFrame(
            [(round_, None, "a/b", "refs/pull/1/merge", "text")], REQUEST_SCHEMA
        ).coalesce(1).write.parquet(str(one))
        inbox.mkdir(exist_ok=True)
        (source,) = one.glob("*.parquet")
        target = source.rename(inbox / f"{round_}.parquet")
        then = time.time() - days_old * 86400
        os.utime(target, (then, then))
        stream_requests(spark, str(inbox), str(sink), str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.request_id for r in spark.read.parquet(str(sink)).collect()) == [0, 1]
