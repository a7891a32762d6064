"""A standing comment job: rounds over an inbox of request files and a growing subjects table.

Each call of :func:`run_inbox_round` takes the request files that have arrived since the
last one. Every micro-batch reads and checks the subjects anew, so a pull request opened
meanwhile is found. A request is looked up once, with the subjects of its batch; if it
misses, it stays a failure (see ``plans.retry`` for another try).

A micro-batch is a run of the comment job, named for the batch's number in the stream's
checkpoint. If a round is stopped anywhere, the next one repeats the unfinished batch under
the same name: outputs that were finished are left alone, the others replace what the
stopped attempt left, so no row is lost or doubled in any of them.

When a round has ended, its files are moved to the archive. Files whose columns don't fit
are set aside before it starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commentflow.plans.comment_job import CommentJob, CommentStore
from commentflow.plans.intake import set_aside_misfits
from commentflow.session import data_files, move_files, path_exists
from commentflow.sources.tables import read_requests

MAX_FILES_PER_BATCH = 1000


def run_inbox_round(
    spark: SparkSession,
    inbox: str,
    read_subjects: Callable[[], DataFrame],
    store: CommentStore | str,
    *,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    **options,
) -> CommentStore:
    """Process all request files waiting in ``inbox`` and return the store.

    ``read_subjects`` gives the subjects as they are now; it is called for every batch.
    The store also takes the stream's checkpoint, the archive and the rejected files.
    File names must be new: one that the archive holds is refused before anything is
    written, because the stream takes a known path for a file it has read. ``options``
    are those of :class:`CommentJob`.
    """
    store = store if isinstance(store, CommentStore) else CommentStore(store)
    root = store.root.rstrip("/")
    set_aside_misfits(spark, inbox, f"{root}/rejected")
    waiting = data_files(spark, inbox)
    for file in waiting:
        if path_exists(spark, f"{root}/archive/{file.rsplit('/', 1)[-1]}"):
            raise FileExistsError(f"a file of this name has been processed: {file}")

    def comment(batch: DataFrame, number: int) -> None:
        CommentJob(batch, read_subjects(), store, f"batch-{number:09d}", **options).run()

    requests = read_requests(spark, inbox, streaming=True, max_files_per_trigger=max_files_per_batch)
    query = (
        requests.writeStream.foreachBatch(comment)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The round has read every file that waited when it began.
    move_files(spark, waiting, f"{root}/archive")
    return store
