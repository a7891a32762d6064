"""Session-level helpers: where jobs keep their working data, and file checks.

Jobs that write intermediate tables or streaming checkpoints keep them under
the shared folder the cluster names as its checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). A machine-local
folder would not survive the loss of an executor, so none is ever chosen here.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SAFE_NAME = re.compile(r"^[A-Za-z0-9][A-Za-z0-9._-]*$")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "No checkpoint directory is configured: set spark.checkpoint.dir "
            "to a shared folder, or call SparkContext.setCheckpointDir."
        )
    return directory.rstrip("/")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def checkpointed(df):
    """``df`` checkpointed into the shared folder, or as it is when none is named."""
    return df.checkpoint() if has_checkpoint_dir(df.sparkSession) else df


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    check_name(name)
    return f"{checkpoint_root(spark)}/commentflow/{name}-{uuid.uuid4().hex}"


def drop_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made inside a folder of :func:`new_work_dir`."""
    if not path.startswith(f"{checkpoint_root(spark)}/commentflow/"):
        raise ValueError(f"not a working folder: {path}")
    fs, hadoop_path = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def check_name(name: str) -> str:
    """Reject names that would not make a plain path segment."""
    if not _SAFE_NAME.match(name):
        raise ValueError(f"not a usable name for a folder: {name!r}")
    return name


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a folder and its subfolders, or the file that ``path`` names.

    Files and folders whose name begins with ``_`` or ``.`` hold no data.
    """
    fs, hadoop_path = _hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return [hadoop_path.toString()]
    found = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            child = status.getPath().toString()
            found += data_files(spark, child) if status.isDirectory() else [child]
    return sorted(found)


def move_files(spark: SparkSession, files: list[str], folder: str) -> None:
    """Move files, unchanged, into ``folder``; one that is no longer there is passed over.

    A name that the folder already holds is refused, so nothing there is replaced.
    """
    fs, target = _hadoop_path(spark, folder)
    fs.mkdirs(target)
    for file in files:
        _, source = _hadoop_path(spark, file)
        _, moved = _hadoop_path(spark, f"{folder.rstrip('/')}/{source.getName()}")
        if not fs.exists(source):
            continue
        if fs.exists(moved) or not fs.rename(source, moved):
            raise FileExistsError(f"cannot move {file} to {moved.toString()}")


@contextmanager
def unsorted_partitions(spark: SparkSession, values: int) -> Iterator[None]:
    """Let writes begun inside keep a file open for each of up to ``values`` partition values.

    A task otherwise sorts all its rows by the partition column first, in memory that
    grows with its share of the input.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(values, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (parents included), replacing none."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path, False).close()
