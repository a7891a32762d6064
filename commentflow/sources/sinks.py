"""Writers for the job's output tables.

The comments and failures tables are append-only histories partitioned by
``run_id``. A run writes only its own partition, with dynamic partition
overwrite: other runs' rows are never rewritten, and a run that is started
again under the same id replaces whatever a stopped attempt left, so each run
is in the table exactly once. Two runs over the same input are two runs, and
leave every comment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from commentflow.schemas import (
    COMMENT_COLUMNS,
    COMMENT_SCHEMA,
    FAILURE_COLUMNS,
    FAILURE_SCHEMA,
    OUTCOME_COLUMNS,
    OUTCOME_SCHEMA,
    QUARANTINE_SCHEMA,
    SUBJECT_KEY,
    SUBJECT_SCHEMA,
)
from commentflow.session import check_name, unsorted_partitions

RUN_COLUMN = "run_id"
# Comment texts take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def _with_run(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(RUN_COLUMN, StringType())])


def write_run_partition(df: DataFrame, table: str, run_id: str) -> None:
    """Write ``df`` as the ``run_id`` partition of ``table``, replacing only it."""
    check_name(run_id)
    (
        df.withColumn(RUN_COLUMN, F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(RUN_COLUMN)
        .parquet(table)
    )


def read_run_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    run_id: str | None = None,
    with_run: bool = False,
) -> DataFrame:
    """Rows of a run-partitioned table, of one run or of all of them."""
    df = spark.read.schema(_with_run(schema)).parquet(table)
    if run_id is not None:
        df = df.where(F.col(RUN_COLUMN) == F.lit(run_id))
    columns = [f.name for f in schema.fields] + ([RUN_COLUMN] if with_run else [])
    return df.select(*columns)


def append_comments(df: DataFrame, table: str, run_id: str) -> None:
    """Store one run's comments as the ``run_id`` partition of ``table``.

    ``df`` is either outcomes (one comment per row without ``error_code``,
    created at its ``requested_at``) or comments already shaped as
    request_id, subject_id, body, created_at.
    """
    if "error_code" in df.columns:
        df = df.where(F.col("error_code").isNull()).select(
            "request_id", "subject_id", "body", F.col("requested_at").alias("created_at")
        )
    write_run_partition(df.select(*COMMENT_COLUMNS), table, run_id)


def read_comments(
    spark: SparkSession, table: str, run_id: str | None = None, with_run: bool = False
) -> DataFrame:
    """The comments table, or the comments one run appended."""
    return read_run_table(spark, table, COMMENT_SCHEMA, run_id, with_run)


def write_failures(failures: DataFrame, table: str, run_id: str) -> None:
    """Store one run's failed requests (request_id, repository, ref, error_code)."""
    write_run_partition(failures.select(*FAILURE_COLUMNS), table, run_id)


def read_failures(spark: SparkSession, table: str, run_id: str | None = None) -> DataFrame:
    """The failures table, or the failures of one run."""
    return read_run_table(spark, table, FAILURE_SCHEMA, run_id)


OK_COLUMN = "ok"


def with_ok(outcomes: DataFrame) -> DataFrame:
    """Outcomes plus ``ok``, true where no error_code is set: the partition column.

    Two partitions rather than one per error code: each write task then makes
    at most two files, not a handful of tiny ones per failure reason.
    """
    return outcomes.select(*OUTCOME_COLUMNS).withColumn(
        OK_COLUMN, F.col("error_code").isNull()
    )


def outcomes_where(df: DataFrame, ok: bool | None) -> DataFrame:
    """Keep the successful (``ok=True``) or failed outcomes; prunes partitions."""
    if ok is not None:
        df = df.where(F.col(OK_COLUMN) == F.lit(ok))
    return df.select(*OUTCOME_COLUMNS)


OUTCOME_PARTITIONED_SCHEMA = StructType(
    OUTCOME_SCHEMA.fields + [StructField(OK_COLUMN, BooleanType())]
)


def write_outcomes(outcomes: DataFrame, folder: str) -> None:
    """Write one run's outcomes, partitioned by ``ok``.

    ``folder`` belongs to one run id: a write replaces only what an earlier
    attempt of that same run left there. Partitioning lets the comment step
    read only the successful rows, and the failure step none of the bodies.
    """
    with unsorted_partitions(outcomes.sparkSession, values=2):
        (
            with_ok(outcomes)
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .partitionBy(OK_COLUMN)
            .parquet(folder)
        )


def read_outcomes(spark: SparkSession, folder: str, ok: bool | None = None) -> DataFrame:
    """Outcomes written by :func:`write_outcomes`: all, or only (un)successful ones."""
    df = spark.read.schema(OUTCOME_PARTITIONED_SCHEMA).parquet(folder)
    return outcomes_where(df, ok)


def read_all_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """The outcomes of every run in a store, with the run's ``run_id``."""
    schema = _with_run(OUTCOME_PARTITIONED_SCHEMA)
    return spark.read.schema(schema).parquet(table).select(*OUTCOME_COLUMNS, RUN_COLUMN)


def write_quarantine(rows: DataFrame, folder: str) -> None:
    """Write set-aside request rows with their reason into a new folder.

    An existing folder is refused rather than replaced, so nothing the caller
    already keeps there is lost.
    """
    rows.select(*[f.name for f in QUARANTINE_SCHEMA.fields]).write.mode(
        "errorifexists"
    ).parquet(folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by :func:`write_quarantine`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(folder)


def save_subjects_bucketed(subjects: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Save the subjects as a catalog table bucketed and sorted by their key.

    A join on (owner, repo, pull_number) with such a table shuffles only the
    other side: a stream that looks up a subjects table too large to
    broadcast then stops shuffling it again for every micro-batch. Use at
    least as many buckets as shuffle partitions. The table's files live at
    ``path``; an existing table or folder is refused, not replaced.
    """
    (
        subjects.select(*[f.name for f in SUBJECT_SCHEMA.fields])
        .repartition(buckets, *SUBJECT_KEY)  # a task then holds whole buckets: one file each
        .write.mode("errorifexists")
        .option("path", path)
        .bucketBy(buckets, *SUBJECT_KEY)
        .sortBy(*SUBJECT_KEY)
        .saveAsTable(table)
    )
    return subjects.sparkSession.table(table)
