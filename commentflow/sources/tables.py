"""Readers for the job's tables, batch or streaming, always with a declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commentflow.schemas import (
    COMMENT_SCHEMA,
    LOOKUP_RESPONSE_SCHEMA,
    REQUEST_SCHEMA,
    SUBJECT_SCHEMA,
    TABLE_FILES,
)
from commentflow.session import data_files

# JSON timestamps are ISO-8601 local date-times with up to microseconds.
JSON_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


# A file stream passes over files much older than the newest one it has read. Backfilled
# files keep their old dates, so that age is set beyond any real one.
MAX_FILE_AGE = "36500d"


FOOTER_THREADS = 16


class SchemaMismatchError(ValueError):
    """Raised when stored files do not carry the columns a schema declares."""


def _misfits(stored: StructType, schema: StructType) -> dict[str, str]:
    """Declared columns that ``stored`` lacks or holds as another type."""
    types = {field.name: field.dataType for field in stored.fields}
    problems = {}
    for field in schema.fields:
        if field.name not in types:
            problems[field.name] = "missing"
        elif types[field.name] != field.dataType:
            problems[field.name] = (
                f"stored {types[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    return problems


def misfit_files(spark: SparkSession, files: list[str], schema: StructType) -> dict[str, dict[str, str]]:
    """Parquet files that don't fit ``schema``, each with its problems by column.

    Only file footers are read, several at a time. Files written alike share one
    schema text, and Spark's types are looked up once for each distinct text.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def schema_text(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(file), conf
        )
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        texts = dict(zip(files, pool.map(schema_text, files), strict=True))
    examples = {text: file for file, text in texts.items()}
    problems = {text: _misfits(spark.read.parquet(file).schema, schema) for text, file in examples.items()}
    return {file: problems[text] for file, text in texts.items() if problems[text]}


def check_parquet_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail if any Parquet file at ``path`` lacks a declared column or type.

    A Parquet read with a declared schema fills absent columns with nulls; this
    check turns that silent guess into an error.
    """
    for file, problems in misfit_files(spark, data_files(spark, path), schema).items():
        listed = "; ".join(f"{column}: {problem}" for column, problem in problems.items())
        raise SchemaMismatchError(f"{file} does not fit the schema: {listed}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    check_columns: bool = True,
) -> DataFrame:
    """Read ``path`` with ``schema``; batch or as a file stream.

    JSON is read in FAILFAST mode so a value that does not fit the schema fails
    the read instead of turning into null.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(format)
    if format == "json":
        reader = reader.option("mode", "FAILFAST").option(
            "timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT
        )
    if streaming:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if format == "parquet" and check_columns and not streaming:
        check_parquet_columns(spark, path, schema)
    return reader.load(path)


def read_requests(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    check_columns: bool = True,
) -> DataFrame:
    """Comment requests: request_id, requested_at, repository, ref, body."""
    return read_table(
        spark, path, REQUEST_SCHEMA, format, streaming, max_files_per_trigger, check_columns
    )


def read_subjects(spark: SparkSession, path: str) -> DataFrame:
    """Pull requests known to the host: subject_id, owner, repo, pull_number."""
    return read_table(spark, path, SUBJECT_SCHEMA)


def read_lookup_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved lookup answers: request_id, response (raw JSON text)."""
    return read_table(spark, path, LOOKUP_RESPONSE_SCHEMA)


def read_posted_comments(spark: SparkSession, path: str) -> DataFrame:
    """Comments stored by earlier runs: request_id, subject_id, body, created_at."""
    return read_table(spark, path, COMMENT_SCHEMA)


def table_path(data_dir: str, table: str) -> str:
    """Path of one of the job's standard tables inside a data folder."""
    return f"{data_dir.rstrip('/')}/{TABLE_FILES[table]}"
