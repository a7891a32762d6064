"""Sources and sinks: declared-schema readers and the run-partitioned tables."""

from commentflow.sources.sinks import (
    append_comments,
    read_all_outcomes,
    read_comments,
    read_failures,
    read_outcomes,
    read_quarantine,
    save_subjects_bucketed,
    write_failures,
    write_outcomes,
    write_quarantine,
)
from commentflow.sources.tables import (
    SchemaMismatchError,
    misfit_files,
    read_lookup_responses,
    read_posted_comments,
    read_requests,
    read_subjects,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatchError",
    "append_comments",
    "misfit_files",
    "read_all_outcomes",
    "read_comments",
    "read_failures",
    "read_lookup_responses",
    "read_outcomes",
    "read_posted_comments",
    "read_quarantine",
    "read_requests",
    "read_subjects",
    "read_table",
    "save_subjects_bucketed",
    "table_path",
    "write_failures",
    "write_outcomes",
    "write_quarantine",
]
