"""Quarantine: set aside requests whose target does not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commentflow.operators.validate import invalid_requests, valid_requests
from commentflow.sources.sinks import write_quarantine


def quarantine_invalid_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Write unparseable request rows, with their reason, to ``folder``.

    Returns the other rows, with their parsed key, for the lookup. The two
    parts account for every request row exactly once. Rows that parse but
    later miss their subject or body are not quarantined.
    """
    write_quarantine(invalid_requests(requests), folder)
    return valid_requests(requests)
