"""Helpers of the tests: table views in DuckDB, and rows compared as multisets."""

from __future__ import annotations

from collections import Counter

import duckdb

TABLES = ["comment_requests", "pull_subjects", "lookup_responses", "posted_comments"]


def data_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def normalise(value):
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalise(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of tuples, nested records flattened to sorted pairs."""
    return Counter(tuple(normalise(v) for v in row) for row in rows)
