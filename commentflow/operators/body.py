"""Choice of the comment text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.schemas import MISSING_BODY


def body_column(body: str | Column | None = None) -> Column:
    """The text source: the stored ``body`` column, a constant, or an expression."""
    if body is None:
        return F.col("body")
    if isinstance(body, Column):
        return body
    return F.lit(body).cast("string")


def apply_comment_body(df: DataFrame, body: str | Column | None = None) -> DataFrame:
    """Set ``body`` from its column or a constant and flag rows left without text.

    The text is kept verbatim; an empty text is accepted. ``missing_body`` is
    added only where no earlier ``error_code`` is set, so it comes last.
    """
    columns = list(df.columns)
    text = body_column(body)
    missing = F.when(F.col("body").isNull(), F.lit(MISSING_BODY))
    if "error_code" in columns:
        error = F.coalesce(F.col("error_code"), missing)
    else:
        error = missing
        columns.append("error_code")
    return df.withColumn("body", text).withColumn("error_code", error).select(*columns)


# The same operator under its short name.
with_body = apply_comment_body
