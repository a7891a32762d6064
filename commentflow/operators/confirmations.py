"""Matches the host's receipts with the comments that were to be sent.

A receipt names no request. It confirms one comment with the same pull request and exactly
the same text, whichever request that was sent for. Only counts of such pairs are
compared, by digests of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.schemas import COMMENT_COLUMNS

_PAIR = ["subject_id", "text_digest"]


def _digest(text: str) -> Column:
    """SHA-256 of a text column as its 32 bytes, half of what the usual hex text takes in a shuffle."""
    return F.unhex(F.sha2(text, 256))


def _receipt_counts(receipts: DataFrame) -> DataFrame:
    """Receipts for each subject and text; ``receipts`` has the host's nested ``receipt``."""
    text = _digest("receipt.commentEdge.node.body")
    return receipts.groupBy(F.col("receipt.subject.id").alias("subject_id"), text.alias("text_digest")).agg(
        F.count(F.lit(1)).alias("n_receipts")
    )


def owed_comments(comments: DataFrame, receipts: DataFrame) -> DataFrame:
    """The comments that still have to be sent, repeated rows counted each time.

    Where a subject and text have more comments than receipts, the latest ones are owed
    (at a tie those with the greatest request_id), as many as receipts are missing.

    A looping workflow may ask for one text a million times, so the comments of a pair are
    not ranked as a whole. They are counted by hour, the hours are ranked by their counts,
    and only the hour in which the receipts run out is looked at comment by comment.
    """
    hour = F.date_trunc("hour", "created_at").alias("hour")
    own = comments.select(*COMMENT_COLUMNS, _digest("body").alias("text_digest"), hour)
    latest_first = Window.partitionBy(*_PAIR).orderBy(F.desc("hour"))
    hours = (
        own.groupBy(*_PAIR, "hour")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("later", F.sum("n").over(latest_first) - F.col("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*_PAIR)))
        .join(_receipt_counts(receipts), _PAIR, "left")
        .withColumn("owed", F.col("total") - F.coalesce("n_receipts", F.lit(0)) - F.col("later"))
        .where("owed > 0")
        .select(*_PAIR, "hour", "owed", (F.col("owed") >= F.col("n")).alias("entire"))
    )
    found = own.join(hours, [*_PAIR, "hour"])
    in_hour = Window.partitionBy(*_PAIR, "hour").orderBy(F.desc("created_at"), F.desc("request_id"))
    partly = found.where("NOT entire").withColumn("rank", F.row_number().over(in_hour)).where("rank <= owed")
    return found.where("entire").select(*COMMENT_COLUMNS).union(partly.select(*COMMENT_COLUMNS))


def surplus_receipts(comments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Texts that a pull request received more often than requested.

    Columns: subject_id, text_digest (SHA-256), n_comments, n_receipts.
    """
    wanted = comments.groupBy("subject_id", _digest("body").alias("text_digest")).agg(
        F.count(F.lit(1)).alias("n_comments")
    )
    joined = _receipt_counts(receipts).join(wanted, _PAIR, "left")
    return joined.select(
        "subject_id",
        F.lower(F.hex("text_digest")).alias("text_digest"),
        F.coalesce("n_comments", F.lit(0)).alias("n_comments"),
        "n_receipts",
    ).where("n_receipts > n_comments")
