"""Scalar column functions: key parsing, response decoding and receipts."""

from commentflow.functions.keys import parse_pull_number, split_repository
from commentflow.functions.responses import (
    RECEIPT_TYPE,
    comment_receipt,
    decode_subject_id,
)

__all__ = [
    "RECEIPT_TYPE",
    "comment_receipt",
    "decode_subject_id",
    "parse_pull_number",
    "split_repository",
]
