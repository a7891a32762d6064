"""Column functions over the code host's saved answers and created comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Only the one field the lookup needs; the JSON reader skips everything else. The
# response is read as a field of a larger object, and the field after it proves that
# the response ended where it should.
LOOKUP_RESPONSE_JSON = (
    "response struct<repository: struct<pullRequest: struct<id: variant>>>, whole int"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A key "id" with a number: in valid JSON these characters can't stand anywhere else.
NUMERIC_ID = r'"id"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])'

RECEIPT_TYPE = StructType(
    [
        StructField(
            "commentEdge",
            StructType(
                [
                    StructField(
                        "node",
                        StructType(
                            [
                                StructField("createdAt", TimestampNTZType()),
                                StructField("body", StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        StructField("subject", StructType([StructField("id", StringType())])),
    ]
)


def decode_subject_id(response: Column) -> Column:
    """``repository.pullRequest.id`` of a lookup response, as text.

    A string id is returned with its escapes decoded, a numeric id as its
    written text. Malformed JSON, text after the object, a top level that is not
    an object, a missing or null repository, pullRequest or id, and an id that is
    neither a string nor a number all give null.
    """
    # Parsing would lose how a number was written, so a numeric id is quoted first.
    quoted = F.regexp_replace(response, NUMERIC_ID, '"id":"$1"')
    wrapped = F.concat(F.lit('{"response":'), quoted, F.lit(',"whole":1}'))
    parsed = F.from_json(wrapped, LOOKUP_RESPONSE_JSON, STRICT_JSON)
    # Text around the object could pass as further fields there, but not as part of a list.
    listed = F.from_json(F.concat(F.lit("["), response, F.lit("]")), "array<string>", STRICT_JSON)
    found = parsed["response"]["repository"]["pullRequest"]["id"]
    is_text = F.schema_of_variant(found) == "STRING"
    text = F.try_variant_get(found, "$", "string")
    return F.when((parsed["whole"] == 1) & is_text & (F.size(listed) == 1), text)


def comment_receipt(created_at: Column, body: Column, subject_id: Column) -> Column:
    """The nested record the host returns for a created comment."""
    node = F.struct(created_at.alias("createdAt"), body.alias("body"))
    return F.struct(
        F.struct(node.alias("node")).alias("commentEdge"),
        F.struct(subject_id.alias("id")).alias("subject"),
    )
