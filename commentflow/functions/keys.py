"""Column functions that parse a request's target out of its repository and ref.

Both follow the JavaScript the comment action runs on one request:
``repository.split('/')`` for owner and repo, and ``parseInt`` on the third
``/``-piece of the ref for the pull request number. They are plain Catalyst
expressions, so they run inside whole-stage codegen and never raise under
ANSI mode: out-of-range pieces use ``get``, numbers use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JavaScript's parseInt skips before the number: tab, line feed,
# vertical tab, form feed, carriage return, every Unicode space separator (Zs),
# line separator, paragraph separator and the byte order mark.
JS_SPACE_CLASS = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

# One anchored pass over the ref: skip two '/'-pieces, then the whitespace
# parseInt skips, and capture what it reads: a sign, then "0x"/"0X" and hex
# digits, or else decimal digits. The hex branch comes first, so "0x" without
# digits is captured whole and reads as no number, as in JavaScript.
_LEADING_NUMBER = (
    r"^[^/]*/[^/]*/" + JS_SPACE_CLASS + r"*([+-]?(?:0[xX][0-9a-fA-F]*|[0-9]*))"
)
# Significant digits that can still fit INT: 8 hex digits reach 0xFFFFFFFF,
# 10 decimal digits 9999999999. Longer numbers are out of range and are never
# cast; casts only see a sign and digits, so they cannot fail under ANSI mode.
_MAX_HEX_DIGITS = 8
_MAX_DECIMAL_DIGITS = 10


def _non_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def repository_pieces(repository: Column) -> Column:
    """The ``/``-pieces of a non-empty repository, trailing empties kept."""
    return F.split(_non_empty(repository), "/", -1)


def split_repository(repository: Column) -> Column:
    """Struct of ``owner`` and ``repo``: pieces 0 and 1 of the path, verbatim.

    Null or empty paths give two nulls; a path without ``/`` has a null repo;
    ``a/`` has an empty repo and ``/b`` an empty owner; extra pieces are ignored.
    """
    pieces = repository_pieces(repository)
    return F.struct(F.get(pieces, 0).alias("owner"), F.get(pieces, 1).alias("repo"))


def parse_pull_number(ref: Column) -> Column:
    """INT read from the third ``/``-piece of a non-empty ref, as parseInt reads it.

    Leading JavaScript whitespace is skipped, an optional sign is read, then
    ``0x``/``0X`` and hex digits, or else decimal digits, up to the first other
    character. Null when no digit is read or the signed value is outside INT.
    """
    # The expression stays flat: every part refers to the one captured
    # ``number`` a few times, so it stays small even where it is inlined into
    # a filter and evaluated without common-subexpression elimination.
    number = F.regexp_extract(ref, _LEADING_NUMBER, 1)
    sign = F.when(F.startswith(number, F.lit("-")), F.lit("-")).otherwise(F.lit(""))

    hex_digits = F.substring_index(F.lower(number), "x", -1)
    significant_hex = F.ltrim(hex_digits, F.lit("0"))
    hex_text = (
        F.when(F.length(hex_digits) == 0, F.lit(None))
        .when(F.length(significant_hex) == 0, F.lit("0"))
        .when(F.length(significant_hex) <= _MAX_HEX_DIGITS, F.conv(significant_hex, 16, 10))
    )

    has_digit = F.length(F.ltrim(number, F.lit("+-"))) > 0
    fits = F.length(F.ltrim(number, F.lit("+-0"))) <= _MAX_DECIMAL_DIGITS
    decimal_text = F.when(has_digit & fits, number)

    text = F.when(F.contains(number, F.lit("x")) | F.contains(number, F.lit("X")), F.concat(sign, hex_text)).otherwise(
        decimal_text
    )
    return text.try_cast("int")
