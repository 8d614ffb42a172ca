"""String column expressions: field splitting, strict integers, tokens, UTF-8.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, and nothing else. \A and \z are
# used because Java's $ would also match before a final line terminator.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str = ",", drop_trailing_empty: bool = False) -> Column:
    """Split on every occurrence of a one-character separator; quotes mean nothing.

    With ``drop_trailing_empty`` the result has no empty fields at its end, as
    Java's ``String.split`` gives, so ``"1,zs,,"`` has two fields, not four.
    """
    c = _col(c)
    quoted = "\\" + sep
    if drop_trailing_empty:
        c = F.rtrim(c, F.lit(sep))
    return F.split(c, quoted, -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``, or null when the line has fewer fields."""
    return F.get(fields, i)


def is_signed_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(SIGNED_DIGITS)


def parse_int_strict(c: Column | str, kind: str = "int") -> Column:
    """Text to a 32-bit (``int``) or 64-bit (``bigint``) integer, or null.

    Accepts an optional sign and ASCII digits only: padding, fractions,
    non-ASCII digits and values out of range give null, where a bare cast
    would trim white space and accept some of them.
    """
    c = _col(c)
    return F.when(is_signed_integer_text(c), c.try_cast(kind))


def ascii_tokens(c: Column | str) -> Column:
    """Tokens separated by runs of ASCII white space, empty tokens removed.

    Non-ASCII spaces (U+00A0, U+3000) belong to tokens; no case folding.
    """
    parts = F.split(_col(c), ASCII_SPACE_RUN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


def utf8_text(c: Column | str) -> Column:
    """Bytes to text, keeping the bytes as they are (null stays null)."""
    return _col(c).cast("string")


def utf8_text_replacing_invalid(c: Column | str) -> Column:
    """Bytes to text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def byte_length_or_minus_one(c: Column | str) -> Column:
    """Byte length of a binary value, -1 for null (message-log convention)."""
    return F.coalesce(F.octet_length(_col(c)), F.lit(-1))
