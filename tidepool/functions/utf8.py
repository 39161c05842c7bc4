"""UTF-8 handling for message payloads.

Topic values arrive as bytes.  ``decode_utf8`` reads them as text and
replaces each maximal ill-formed byte sequence with one U+FFFD, the
Unicode standard's recommended practice (Spark's ``make_valid_utf8`` does
exactly this).  Well-formed input passes byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def decode_utf8(value: Column | str) -> Column:
    """Binary (or string) column to valid UTF-8 text; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def is_wellformed_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms,
    surrogates or truncated sequences); null for a null value."""
    col = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(col.cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Text to its UTF-8 bytes."""
    col = F.col(text) if isinstance(text, str) else text
    return col.cast("binary")
