"""Tokenizing and rendering of text lines for the word counts.

Tokens are the pieces between single ASCII whitespace characters, as a
``split("\\s")`` on the JVM produces them: interior and leading empty
pieces stay (the empty string is a word), trailing empty pieces are
dropped, an empty line gives one empty token and a line of only whitespace
gives none.  Case, punctuation and non-ASCII spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The six characters that the JVM regex class \s matches: space, tab,
# line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\u000b\f\r"
_WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"

def _empty() -> Column:
    return F.array().cast("array<string>")


def split_whitespace(line: Column | str) -> Column:
    """Array of tokens of ``line`` (null for a null line)."""
    col = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(col, F.lit(ASCII_WHITESPACE))
    return (F.when((trimmed == "") & (col != ""), _empty())
            .otherwise(F.split(trimmed, _WS_CLASS, -1)))


def render_compact(word: Column | str, count: Column | str) -> Column:
    """``WordWithCount(word,count)``, with no escaping."""
    return F.format_string("WordWithCount(%s,%d)", _c(word), _c(count))


def render_named(word: Column | str, count: Column | str) -> Column:
    """``WordWithCount{word='word', count=count}``, with no escaping."""
    return F.format_string("WordWithCount{word='%s', count=%d}", _c(word), _c(count))


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x
