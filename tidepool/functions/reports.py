"""Report cleaning.

A report is one line of tab-separated fields, each ``label:value`` or bare.
Fields are positional: there is no quoting or escaping, labels may repeat
or be missing, and only position gives a field its meaning.

* ``split_fields`` splits on tab and drops trailing empty fields (a
  non-empty line of only tabs has no fields, an empty line one empty field).
* ``strip_label`` removes everything up to and including the first ASCII
  colon of a field.  Only the first colon counts, whether or not it ends a
  label, so a bare ``12:30:45`` becomes ``30:45``; a full-width colon is not
  a colon.  Cleaning is therefore not idempotent: apply it once.
* ``clean_separated`` joins the cleaned fields with one tab between them;
  ``clean_terminated`` ends every cleaned field with a tab.
* ``epoch_millis_field`` validates a field as signed decimal epoch
  milliseconds between years 1 and 9999; ``event_date_bucket`` turns the
  sixth cleaned field into a UTC ``yyyy-MM-dd`` folder name or ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INVALID_BUCKET = "invalid"


class InvalidReportTime(ValueError):
    """A report without a valid event time, where strict archiving demands one."""

# Smallest and largest epoch milliseconds accepted as a report time:
# 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EVENT_MILLIS = -62135596800000
MAX_EVENT_MILLIS = 253402300799999

# Index of the event time among a report's fields.
EVENT_TIME_INDEX = 5

def _empty() -> Column:
    return F.array().cast("array<string>")
_DAY_MS = 86_400_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def split_fields(line: Column | str) -> Column:
    """Positional fields of a report line (null for a null line)."""
    col = _c(line)
    trimmed = F.rtrim(col, F.lit("\t"))
    return (F.when((trimmed == "") & (col != ""), _empty())
            .otherwise(F.split(trimmed, "\t", -1)))


def strip_label(field: Column | str) -> Column:
    """The field after its first ASCII colon, or the whole field."""
    col = _c(field)
    return F.regexp_replace(col, r"\A[^:]*:", "")


def label_of(field: Column | str) -> Column:
    """The text before the field's first ASCII colon; null without one."""
    col = _c(field)
    return F.when(F.instr(col, ":") > 0, F.substring_index(col, ":", 1))


def clean_fields(line: Column | str) -> Column:
    """Array of cleaned fields of a report line.

    Jobs that read several fields use this array once per row and take
    fields from it by position, so the line is split and cleaned once.
    """
    return F.transform(split_fields(line), strip_label)


def clean_separated(line: Column | str) -> Column:
    """Cleaned report with one tab between fields.

    A single regular-expression pass over the tab-trimmed line is the same as
    split, strip and join, and stays inside generated code.
    """
    col = _c(line)
    trimmed = F.rtrim(col, F.lit("\t"))
    return F.regexp_replace(trimmed, "(\\A|\\t)[^\\t:]*:", "$1")


def clean_terminated(line: Column | str) -> Column:
    """Cleaned report with a tab after every field, the last included.

    A non-empty line of only tabs has no fields and gives an empty line.
    """
    col = _c(line)
    trimmed = F.rtrim(col, F.lit("\t"))
    return (F.when((trimmed == "") & (col != ""), F.lit(""))
            .otherwise(F.concat(clean_separated(col), F.lit("\t"))))


def epoch_millis_field(field: Column | str) -> Column:
    """The field as epoch milliseconds, or null.

    Valid is an optional ``+`` or ``-`` followed by ASCII digits only (no
    spaces), with a value between years 1 and 9999 in UTC.
    """
    col = _c(field)
    digits = col.rlike("\\A[+-]?[0-9]+\\z")
    ms = F.when(digits, col.try_cast("long"))
    return F.when(ms.between(MIN_EVENT_MILLIS, MAX_EVENT_MILLIS), ms)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds ``ms`` (proleptic Gregorian)."""
    days = (ms - F.pmod(ms, F.lit(_DAY_MS))) / F.lit(_DAY_MS)
    return F.date_from_unix_date(days.cast("int"))


def cleaned_field(line: Column | str, index: int) -> Column:
    """Cleaned field ``index`` of a report line (null when missing), without
    cleaning the other fields."""
    return strip_label(F.get(split_fields(line), index))


def event_date_bucket(line: Column | str) -> Column:
    """``yyyy-MM-dd`` (UTC) of the sixth cleaned field of a report line,
    else ``invalid``."""
    ms = epoch_millis_field(cleaned_field(line, EVENT_TIME_INDEX))
    return F.coalesce(utc_date_of_millis(ms).cast("string"), F.lit(INVALID_BUCKET))


def report_id_field(field: Column | str) -> Column:
    """ASCII digits within the signed 64-bit range as a long, else null."""
    col = _c(field)
    return F.when(col.rlike("\\A[0-9]+\\z"), col.try_cast("long"))


def score_field(field: Column | str) -> Column:
    """Optional sign, ASCII digits and an optional dot with digits, as a
    double; anything else (``n/a``, ``NaN``, ``1e3``, full-width digits) is null."""
    col = _c(field)
    return F.when(col.rlike("\\A[+-]?[0-9]+(\\.[0-9]+)?\\z"), col.try_cast("double"))


def structured(line: Column | str) -> list[Column]:
    """Typed columns of a report line, by cleaned field position."""
    return structured_from_cleaned(clean_fields(line))


def structured_from_cleaned(cleaned: Column) -> list[Column]:
    """Typed columns from the array of cleaned fields: report_id, station,
    status (trimmed of spaces), score, note, event_time and extra fields."""
    n = F.size(cleaned)
    return [
        report_id_field(F.get(cleaned, 0)).alias("report_id"),
        F.get(cleaned, 1).alias("station"),
        F.trim(F.get(cleaned, 2), F.lit(" ")).alias("status"),
        score_field(F.get(cleaned, 3)).alias("score"),
        F.get(cleaned, 4).alias("note"),
        F.timestamp_millis(epoch_millis_field(F.get(cleaned, EVENT_TIME_INDEX))).alias("event_time"),
        F.slice(cleaned, F.lit(EVENT_TIME_INDEX + 2), F.greatest(n - (EVENT_TIME_INDEX + 1), F.lit(0))).alias("extra"),
    ]


def upper_ascii(s: Column) -> Column:
    """Upper-case ASCII letters only; other characters stay as they are."""
    return F.translate(s, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
