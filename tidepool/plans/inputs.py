"""Shared inputs of the batch jobs: de-duplicated, decoded topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.functions import reports as R
from tidepool.functions.utf8 import decode_utf8
from tidepool.operators.records import RECORD_KEY, decoded_lines, distinct_records, spread_by_text, timed
from tidepool.sources.tables import read_table

LINE_TOPIC_TABLE = "line_messages"
REPORT_TOPIC_TABLE = "report_messages"


def line_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                 to_count: bool = False) -> DataFrame:
    """One row per record of the line topic, with ``line`` decoded; in tasks
    of bounded text if its words are ``to_count``."""
    cols = columns or ["value", "timestamp", "timestampType"]
    table = read_table(spark, tables_dir, LINE_TOPIC_TABLE)
    if to_count:
        table = spread_by_text(table.select(*RECORD_KEY, *cols))
    return decoded_lines(distinct_records(table, cols))


def timed_line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line records that carry a timestamp, in tasks of bounded text."""
    return line_records(spark, tables_dir, to_count=True).transform(timed)


def report_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                   with_tombstones: bool = False) -> DataFrame:
    """One row per report record with ``line`` decoded; tombstones
    (null values) are dropped unless asked for."""
    cols = columns or ["value", "timestamp"]
    df = distinct_records(read_table(spark, tables_dir, REPORT_TOPIC_TABLE), cols)
    if not with_tombstones:
        df = df.where(F.col("value").isNotNull())
    return decoded_lines(df)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Spark copies an expression into every place that uses its column, filters
    and branches included.  It doesn't look through ``inline``, so what is
    costly to compute goes here.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_report_parts(records: DataFrame) -> DataFrame:
    """Add ``line``, the decoded report, its ``fields`` and ``event_ms``, the
    event time where it is valid."""
    lines = compute_once(records, line=decode_utf8(F.col("value")))
    parts = compute_once(lines, fields=R.split_fields(F.col("line")))
    time = compute_once(parts, time_field=R.strip_label(F.get("fields", F.lit(R.EVENT_TIME_INDEX))))
    return time.withColumn("event_ms", R.epoch_millis_field(F.col("time_field"))).drop("time_field")


STRUCTURED_COLUMNS = ["report_id", "station", "status", "score", "note", "event_time", "extra"]


def parsed_reports(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """One row per report record with ``partition``, ``offset`` and the
    requested ``columns`` (typed fields of ``functions.reports.structured``
    and/or the record ``timestamp``); tombstones are skipped.

    Copies of a record are whole-row equal, so their parsed fields are
    equal too: records are parsed where they are read and de-duplicated on
    the record key plus the requested fields only.  The shuffle then carries
    a few small columns per record instead of the whole report text.

    The fields are cleaned once per record into an array and expanded with
    ``inline``; a filter on a typed column (``event_time IS NOT NULL``)
    therefore reads the expanded value and is not re-derived from the raw
    text for every reference.
    """
    raw = read_table(spark, tables_dir, REPORT_TOPIC_TABLE).where(F.col("value").isNotNull())
    lines = raw.select("topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("line"))
    cleaned = lines.select("topic", "partition", "offset", "timestamp", R.clean_fields(F.col("line")).alias("cleaned"))
    typed = cleaned.select("topic", "partition", "offset", "timestamp",
                           F.inline(F.array(F.struct(*R.structured_from_cleaned(F.col("cleaned"))))))
    keep = [c for c in columns if c not in ("partition", "offset")]
    return typed.select("topic", "partition", "offset", *keep).distinct().drop("topic")


def structured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report records as typed columns (see ``functions.reports.structured``),
    plus ``partition``, ``offset`` and the record ``timestamp``."""
    return parsed_reports(spark, tables_dir, ["timestamp", *STRUCTURED_COLUMNS])
