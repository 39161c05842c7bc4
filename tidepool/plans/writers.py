"""Batch writers: quarantine tables, text archives and exports.

Each writer reads the stored topic tables, applies the same transforms as
the corresponding job, and writes with Spark's file writers into a folder
that must not exist yet.  Text output
is one UTF-8 line per row; part files hold at most 128 MB unless a single
line is longer.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions import reports as R
from tidepool.operators.records import decode_status, distinct_records
from tidepool.plans.inputs import LINE_TOPIC_TABLE, REPORT_TOPIC_TABLE, report_records
from tidepool.plans.reports import archive_rows, event_date_rows, with_report_status
from tidepool.sources.tables import read_table
from tidepool.sources.text_files import MAX_FILE_BYTES, write_lines


def split_decodable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ok, quarantine)``: records whose value is readable text, with the
    decoded ``line``; and tombstones and undecodable values with raw key,
    value, envelope and ``status``."""
    marked = records.withColumn("status", decode_status("value"))
    ok = marked.where(F.col("status") == "ok").withColumn("line", F.col("value").cast("string")).drop("status")
    bad = marked.where(F.col("status") != "ok")
    return ok, bad


def split_valid_reports(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(ok, quarantine)`` of report records by ``with_report_status``; the
    quarantine keeps raw value, envelope and status."""
    marked = with_report_status(records)
    return (marked.where(F.col("status") == "ok").drop("status"),
            marked.where(F.col("status") != "ok").drop("line"))


def write_message_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write unreadable records of both topics to a Parquet quarantine table
    (partitioned by topic); return the readable lines for the next jobs."""
    both = (read_table(spark, tables_dir, LINE_TOPIC_TABLE)
            .unionByName(read_table(spark, tables_dir, REPORT_TOPIC_TABLE)))
    ok, bad = split_decodable(distinct_records(both))
    bad.write.mode("errorifexists").partitionBy("topic").parquet(out_path)
    return ok


def write_report_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write unusable report records (with reason) to a Parquet quarantine
    table; return the usable ones for cleaning and archiving."""
    recs = distinct_records(read_table(spark, tables_dir, REPORT_TOPIC_TABLE))
    ok, bad = split_valid_reports(recs)
    bad.write.mode("errorifexists").partitionBy("status").parquet(out_path)
    return ok


def export_by_run_date(spark: SparkSession, tables_dir: str, base: str,
                       run_date: _dt.date | None = None, max_bytes: int = MAX_FILE_BYTES) -> str:
    """Write every cleaned report into ``<base>/<yyyy-MM-dd>`` of the run
    date (fixed once, at the start); returns that folder."""
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    folder = os.path.join(base, run_date.strftime("%Y-%m-%d"))
    recs = report_records(spark, tables_dir, ["value"])
    write_lines(recs.select(R.clean_terminated(F.col("line")).alias("value")), folder, max_bytes)
    return folder


def archive_by_event_date(spark: SparkSession, tables_dir: str, root: str, strict: bool = False,
                          max_bytes: int = MAX_FILE_BYTES) -> None:
    """Archive cleaned reports under ``root/bucket=<UTC event date>``, with
    ``bucket=invalid`` for reports without a valid time.  ``strict`` fails,
    before writing anything, on the first invalid report instead."""
    rows = event_date_rows(report_records(spark, tables_dir, ["value"]))
    if strict:
        bad = rows.where(F.col("bucket") == R.INVALID_BUCKET).select("partition", "offset").limit(1).collect()
        if bad:
            raise R.InvalidReportTime(f"report at partition {bad[0][0]} offset {bad[0][1]} has no valid event time")
    write_lines(rows.select(F.col("line").alias("value"), "bucket"), root, max_bytes)


def archive_by_hour(spark: SparkSession, tables_dir: str, root: str, zone: str = "UTC",
                    max_bytes: int = MAX_FILE_BYTES) -> None:
    """Archive cleaned reports under ``root/bucket=<yyyy-MM-dd--HH>`` of their
    arrival (record) time in ``zone``."""
    rows = archive_rows(report_records(spark, tables_dir, ["value", "timestamp"]), zone)
    write_lines(rows.select(F.col("line").alias("value"), "bucket"), root, max_bytes)
