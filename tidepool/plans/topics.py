"""Topic record jobs: decoding, quarantine, envelope profiles and offset
bookkeeping of stopped consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions.utf8 import decode_utf8
from tidepool.operators import offsets as O
from tidepool.operators.ordered import offset_bucket, with_previous
from tidepool.operators.records import decode_status, decoded_lines, distinct_records
from tidepool.plans.inputs import LINE_TOPIC_TABLE, REPORT_TOPIC_TABLE, line_records
from tidepool.sources.tables import read_table


def _both_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, LINE_TOPIC_TABLE)
            .unionByName(read_table(spark, tables_dir, REPORT_TOPIC_TABLE)))


def messages_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of both topics as a text line, keeping its identity."""
    recs = distinct_records(_both_topics(spark, tables_dir), ["value"])
    return recs.select("topic", "partition", "offset", decode_utf8(F.col("value")).alias("line"))


def lines_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines of the line topic as outgoing messages (null key,
    UTF-8 value); tombstones give no message."""
    recs = line_records(spark, tables_dir, ["value"]).where(F.col("value").isNotNull())
    return recs.select("partition", "offset", F.lit(None).cast("binary").alias("key"),
                       F.col("line").cast("binary").alias("value"))


def message_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every record's value: ok, tombstone or invalid_utf8."""
    recs = distinct_records(_both_topics(spark, tables_dir), ["value"])
    status = decode_status("value")
    return recs.select("topic", "partition", "offset", status.alias("status"),
                       F.when(status == "ok", F.col("value").cast("string")).alias("line"))


def quarantined_records(df: DataFrame) -> DataFrame:
    """Records whose value is not usable text, with raw key, value, envelope
    and reason; the rest go on to the jobs that read lines."""
    return df.withColumn("status", decode_status("value")).where(F.col("status") != "ok")


def topic_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the line topic as decoded text."""
    return line_records(spark, tables_dir, ["value"]).select("partition", "offset", "line")


def envelope_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, records, repeats, offset range and holes,
    null keys and values, time range and records out of time order."""
    raw = _both_topics(spark, tables_dir)
    # One scan: copies are counted while records are de-duplicated.
    recs = (raw.groupBy("topic", "partition", "offset", F.col("key").isNull().alias("no_key"),
                        F.col("value").isNull().alias("no_value"), "timestamp").agg(F.count(F.lit(1)).alias("copies")))
    ordered = with_previous(recs, ["topic", "partition"], ["offset"], ["timestamp"], offset_bucket())
    prof = ordered.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if("no_key").alias("null_keys"),
        F.count_if("no_value").alias("null_values"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("out_of_order"))
    return (prof
            .select("topic", "partition", F.col("rows").cast("long"), "records",
                    (F.col("rows") - F.col("records")).alias("repeated_rows"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    "null_keys", "null_values", "min_timestamp", "max_timestamp", "out_of_order"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hole between the first and last offset of each topic partition."""
    recs = distinct_records(_both_topics(spark, tables_dir), [])
    ordered = with_previous(recs, ["topic", "partition"], ["offset"], [], offset_bucket())
    holes = ordered.where(F.col("offset") > F.col("prev_offset") + 1)
    return holes.select("topic", "partition",
                        (F.col("prev_offset") + 1).alias("gap_start"),
                        (F.col("offset") - 1).alias("gap_end"),
                        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def latest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest committed offset of every group in every topic partition."""
    return O.latest_commits(read_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stopped group is behind the end of each partition."""
    commits = O.latest_commits(read_table(spark, tables_dir, "offset_commits"))
    recs = distinct_records(_both_topics(spark, tables_dir), [])
    return O.consumer_lag(commits, recs)


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's offset backwards in a partition."""
    return O.commit_rewinds(read_table(spark, tables_dir, "offset_commits"))


def topic_tail_resume(spark: SparkSession, tables_dir: str, group_id: str = "topic-tail",
                      topic: str = "lines.raw") -> DataFrame:
    """Lines a restarted topic tail prints: every record at or after its
    group's committed offset, per partition."""
    resume = O.resume_offsets(read_table(spark, tables_dir, "offset_commits"), group_id, topic)
    later = O.from_resume(read_table(spark, tables_dir, LINE_TOPIC_TABLE), resume)
    return decoded_lines(distinct_records(later, ["value"])).select("partition", "offset", "line")





def socket_to_topic_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing messages for every socket line: null key, the line as UTF-8
    bytes, unchanged, and the line's arrival time."""
    lines = read_table(spark, tables_dir, "socket_lines")
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                        "timestamp")
