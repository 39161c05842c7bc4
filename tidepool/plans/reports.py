"""Report cleaning, archiving layouts, validation and typed parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.functions import reports as R
from tidepool.functions.timefmt import hour_bucket
from tidepool.functions.utf8 import decode_utf8, is_wellformed_utf8
from tidepool.operators import offsets as O
from tidepool.operators.ordered import time_bucket, with_previous
from tidepool.operators.records import decoded_lines, distinct_records
from tidepool.plans.inputs import (REPORT_TOPIC_TABLE, compute_once, parsed_reports, report_records, structured_reports,
                                   with_report_parts)
from tidepool.sources.archive import with_archive_entry
from tidepool.sources.tables import read_table
from tidepool.streaming.ranges import merge_ranges, offset_ranges, outside


def report_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positional field of every report, unchanged."""
    recs = report_records(spark, tables_dir, ["value"])
    return recs.select("partition", "offset", F.posexplode(R.split_fields(F.col("line"))).alias("pos", "field")) \
        .withColumn("pos", F.col("pos").cast("int"))


def strip_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report field split into label (before the first colon) and value."""
    f = report_fields(spark, tables_dir)
    return f.select("partition", "offset", "pos", R.label_of(F.col("field")).alias("label"),
                    R.strip_label(F.col("field")).alias("value"))


def report_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports, fields separated by one tab, as republished."""
    recs = report_records(spark, tables_dir, ["value"])
    return recs.select("partition", "offset", R.clean_separated(F.col("line")).alias("cleaned"))


def archive_rows(recs: DataFrame, zone: str = "UTC") -> DataFrame:
    """Archive rows of decoded report records: hourly arrival folder
    (record time in ``zone``) and the tab-terminated cleaned line."""
    return recs.select("partition", "offset", hour_bucket(F.col("timestamp"), zone).alias("bucket"),
                       R.clean_terminated(F.col("line")).alias("line"))


def report_archive_hourly(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Cleaned reports with their hourly arrival folder."""
    return archive_rows(report_records(spark, tables_dir, ["value", "timestamp"]), zone)


def event_date_rows(recs: DataFrame) -> DataFrame:
    """Cleaned lines with the UTC event-date folder (or ``invalid``)."""
    return recs.select("partition", "offset", R.event_date_bucket(F.col("line")).alias("bucket"),
                       R.clean_terminated(F.col("line")).alias("line"))


def report_archive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports with the folder of their own event date."""
    return event_date_rows(report_records(spark, tables_dir, ["value"]))


def report_export_run_date(spark: SparkSession, tables_dir: str,
                           run_date: _dt.date | None = None) -> DataFrame:
    """Cleaned reports to export into one folder named for the run date.

    The date is fixed once, when the job starts (UTC today by default).
    """
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date()
    recs = report_records(spark, tables_dir, ["value"])
    return recs.select("partition", "offset", F.lit(run_date).alias("run_date"),
                       R.clean_terminated(F.col("line")).alias("line"))


def with_report_status(records: DataFrame) -> DataFrame:
    """Add ``line``, the decoded report, and ``status``: the first reason
    why it is unusable, or ``ok``."""
    value, line = F.col("value"), F.col("line")
    status = (F.when(value.isNull(), F.lit("tombstone"))
              .when(~is_wellformed_utf8(value), F.lit("invalid_utf8"))
              .when(F.length(F.translate(line, "\t", "")) == 0, F.lit("empty"))
              .when(F.size("fields") < 6, F.lit("short"))
              .when(F.col("event_ms").isNull(), F.lit("bad_time"))
              .otherwise(F.lit("ok")))
    return with_report_parts(records).withColumn("status", status).drop("fields", "event_ms")


def report_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report record classified as ok or by its first fault."""
    # Copies of a record are equal, so their status is too.
    raw = read_table(spark, tables_dir, REPORT_TOPIC_TABLE).select("topic", "partition", "offset", "value")
    return with_report_status(raw).select("topic", "partition", "offset", "status").distinct().drop("topic")


def report_structured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports as typed columns by field position."""
    return structured_reports(spark, tables_dir).drop("timestamp")


def report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed report records with a report id and an event time: the versions
    that latest-version and status-change jobs order."""
    cols = ["timestamp", "report_id", "station", "status", "score", "event_time"]
    return parsed_reports(spark, tables_dir, cols).where(
        F.col("report_id").isNotNull() & F.col("event_time").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Latest version per report_id by (event_time, timestamp, partition,
    offset), with the number of versions.  A max over a struct, so partial
    aggregation spreads even a much-revised report."""
    latest = F.max(F.struct("event_time", "timestamp", "partition", "offset",
                            "station", "status", "score")).alias("v")
    return (versions.groupBy("report_id").agg(latest, F.count(F.lit(1)).alias("versions"))
            .select("report_id", "v.station", "v.status", "v.score", "v.event_time",
                    "v.partition", "v.offset", "versions"))


def report_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every report."""
    return latest_versions(report_versions(spark, tables_dir))


_VERSION = ["event_time", "timestamp", "partition", "offset", "station", "status", "score"]
_TABLE = ["report_id", "station", "status", "score", "event_time", "partition", "offset", "timestamp", "versions"]


def merge_versions(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """A latest-version table with new versions merged into it: new ids are
    inserted, and a row is replaced only by a later version."""
    upd = (fresh.groupBy("report_id")
           .agg(F.max(F.struct(*_VERSION)).alias("v"), F.count(F.lit(1)).alias("versions"))
           .select("report_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION], "versions"))
    both = current.select(*_TABLE).unionByName(upd.select(*_TABLE))
    return (both.groupBy("report_id")
            .agg(F.max(F.struct(*_VERSION)).alias("v"), F.sum("versions").cast("long").alias("versions"))
            .select("report_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION], "versions")
            .select(*_TABLE))


def merge_latest(current: DataFrame, merged: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new report versions into a latest-version table.

    ``current`` holds one row per report_id (columns of ``latest_versions``
    plus the version's record ``timestamp``); ``merged`` holds the ranges of
    offsets merged so far (``partition, first, last``).  ``updates`` are
    parsed versions (``report_versions``).  Records merged before are
    skipped, in whatever order records come.  Returns the new table
    (:func:`merge_versions`) and ranges.
    """
    fresh = outside(updates, merged, ["partition"])
    return merge_versions(current, fresh), merge_ranges(merged.unionByName(offset_ranges(fresh, ["partition"])), ["partition"])


def report_revision_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long revisions of a report keep arriving, per station.

    Per report id (versions with an id and an event time): its number of
    versions and the span from its first to its last record timestamp; the
    station is that of the latest version.  One row per station with at
    least one revised report (two or more versions): revised_reports,
    avg_span_ms and max_span_ms over those reports.  A long span means
    corrections trail the original report by that much, which bounds how
    long a consumer must keep a report open for updates.
    """
    v = report_versions(spark, tables_dir)
    per = v.groupBy("report_id").agg(
        F.max(F.struct("event_time", "timestamp", "partition", "offset", "station")).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
        (F.max(F.unix_millis("timestamp")) - F.min(F.unix_millis("timestamp"))).alias("span_ms"))
    revised = per.where(F.col("versions") > 1).select(F.col("latest.station").alias("station"), "span_ms")
    return revised.groupBy("station").agg(F.count(F.lit(1)).alias("revised_reports"),
                                          F.avg("span_ms").alias("avg_span_ms"),
                                          F.max("span_ms").alias("max_span_ms"))


def report_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose upper-cased status differs from the previous version's."""
    v = report_versions(spark, tables_dir).withColumn("nstatus", R.upper_ascii(F.col("status")))
    ordered = with_previous(v.select("report_id", "event_time", "timestamp", "partition", "offset", "nstatus"),
                            ["report_id"], ["event_time", "timestamp", "partition", "offset"], ["nstatus"],
                            time_bucket("event_time", 60))
    changed = ordered.where(F.col("prev_offset").isNotNull() & ~F.col("nstatus").eqNullSafe(F.col("prev_nstatus")))
    return changed.select("report_id", "event_time", "partition", "offset",
                          F.col("prev_nstatus").alias("old_status"), F.col("nstatus").alias("new_status"))


def report_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field position: presence, empty and labelled counts, longest value."""
    f = report_fields(spark, tables_dir)
    return f.groupBy("pos").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("field") == "").alias("empty"),
        F.count_if(F.instr("field", ":") > 0).alias("labelled"),
        F.max(F.char_length("field")).cast("long").alias("max_chars"))


def report_label_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels used at each field position, with their frequency."""
    f = report_fields(spark, tables_dir)
    labelled = f.select("pos", R.label_of(F.col("field")).alias("label")).where(F.col("label").isNotNull())
    return labelled.groupBy("pos", "label").agg(F.count(F.lit(1)).alias("fields"))


def report_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids seen with more than one station value (null counts as one)."""
    s = parsed_reports(spark, tables_dir, ["report_id", "station"]).where(F.col("report_id").isNotNull())
    per = s.groupBy("report_id").agg(
        (F.count_distinct("station") + F.max(F.col("station").isNull().cast("int"))).alias("stations"),
        F.count(F.lit(1)).alias("records"))
    return per.where(F.col("stations") > 1).select("report_id", F.col("stations").cast("long"), "records")


def _lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = parsed_reports(spark, tables_dir, ["timestamp", "event_time"]).where(F.col("event_time").isNotNull())
    return s.select(F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(3_600_000_000))).alias("hour_start"),
                    (F.unix_millis("timestamp") - F.unix_millis("event_time")).alias("lateness"))


def report_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late reports reach the topic, per arrival hour."""
    lt = _lateness(spark, tables_dir)
    return lt.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness") > 60_000).alias("late_1m"),
        F.count_if(F.col("lateness") > 86_400_000).alias("late_1d"),
        F.count_if(F.col("lateness") < 0).alias("early"),
        F.max("lateness").alias("max_lateness_ms"))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile lateness per arrival hour.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most records/10,000.
    """
    lt = _lateness(spark, tables_dir)
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return (lt.groupBy("hour_start").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("hour_start", "records", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def report_dedup(spark: SparkSession, tables_dir: str, within_ms: int = 5_000) -> DataFrame:
    """Report records without producer retries.

    A record is a retry when a lower offset of the same partition carries an
    equal key and value within ``within_ms`` of its timestamp.  Records of
    equal content are cut into ``within_ms`` slices of time: two records in
    one slice are close enough, so every record but the lowest offset of its
    slice (the head) is a retry.  A head is a retry only if a record of a
    neighbouring slice has a lower offset and lies within ``within_ms``; that
    check joins each head with the records of the two slices beside it, so
    the work stays linear and a burst of equal messages is split across
    tasks like any other skewed join input.  Content is compared by SHA-256;
    keys and values are read again for the records kept.
    """
    raw = read_table(spark, tables_dir, REPORT_TOPIC_TABLE).where(F.col("value").isNotNull())
    # A null key adds nothing, an empty one its own digest.
    digest = F.concat(F.coalesce(F.unhex(F.sha2("key", 256)), F.lit(b"")), F.unhex(F.sha2("value", 256)))
    recs = raw.select("partition", "offset", digest.alias("content"), F.unix_millis("timestamp").alias("ms")).distinct()
    content = ["partition", "content", "slice"]
    recs = recs.withColumn("slice", F.floor(F.col("ms") / within_ms))
    heads = recs.groupBy(*content).agg(F.min(F.struct("offset", "ms")).alias("h")).select(*content, "h.offset", "h.ms")
    around = recs.select("partition", "content", F.explode(F.array(F.col("slice") - 1, F.col("slice") + 1)).alias("slice"),
                         F.col("offset").alias("n_offset"), F.col("ms").alias("n_ms"))
    retried = (around.join(heads, content)
               .where((F.col("n_offset") < F.col("offset")) & (F.abs(F.col("n_ms") - F.col("ms")) <= within_ms))
               .select("partition", "offset").distinct())
    kept = heads.select("partition", "offset").join(retried, ["partition", "offset"], "left_anti")
    return distinct_records(raw.join(kept, ["partition", "offset"], "left_semi"), ["key", "value", "timestamp"]).drop("topic")


def archive_bucket_crosstab(spark: SparkSession, tables_dir: str, arrival_zone: str = "+08:00") -> DataFrame:
    """Reports cross-counted by hourly arrival folder and event-date folder."""
    raw = read_table(spark, tables_dir, REPORT_TOPIC_TABLE).where(F.col("value").isNotNull())
    records = with_report_parts(raw.select("topic", "partition", "offset", "timestamp", "value")) \
        .select("topic", "partition", "offset", "timestamp", "event_ms").distinct()
    date = R.utc_date_of_millis(F.col("event_ms")).cast("string")
    buckets = records.select(hour_bucket(F.col("timestamp"), arrival_zone).alias("arrival_bucket"),
                             F.coalesce(date, F.lit(R.INVALID_BUCKET)).alias("event_bucket"))
    return buckets.groupBy("arrival_bucket", "event_bucket").agg(F.count(F.lit(1)).alias("records"))


def _reports_from(spark: SparkSession, tables_dir: str, resume: DataFrame, columns: list[str]) -> DataFrame:
    """Decoded report records from the resume offsets on; only these are
    de-duplicated."""
    raw = read_table(spark, tables_dir, REPORT_TOPIC_TABLE).where(F.col("value").isNotNull())
    return decoded_lines(distinct_records(O.from_resume(raw, resume), columns))


def report_republish_resume(spark: SparkSession, tables_dir: str, group_id: str = "report-republisher",
                            topic: str = "reports.raw") -> DataFrame:
    """Cleaned reports a restarted republisher publishes: every record from
    its group's committed offsets on."""
    resume = O.resume_offsets(read_table(spark, tables_dir, "offset_commits"), group_id, topic)
    recs = _reports_from(spark, tables_dir, resume, ["value"])
    return recs.select("partition", "offset", R.clean_separated(F.col("line")).alias("cleaned"))


def report_archive_resume(spark: SparkSession, tables_dir: str, group_id: str = "report-archiver",
                          topic: str = "reports.raw", zone: str = "UTC") -> DataFrame:
    """Archive rows a restarted archiver appends: every record from its
    group's committed offsets on."""
    resume = O.resume_offsets(read_table(spark, tables_dir, "offset_commits"), group_id, topic)
    return archive_rows(_reports_from(spark, tables_dir, resume, ["value", "timestamp"]), zone)


def report_replay(spark: SparkSession, tables_dir: str, start: str = "2024-03-04 12:00:00+00:00") -> DataFrame:
    """Cleaned reports to publish again: in each partition, every report from
    the first record on whose timestamp is at or after ``start``."""
    raw = read_table(spark, tables_dir, REPORT_TOPIC_TABLE)
    begin = raw.where(F.col("timestamp") >= F.lit(start).cast("timestamp")) \
        .groupBy("partition").agg(F.min("offset").alias("resume_offset"))
    return _reports_from(spark, tables_dir, begin, ["value"]).select(
        "partition", "offset", R.clean_separated(F.col("line")).alias("cleaned"))


def report_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable report version once, from the archive's finished files
    and from the topic, with where it was found.

    Usable means a whole report id and an event time that a timestamp can
    hold.  A report that a line break cut in the archive is not rejoined.
    """
    stored = with_archive_entry(read_table(spark, tables_dir, "report_archive")).where("finished")
    kept = read_table(spark, tables_dir, REPORT_TOPIC_TABLE).where(F.col("value").isNotNull())
    both = stored.select(F.col("value").alias("line"), F.lit(True).alias("archived"), F.lit(False).alias("on_topic")).unionByName(
        kept.select(R.clean_separated(decode_utf8(F.col("value"))).alias("line"), F.lit(False).alias("archived"),
                    F.lit(True).alias("on_topic")))
    lines = both.withColumn("line", F.rtrim("line", F.lit("\t\r\n"))).groupBy("line").agg(
        F.max("archived").alias("archived"), F.max("on_topic").alias("on_topic"))
    fields = compute_once(lines, fields=F.split("line", "\t"))
    field = lambda i, pattern: F.when(F.get("fields", F.lit(i)).rlike(pattern), F.get("fields", F.lit(i)).try_cast("bigint"))
    return (compute_once(fields, report_id=field(0, r"\A[0-9]+\z"), ms=field(5, r"\A[+-]?[0-9]+\z"))
            .where(F.col("report_id").isNotNull() & F.col("ms").between(-62135596800000, 253402300799999))
            .select("line", "report_id", F.timestamp_millis("ms").alias("event_time"), "archived", "on_topic"))
