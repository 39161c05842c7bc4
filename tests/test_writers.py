"""Writers read back equal to their jobs; merge is idempotent; the stream
word count equals the batch job on closed windows."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidepool.functions.reports import InvalidReportTime
from tidepool.plans import reports, topics, words, writers
from tidepool.plans.reports import report_versions, latest_versions, merge_latest
from tidepool.sources.tables import read_table
from tidepool.sources.topics import read_message_files_stream
from tidepool.streaming import jobs as J

TABLES = os.path.join(data_root(), "odd")


def test_quarantine_split(spark, tmp_path):
    ok = writers.write_message_quarantine(spark, TABLES, str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    status = topics.message_decode_quarantine(spark, TABLES)
    assert bad.count() == status.where("status != 'ok'").count() > 0
    assert ok.count() == status.where("status = 'ok'").count()
    assert set(bad.columns) >= {"key", "value", "topic", "partition", "offset", "timestamp", "status"}


def test_report_quarantine_split(spark, tmp_path):
    ok = writers.write_report_quarantine(spark, TABLES, str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    status = reports.report_validation(spark, TABLES)
    assert bad.count() == status.where("status != 'ok'").count() > 0
    assert ok.count() == status.where("status = 'ok'").count()


def test_export_by_run_date(spark, tmp_path):
    folder = writers.export_by_run_date(spark, TABLES, str(tmp_path), dt.date(2024, 3, 5))
    assert folder.endswith("2024-03-05")
    back = sorted(r.value for r in spark.read.text(folder).collect())
    # A cleaned line may hold line breaks; the text file splits it.
    want = sorted(p for r in reports.report_export_run_date(spark, TABLES).collect()
                  for p in r.line.replace("\r\n", "\n").replace("\r", "\n").split("\n"))
    assert back == want


def test_archive_by_event_date(spark, tmp_path):
    root = str(tmp_path / "a")
    writers.archive_by_event_date(spark, TABLES, root)
    back = spark.read.text(root).groupBy("bucket").count()
    want = reports.report_archive_event_date(spark, TABLES).where(~F.col("line").rlike("[\\r\\n]")).groupBy("bucket").count()
    got = {r.bucket: r["count"] for r in back.collect()}
    for r in want.collect():
        assert got.get(r.bucket, 0) >= r["count"]
    assert "invalid" in got
    with pytest.raises(InvalidReportTime):
        writers.archive_by_event_date(spark, TABLES, str(tmp_path / "b"), strict=True)
    assert not os.path.exists(str(tmp_path / "b"))


def test_merge_latest_is_idempotent(spark):
    versions = report_versions(spark, TABLES).persist()
    table0 = latest_versions(versions).withColumn("timestamp", F.current_timestamp()).limit(0)
    marks0 = spark.createDataFrame([], "partition int, first long, last long")
    mid = versions.groupBy("partition").agg(((F.min("offset") + F.max("offset")) / 2).alias("mid"))
    prefix = versions.join(mid, "partition").where(F.col("offset") <= F.col("mid")).drop("mid")
    t1, m1 = merge_latest(table0, marks0, prefix)
    t2, m2 = merge_latest(t1, m1, versions)
    t3, _ = merge_latest(t2, m2, versions)
    cols = ["report_id", "station", "status", "score", "event_time", "partition", "offset", "versions"]
    want = sorted(tuple(r) for r in latest_versions(versions).select(*cols).collect())
    assert sorted(tuple(r) for r in t2.select(*cols).collect()) == want
    assert sorted(tuple(r) for r in t3.select(*cols).collect()) == want
    assert t1.count() < len(want)
    versions.unpersist()


def test_stream_equals_batch_on_closed_windows(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    src = str(tmp_path / "replay")
    read_table(spark, tables, "line_messages").write.parquet(src)
    rows = []

    def keep(df, batch_id):
        rows.extend(tuple(r) for r in df.select("window_start", "word", "count").collect())

    q = J.start_topic_word_count(spark, read_message_files_stream(spark, src), str(tmp_path / "ck"), [keep],
                                 size_s=2, time_source="record", delay_s=86400 * 400, trigger_s=None)[0]
    q.awaitTermination(300)
    batch = words.topic_word_count_2s(spark, tables)
    assert rows == []  # a year-long watermark delay keeps every window open in one finite run
    q = J.start_topic_word_count(spark, read_message_files_stream(spark, src), str(tmp_path / "ck2"), [keep],
                                 size_s=2, time_source="record", delay_s=0, trigger_s=None)[0]
    q.awaitTermination(300)
    streamed = {(w, word): c for w, word, c in rows}
    closed = {(r.window_start, r.word): r["count"] for r in batch.collect()}
    # With a zero delay, records behind the newest time of an earlier batch
    # are dropped; in one batch nothing is late, so every emitted window
    # equals the batch count, and every window ending before the last
    # record's time is emitted.
    assert streamed and all(closed[k] == v for k, v in streamed.items())


def test_archive_reader_keeps_odd_names_and_skips_hidden(spark, tmp_path):
    from tidepool.sources.archive import read_archive_folder, with_archive_entry
    root = tmp_path / "archive"
    # Made-up archive files: names with '+', '=' and a space, plus hidden leftovers.
    files = {"report/2024-03-04--02/part-0-0": "1\ta\t\n2\tb\t\n",
             "report/h+1 x/part=1": "3\tc\t\n",
             "report/2024-03-04--02/.part-0-1.inprogress": "4\td\t\n",
             "report/2024-03-04--02/_SUCCESS": ""}
    for rel, text in files.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    got = sorted((r.file, r.folder, r.value) for r in with_archive_entry(read_archive_folder(spark, str(root))).collect())
    assert got == [("report/2024-03-04--02/part-0-0", "2024-03-04--02", "1\ta\t"),
                   ("report/2024-03-04--02/part-0-0", "2024-03-04--02", "2\tb\t"),
                   ("report/h+1 x/part=1", "h+1 x", "3\tc\t")]


def test_stream_and_batch_drop_the_same_late_records(spark, tmp_path):
    """Made-up lines of two partitions, one batch for each; a record is late
    by what the other partition saw."""
    from tests.test_streaming import MESSAGE_SCHEMA, Collect, _at
    sent = [(0, 0, "a"), (1, 500, "b"), (0, 60_000, "new"), (1, 60_100, "new"), (1, 700, "late"), (0, 49_000, "late"),
            (0, 55_000, "in time"), (1, 120_000, "end"), (0, 120_001, "end"), (0, 61_000, "late")]
    tables, offsets = str(tmp_path / "tables"), [0, 0]
    for i, (p, ms, text) in enumerate(sent):
        row = (None, bytearray(text.encode()), "lines.raw", p, offsets[p], _at(ms), 0)
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/line_messages.parquet")
        spark.createDataFrame([("lines.raw", p, offsets[p], _at(1000 * i))], "topic string, partition int, offset long, arrived_at timestamp") \
            .write.mode("append").parquet(f"{tables}/record_arrivals.parquet")
        offsets[p] += 1
        time.sleep(0.02)
    out = Collect(["window_start", "word", "count"])
    stream = read_message_files_stream(spark, f"{tables}/line_messages.parquet", max_files_per_trigger=1)
    J.start_event_time_word_count(spark, stream, str(tmp_path / "ck"), [out], size_s=2, delay_s=10, trigger_s=None).awaitTermination(300)
    batch = words.event_time_word_count(spark, tables).where("count > 0 and word <> 'end'")
    want = sorted((r.window_start, r.word, r["count"]) for r in batch.collect())
    assert sorted(r for r in out.rows if r[1] != "end") == want and "late" not in {w for _, w, _ in want}
