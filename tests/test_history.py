"""Replay, history, repair and incidents over small hand-written tables."""

import datetime as dt
import os
import random

import pytest

from tests.conftest import data_root
from tidepool.plans import archive, reports
from tidepool.sources.topics import MESSAGE_SCHEMA


def at(hour, minute=0):
    return dt.datetime(2024, 3, 4, hour, minute, tzinfo=dt.timezone.utc)


def ms(hour, minute=0):
    return int(at(hour, minute).timestamp() * 1000)


def messages(spark, folder, rows):
    """rows: (partition, offset, value, hour); every record is stored twice."""
    data = [(None, v if v is None else bytearray(v.encode()), "reports.raw", p, o, at(h), 0) for p, o, v, h in rows]
    spark.createDataFrame(data + data, MESSAGE_SCHEMA).write.parquet(f"{folder}/report_messages.parquet")
    return str(folder)


def test_replay_starts_at_the_first_late_record(spark, tmp_path):
    tables = messages(spark, tmp_path, [(0, 1, "a:1", 11), (0, 2, None, 12), (0, 3, "a:x:y\tb\t", 9), (0, 4, "a:4", 13), (1, 9, "a:9", 11)])
    assert sorted(map(tuple, reports.report_replay(spark, tables).collect())) == [(0, 3, "x:y\tb"), (0, 4, "4")]


def test_history_holds_every_usable_line_once(spark, tmp_path):
    tables = messages(spark, tmp_path, [(0, 1, "id:1\ts\tok\t1\tn\ttime:5", 1), (0, 2, "id:2\ts\tok\t1\tn\ttime:+7\t\r\n", 1),
                                        (0, 3, "id:x\ts\tok\t1\tn\t5", 1), (0, 4, "99999999999999999999\ts\tok\t1\tn\t5", 1)])
    lines = [("report/a/part-1", "1\ts\tok\t1\tn\t5\t"), ("report/a/.part-2", "3\ts\tok\t1\tn\t5\t"), ("report/a/part-1", "4\ts\tok\t1\tn\t-5\tx\t")]
    spark.createDataFrame([(f, at(1), v) for f, v in lines], "file string, modified timestamp, value string") \
        .write.parquet(f"{tables}/report_archive.parquet")
    got = {r.report_id: (r.line, r.archived, r.on_topic) for r in reports.report_history_merge(spark, tables).collect()}
    assert got == {1: ("1\ts\tok\t1\tn\t5", True, True), 2: ("2\ts\tok\t1\tn\t+7", False, True), 4: ("4\ts\tok\t1\tn\t-5\tx", True, False)}


def test_repair_lists_committed_lines_that_are_missing(spark, tmp_path):
    tables = messages(spark, tmp_path, [(0, 1, "a:1", 1), (0, 2, "a:2", 1), (0, 3, "a:3", 1), (0, 4, "a:4", 1)])
    spark.createDataFrame([("report/h/part-1", at(1), "1\t"), ("report/h/.part-2", at(1), "2\t")],
                          "file string, modified timestamp, value string").write.parquet(f"{tables}/report_archive.parquet")
    spark.createDataFrame([("report-archiver", "reports.raw", 0, 4, 1, at(2), None)],
                          "group_id string, topic string, partition int, offset long, checkpoint_id long, committed_at timestamp, metadata string") \
        .write.parquet(f"{tables}/offset_commits.parquet")
    spark.createDataFrame([("reports.raw", 0, 2, at(20))] * 2, "topic string, partition int, offset long, arrived_at timestamp") \
        .write.parquet(f"{tables}/record_arrivals.parquet")
    assert sorted(map(tuple, archive.archive_repair(spark, tables).collect())) == [
        (0, 2, "2024-03-05--04", "2\t"), (0, 3, "2024-03-04--09", "3\t")]


def test_repair_fills_the_archive_once(spark, tmp_path):
    tables = messages(spark, tmp_path, [(0, 1, "a:1", 1), (0, 2, "a:2", 1), (0, 3, "a:3\r\nb", 1), (0, 4, "a:2", 1), (0, 5, "a:5", 1)])
    spark.createDataFrame([("report-archiver", "reports.raw", 0, 5, 1, at(2), None)],
                          "group_id string, topic string, partition int, offset long, checkpoint_id long, committed_at timestamp, metadata string") \
        .write.parquet(f"{tables}/offset_commits.parquet")
    spark.createDataFrame([("reports.raw", 0, 3, at(20))], "topic string, partition int, offset long, arrived_at timestamp") \
        .write.parquet(f"{tables}/record_arrivals.parquet")
    # A made-up archive with one finished file and a hidden leftover.
    root = tmp_path / "report"
    hour = root / "2024-03-04--09"
    hour.mkdir(parents=True)
    (hour / "part-0").write_text("1\t\n")
    (hour / ".part-1").write_text("2\t\n")
    assert archive.repair_archive(spark, tables, str(root)) == 3
    files = {f for f in root.glob("[!_.]*/*") if not f.name.startswith(".")}
    lines = {d: sorted(x for f in files if f.parent.name == d for x in f.read_bytes().split(b"\n")[:-1]) for d in {f.parent.name for f in files}}
    assert lines == {"2024-03-04--09": [b"1\t", b"2\t", b"2\t"], "2024-03-05--04": [b"3\r", b"b\t"]}
    assert (hour / "part-0").read_text() == "1\t\n"
    before = sorted(root.rglob("*"))
    assert archive.archive_repair(spark, tables, str(root)).count() == 0
    assert archive.repair_archive(spark, tables, str(root)) == 0
    assert sorted(root.rglob("*")) == before


def test_repair_starts_an_archive_that_has_nothing(spark, tmp_path):
    tables = messages(spark, tmp_path, [(0, 1, "a:1", 1)])
    spark.createDataFrame([("report-archiver", "reports.raw", 0, 2, 1, at(2), None)],
                          "group_id string, topic string, partition int, offset long, checkpoint_id long, committed_at timestamp, metadata string") \
        .write.parquet(f"{tables}/offset_commits.parquet")
    spark.createDataFrame([], "topic string, partition int, offset long, arrived_at timestamp").write.parquet(f"{tables}/record_arrivals.parquet")
    root = str(tmp_path / "report")
    assert [archive.repair_archive(spark, tables, root) for _ in range(2)] == [1, 0]


@pytest.mark.parametrize("job", [reports.report_validation, reports.report_history_merge, reports.archive_bucket_crosstab])
def test_reports_are_decoded_and_split_once(spark, job):
    plan = job(spark, os.path.join(data_root(), "odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("makeValid()"), plan.count("split(")) == (1, 1), plan
