"""The command line runs a batch job into a new folder and refuses an existing one."""

import argparse
import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tidepool import __main__ as cli, sources
from tidepool.__main__ import clean_reports, main
from tidepool.sources.archive import read_archive_folder
from tidepool.sources import topics
from tidepool.sources.topics import MESSAGE_SCHEMA, read_message_files_stream
from tidepool.streaming import jobs, sinks


def test_batch_job_writes_new_folder(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert main(["batch", "word_totals", "--tables", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["word", "count"] and back.count() > 0
    with pytest.raises(Exception):
        main(["batch", "word_totals", "--tables", os.path.join(data_root(), "sf0.001"), "--out", out])


@pytest.mark.parametrize("layout", [None, "hourly", "event_date", "separated"])
def test_report_cleaning_runs_as_the_command_starts_it(spark, tmp_path, capfd, layout):
    src, root, commits = (str(tmp_path / n) for n in ("in", "archive", "commits"))
    # Made-up records: a report and a tombstone.
    data = [(None, v and bytearray(v), "reports.raw", 0, i, dt.datetime(2024, 1, 1), 0)
            for i, v in enumerate([b"id:1\tst:a\tok\t1\tn\ttime:0", None])]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(src)
    args = argparse.Namespace(layout=layout, archive=None if layout == "separated" else root, out_topic=None, zone="UTC",
                              commits=commits, group="g", brokers="b:1")
    clean_reports(spark, read_message_files_stream(spark, src), args, str(tmp_path / "ck"), trigger_s=None).awaitTermination(120)
    out = capfd.readouterr().out
    assert "id:1\tst:a" in out and "1\ta\tok" in out
    assert spark.read.parquet(commits).first().offset == 2
    if args.archive:
        assert [r.value for r in read_archive_folder(spark, root).collect()] == ["1\ta\tok\t1\tn\t0\t"]
        args.layout = "separated"
        with pytest.raises(SystemExit):
            clean_reports(spark, None, args, str(tmp_path / "ck2"))


def test_unknown_job_is_refused(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["batch", "no_such_job", "--tables", str(tmp_path), "--out", str(tmp_path / "x")])


def started(monkeypatch, *argv):
    """What ``main`` starts: the options of its source and of its sink."""
    seen = {}
    monkeypatch.setattr(sources, "read_kafka_stream", lambda spark, options: seen.update(source=options))
    monkeypatch.setattr(sources, "read_socket_stream", lambda *args: spark_rows(args[0]))
    monkeypatch.setattr(topics, "topic_partitions", lambda spark, options: [0, 1, 2])
    monkeypatch.setattr(jobs, "_start", lambda *args, **kw: seen.update(sink=kw.get("options")))
    monkeypatch.setattr(jobs, "start_topic_tail", lambda *args, commits: seen.update(commits=commits))
    monkeypatch.setattr(cli, "serve", lambda *args: None)
    assert main([*argv, "--checkpoint", "c"]) == 0
    return seen


def spark_rows(spark):
    return spark.createDataFrame([], "value string, timestamp timestamp")


def test_relay_passes_client_properties(spark, monkeypatch):
    seen = started(monkeypatch, "relay", "--port", "1", "--brokers", "b:1", "--topic", "t", "--client", "security.protocol=SSL")
    assert seen["sink"] == {"kafka.bootstrap.servers": "b:1", "topic": "t", "kafka.security.protocol": "SSL"}


def test_tail_starts_at_a_time_or_at_its_commits(spark, monkeypatch, tmp_path):
    tail = ["topic-tail", "--brokers", "b:1", "--topic", "lines.raw", "--start", "2024-03-04T12:00:00Z"]
    assert started(monkeypatch, *tail)["source"]["startingTimestamp"] == "1709553600000"
    path = str(tmp_path / "commits")
    commits = [*tail, "--commits", path, "--group", "g"]
    assert "startingTimestamp" in started(monkeypatch, *commits)["source"]  # nothing committed yet
    sinks.Commits(spark, path, "g").add([("lines.raw", 0, 7), ("lines.raw", 2, 9), ("other", 1, 5)])
    seen = started(monkeypatch, *commits)
    # One of three partitions has no commit; the source wants a start for it too.
    assert seen["source"]["startingOffsets"] == '{"lines.raw": {"0": 7, "1": -1, "2": 9}}'
    assert "startingTimestamp" not in seen["source"] and len(seen["commits"]) == 1
