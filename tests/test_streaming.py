"""Stream jobs driven by file replays of topic records and socket lines."""

import datetime as dt
import json
import os
import re
import time

import pytest
from pyspark.sql import Window, functions as F

from tidepool.functions.reports import InvalidReportTime
from tidepool.sources.folders import LoggedFolder
from tidepool.sources.socket import socket_source_options
from tidepool.sources.topics import MESSAGE_SCHEMA, kafka_source_options, read_message_files_stream
from tidepool.sources.archive import read_archive_folder
from tidepool.streaming import jobs as J
from tidepool.streaming import sinks as S
from tidepool.streaming.once import OnceFolder
from tidepool.streaming.ranges import Held

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


class Collect:
    """A batch sink that keeps the rows it was given (test helper)."""

    def __init__(self, cols):
        self.cols, self.rows = cols, []

    def __call__(self, df, batch_id):
        self.rows += [tuple(r) for r in df.select(*self.cols).collect()]


def _write_messages(spark, folder, rows, start_offset):
    data = [(None, bytearray(v.encode()), "lines.raw", 0, start_offset + i, _at(ms), 0)
            for i, (ms, v) in enumerate(rows)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_keeps_open_windows(spark, tmp_path):
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    out = Collect(["window_start", "word", "count"])

    def run():
        q = J.start_topic_word_count(spark, read_message_files_stream(spark, src), ckpt, [out], size_s=5,
                                     time_source="record", delay_s=0, trigger_s=None)[0]
        q.awaitTermination(120)
        got = sorted((int(w.timestamp() * 1000) - int(T0.timestamp() * 1000), word, c) for w, word, c in out.rows)
        out.rows.clear()
        return got

    _write_messages(spark, src, [(0, "a b a"), (1999, "a"), (2000, "b"), (4999, "a"), (5000, "a")], 0)
    assert run() == [(0, "a", 4), (0, "b", 2)]
    _write_messages(spark, src, [(60000, "zz")], 5)
    assert run() == [(5000, "a", 1)]
    _write_messages(spark, src, [(100, "late"), (120000, "zz")], 6)
    assert run() == [(60000, "zz", 1)]


def test_idle_stream_closes_last_window(spark, tmp_path):
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([("a b a", now)], "value string, timestamp timestamp").write.parquet(src)
    lines = spark.readStream.schema("value string, timestamp timestamp").parquet(src)
    out = Collect(["word", "count"])
    q = J.start_socket_word_count(spark, lines, ckpt, [out], size_s=2, trigger_s=0.5)
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(out.rows) < 2:
            time.sleep(0.5)
        time.sleep(3)
    finally:
        q.stop()
    assert sorted(out.rows) == [("a", 2), ("b", 1)]


def test_replayed_batch_is_archived_once(spark, tmp_path):
    src, ckpt, root = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "archive")
    lines = ["id:1\tst:a\tok\ts:1\tn:x\tt:0", "id:2\tst:b\tok\ts:2\tn:y\tt:0", "id:3\tst:c\tok\ts:3\tn:z\tt:0"]
    data = [(b"k", bytearray(v.encode()), "reports.raw", 0, i, _at(i), 0) for i, v in enumerate(lines)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(src)
    failed = []

    def fail_once(df, batch_id):
        # A made-up failure after the archive write, to force a replay.
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("injected sink failure")

    q = J.start_report_cleaning(spark, read_message_files_stream(spark, src), ckpt,
                                [S.archive_batch(root), fail_once], layout="hourly", trigger_s=None)
    with pytest.raises(Exception):
        q.awaitTermination(120)
    q = J.start_report_cleaning(spark, read_message_files_stream(spark, src), ckpt,
                                [S.archive_batch(root)], layout="hourly", trigger_s=None)
    q.awaitTermination(120)
    back = read_archive_folder(spark, root).collect()
    assert sorted(r.value for r in back) == ["1\ta\tok\t1\tx\t0\t", "2\tb\tok\t2\ty\t0\t", "3\tc\tok\t3\tz\t0\t"]
    assert all("bucket=2024-01-01--00/batch=" in r.file for r in back)


def archive_rows(spark, offsets):
    return spark.createDataFrame([("t", 0, o, f"line{o}\t", f"b{o % 2}") for o in offsets],
                                 "topic string, partition int, offset long, line string, bucket string")


def archived(spark, root):
    return sorted(int(r.value.strip("line\t")) for r in read_archive_folder(spark, root).collect())


def test_archive_takes_records_in_any_order_once(spark, tmp_path):
    root = str(tmp_path / "a")
    for offsets in ([10, 11, 12], [5], [11, 12, 13], [4, 5, 6], [10, 13]):
        S.write_archive_batch(archive_rows(spark, offsets), root)
    assert archived(spark, root) == [4, 5, 6, 10, 11, 12, 13]
    assert not S.write_archive_batch(archive_rows(spark, [4, 13]), root)


def test_archive_survives_a_crash_at_any_step(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "a")
    S.write_archive_batch(archive_rows(spark, [1, 2]), root)

    def crash(*args):
        # A made-up failure, to leave the step before it done.
        raise RuntimeError("injected crash")

    with monkeypatch.context() as m:  # lines are written, not committed
        m.setattr(LoggedFolder, "set_state", crash)
        with pytest.raises(RuntimeError):
            S.write_archive_batch(archive_rows(spark, [3, 4]), root)
    assert archived(spark, root) == [1, 2]
    move = OnceFolder._move
    with monkeypatch.context() as m:  # lines are committed, not in place
        calls = []
        m.setattr(OnceFolder, "_move", lambda self, state: crash() if calls else calls.append(move(self, state)))
        with pytest.raises(RuntimeError):
            S.write_archive_batch(archive_rows(spark, [3, 4]), root)
    S.write_archive_batch(archive_rows(spark, [3, 4]), root)
    assert archived(spark, root) == [1, 2, 3, 4]


def log_files(root):
    return [f for f in os.listdir(os.path.join(root, "_log")) if not f.startswith(".")]


def test_skipped_records_and_holes_leave_one_range(spark, tmp_path):
    root = str(tmp_path / "a")
    sink = S.archive_batch(root)
    for batch in range(6):
        # Every second record is a tombstone; each batch starts after a hole.
        rows = archive_rows(spark, range(100 * batch, 100 * batch + 20)).withColumn("line", F.expr("if(offset % 2 = 0, line, null)"))
        sink(rows, batch)
    assert LoggedFolder(spark, root).state()["held"] == [["t", 0, 0, 519]] and len(log_files(root)) <= 2
    assert archived(spark, root) == [100 * b + i for b in range(6) for i in range(0, 20, 2)]
    S.archive_batch(root)(archive_rows(spark, range(2000, 2010)), 0)  # another run starts further on
    assert LoggedFolder(spark, root).state()["held"] == [["t", 0, 0, 519], ["t", 0, 2000, 2009]]


def test_a_thousand_batches_make_one_range_per_partition():
    held = Held()
    for batch in range(1000):
        held = held.add([("t", p, 50 * batch, 50 * batch + 49) for p in range(3)])
    assert held.ranges == [("t", p, 0, 49_999) for p in range(3)]
    assert held.touches([("t", 1, 40_000, 60_000)]) and not held.touches([("t", 1, 50_000, 60_000), ("u", 1, 0, 9)])


def test_files_in_any_order_lose_nothing(spark, tmp_path):
    root = str(tmp_path / "a")
    sink = S.archive_batch(root, ordered=False)
    for batch, offsets in enumerate(([1, 5, 9], [2, 9], [7, 3])):
        sink(archive_rows(spark, offsets), batch)
    assert archived(spark, root) == [1, 2, 3, 5, 7, 9]


def test_small_batches_share_a_file(spark, tmp_path):
    """A batch each three seconds, a minute long: one file for each bucket."""
    root, now = str(tmp_path / "a"), [0.0]

    def opened():
        sink = S.archive_batch(root, roll_s=57)
        sink.folder.clock = lambda: now[0]
        return sink

    sink = opened()
    for batch in range(20):
        if batch == 9:  # a crash: a new run takes the last batch again
            sink = opened()
            sink(archive_rows(spark, range(32, 36)), 8)
        assert not batch or archived(spark, root) == []
        sink(archive_rows(spark, range(4 * batch, 4 * batch + 4)), batch)
        now[0] += 3
    files = [f for d, _, names in os.walk(root) for f in names if f.endswith(".txt") and "_staging" not in d]
    assert archived(spark, root) == list(range(80)) and len(files) == 2
    sink(archive_rows(spark, [80]), 20)
    sink.publish(spark, due_only=True)  # the stream is silent, but not for long
    assert archived(spark, root) == list(range(80))
    now[0] += 60
    sink.publish(spark, due_only=True)
    assert archived(spark, root) == list(range(81))
    sink(archive_rows(spark, [81]), 21)
    opened().publish(spark)  # after a stop
    sink.publish(spark)
    assert archived(spark, root) == list(range(82))


def test_console_prints_every_line(spark, capfd):
    S.console_batch(["line"])(archive_rows(spark, range(200)), 0)
    assert capfd.readouterr().out.count("line") == 200


def test_offsets_are_committed_after_the_sinks(spark):
    done = []
    run = S.fan_out(lambda d: d, [lambda d, b: done.append("sink")], [lambda d, b: done.append("tap")],
                    [lambda d, b: done.append("commit")])
    run(archive_rows(spark, [1]), 0)
    assert done == ["tap", "sink", "commit"]


def test_checkpoint_ids_go_on_after_a_restart(spark, tmp_path):
    from tidepool.operators.offsets import latest_commits
    path = str(tmp_path / "commits")
    for batch_id, offsets in ((7, [100]), (0, [200])):
        S.commit_batch(path, "g")(archive_rows(spark, offsets), batch_id)
    assert [r.offset for r in latest_commits(spark.read.parquet(path)).collect()] == [201]


def test_commits_go_on_from_one_small_entry(spark, tmp_path):
    path = str(tmp_path / "commits")
    sink = S.commit_batch(path, "a/b")
    for batch in range(4):
        sink(archive_rows(spark, [10 * batch + 5]), batch)
    assert S.Commits(spark, path, "a/b").latest() == {"checkpoint_id": 3, "offsets": [["t", 0, 36]]}
    assert len(log_files(os.path.join(path, "_groups", "a%2Fb"))) == 2 and spark.read.parquet(path).count() == 4
    assert S.Commits(spark, path, "other").latest() == {"checkpoint_id": -1, "offsets": []}
    # A table without that log, as another program writes it.
    spark.read.parquet(path).write.parquet(str(tmp_path / "copy"))
    S.commit_batch(str(tmp_path / "copy"), "a/b")(archive_rows(spark, [50]), 0)
    assert S.Commits(spark, str(tmp_path / "copy"), "a/b").latest() == {"checkpoint_id": 4, "offsets": [["t", 0, 51]]}


def test_archive_files_are_bounded(spark, tmp_path):
    root = str(tmp_path / "a")
    df = archive_rows(spark, range(5)).withColumn("bucket", F.lit("b")).coalesce(1)
    S.write_archive_batch(df, root, max_bytes=2 * len("line0\t\n"))
    files = [f for _, _, names in os.walk(os.path.join(root, "bucket=b")) for f in names if not f.startswith((".", "_"))]
    assert len(files) == 3
    assert sorted(r.value for r in read_archive_folder(spark, root).collect()) == [f"line{i}\t" for i in range(5)]


def test_a_long_line_affects_only_its_own_file(spark, tmp_path):
    from tidepool.sources.text_files import write_lines
    lines = [("x" * 9,)] * 40 + [("y" * 1000,)] + [("x" * 9,)] * 40
    write_lines(spark.createDataFrame(lines, "value string").coalesce(1), str(tmp_path / "out"), max_bytes=200)
    sizes = sorted(f.stat().st_size for f in (tmp_path / "out").rglob("*.txt"))
    assert sizes == [200] * 4 + [1001]


def test_archive_has_one_file_for_a_small_bucket(spark, tmp_path):
    from tidepool.sources.text_files import write_lines
    lines = spark.range(0, 2000, numPartitions=8).select(F.col("id").cast("string").alias("value"),
                                                         F.concat(F.lit("b"), F.col("id") % 5).alias("bucket"))
    write_lines(lines, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").rglob("*.txt"))) == 5


def test_strict_event_dates_fail_before_writing(spark, tmp_path):
    written = []
    sink = J.strict_event_dates(lambda df, b: written.append(b))
    good = spark.createDataFrame([(0, 1, "2024-01-01", "x\t")], "partition int, offset long, bucket string, line string")
    bad = spark.createDataFrame([(0, 2, "invalid", "y\t")], "partition int, offset long, bucket string, line string")
    sink(good, 0)
    with pytest.raises(InvalidReportTime):
        sink(bad, 1)
    assert written == [0]


def test_connector_options(spark):
    o = kafka_source_options("h:9092", "lines.raw")
    assert "failOnDataLoss" not in o and o["subscribe"] == "lines.raw" and o["startingOffsets"] == "latest"
    assert o["kafka.bootstrap.servers"] == "h:9092"
    assert socket_source_options("localhost", 9000) == {"host": "localhost", "port": "9000", "includeTimestamp": "true"}
    assert S.kafka_sink_options("h:9092", "out") == {"kafka.bootstrap.servers": "h:9092", "topic": "out"}
    timed = kafka_source_options("h:9092", "lines.raw", "2024-03-04T12:00:00Z")
    assert timed["startingTimestamp"] == "1709553600000" and "startingOffsets" not in timed
    assert kafka_source_options("h:9092", "lines.raw", "2024-03-04 13:00+01:00") == timed
    assert timed["startingOffsetsByTimestampStrategy"] == "latest"
    with pytest.raises(ValueError):
        kafka_source_options("h:9092", "lines.raw", "soon")
    latest = spark.createDataFrame([(0, 17), (2, 5)], "partition int, resume_offset long")
    assert json.loads(J.starting_offsets(latest, "reports.raw", [0, 1, 2])) == {"reports.raw": {"0": 17, "1": -1, "2": 5}}


def test_messages_round_trip(spark):
    df = spark.createDataFrame([(bytearray(b"a b"),), (bytearray("你".encode()),), (bytearray(b"a\xffb"),)], "value binary")
    back = S.to_messages(J.decoded_stream(df.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                                    F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
                                                    F.lit(0).alias("timestampType"), "value")), "line").collect()
    assert [bytes(r.value) for r in back] == [b"a b", "你".encode(), b"a\xef\xbf\xbdb"]
    assert all(r.key is None for r in back)


def test_tail_resumes_from_commits(spark, tmp_path):
    from tidepool.operators.offsets import from_resume, resume_offsets
    from tidepool.plans.topics import topic_tail_resume
    from tidepool.sources.tables import read_table
    from tests.conftest import data_root
    tables = os.path.join(data_root(), "sf0.001")
    src = str(tmp_path / "replay")
    read_table(spark, tables, "line_messages").write.parquet(src)
    resume = resume_offsets(read_table(spark, tables, "offset_commits"), "topic-tail", "lines.raw")
    stream = from_resume(read_message_files_stream(spark, src), resume).dropDuplicates(["partition", "offset"])
    out = Collect(["partition", "offset", "line"])
    q = J.start_topic_tail(spark, stream, str(tmp_path / "ck"), [out], trigger_s=None)
    q.awaitTermination(300)
    want = sorted(tuple(r) for r in topic_tail_resume(spark, tables).collect())
    assert sorted(out.rows) == want and want


def test_relay_forwards_lines_unchanged(spark, tmp_path):
    src = str(tmp_path / "in")
    # Made-up socket lines: empty, trailing CR, no-break space, non-ASCII.
    rows = [("", _at(0)), ("a b\r", _at(1)), ("x\u00a0y", _at(2)), ("\u4f60\u597d", _at(3)), ("a b\r", _at(4))]
    spark.createDataFrame(rows, "value string, timestamp timestamp").write.parquet(src)
    out = Collect(["key", "value", "timestamp"])
    q = J.start_relay(spark, spark.readStream.schema("value string, timestamp timestamp").parquet(src),
                      str(tmp_path / "ck"), sinks=[out], trigger_s=None)
    q.awaitTermination(120)
    assert sorted((k, bytes(v)) for k, v, _ in out.rows) == sorted((None, v.encode()) for v, _ in rows)


def test_commit_sink_records_next_offsets(spark, tmp_path):
    from tidepool.operators.offsets import latest_commits
    src, commits = str(tmp_path / "in"), str(tmp_path / "commits")
    data = [(None, bytearray(f"id:{i}\tst:a".encode()), "reports.raw", i % 2, 100 + i, _at(i), 0) for i in range(6)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(src)
    q = J.start_report_cleaning(spark, read_message_files_stream(spark, src), str(tmp_path / "ck"), [],
                                commits=[S.commit_batch(commits, "report-republisher")], trigger_s=None)
    q.awaitTermination(120)
    got = {(r.partition, r.offset) for r in latest_commits(spark.read.parquet(commits)).collect()}
    assert got == {(0, 105), (1, 106)}


def test_strict_event_dates_in_stream(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "archive")
    lines = ["id:1\ts\tok\t1\tn\ttime:1704153600000", "id:2\ts\tok\t1\tn\ttime:soon"]
    data = [(None, bytearray(v.encode()), "reports.raw", 0, i, _at(i), 0) for i, v in enumerate(lines)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(src)
    q = J.start_report_cleaning(spark, read_message_files_stream(spark, src), str(tmp_path / "ck"),
                                [J.strict_event_dates(S.archive_batch(root))], layout="event_date", trigger_s=None)
    with pytest.raises(Exception):
        q.awaitTermination(120)
    assert not os.path.exists(root)
    q = J.start_report_cleaning(spark, read_message_files_stream(spark, src), str(tmp_path / "ck2"),
                                [S.archive_batch(root)], layout="event_date", trigger_s=None)
    q.awaitTermination(120)
    back = {(r.value, r.file.split("/")[0]) for r in read_archive_folder(spark, root).collect()}
    assert back == {("1\ts\tok\t1\tn\t1704153600000\t", "bucket=2024-01-02"), ("2\ts\tok\t1\tn\tsoon\t", "bucket=invalid")}


def test_stream_upsert_equals_latest_versions(spark, tmp_path):
    from tests.conftest import data_root
    from tidepool.plans.reports import report_latest_upsert
    from tidepool.sources.tables import read_table
    from tidepool.streaming.upsert import read_latest_table, start_latest_upsert
    tables = os.path.join(data_root(), "odd")
    src, root = str(tmp_path / "replay"), str(tmp_path / "table")
    msgs = read_table(spark, tables, "report_messages")
    # Three appends in offset order, one per batch, as a topic delivers them;
    # copies of records included.
    ranked = msgs.withColumn("third", F.ntile(3).over(Window.partitionBy("partition").orderBy("offset")))
    for third in (1, 2, 3):
        ranked.where(F.col("third") == third).drop("third").coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    q = start_latest_upsert(spark, read_message_files_stream(spark, src, max_files_per_trigger=1),
                            str(tmp_path / "ck"), root, trigger_s=None)
    q.awaitTermination(300)
    cols = ["report_id", "station", "status", "score", "event_time", "partition", "offset", "versions"]
    got = sorted(tuple(r) for r in read_latest_table(spark, root).select(*cols).collect())
    want = sorted(tuple(r) for r in report_latest_upsert(spark, tables).select(*cols).collect())
    assert got == want and got


def test_upsert_rewrites_only_touched_parts(spark, tmp_path):
    from tidepool.streaming.upsert import read_latest_table, upsert_batch
    root = str(tmp_path / "table")

    def merge(*reports):
        # Made-up reports: offset, report id, event time.
        data = [(None, bytearray(f"id:{i}\tst\tOK\t1\tn\ttime:{ms}".encode()), "reports.raw", 0, o, _at(o), 0) for o, i, ms in reports]
        upsert_batch(root, parts=8, ordered=False)(spark.createDataFrame(data, MESSAGE_SCHEMA), 0)

    merge(*((i, i, 1000) for i in range(50)))
    before = set(read_latest_table(spark, root).inputFiles())
    merge((60, 7, 2000), (7, 7, 1000))  # a new version and a record merged before
    table = read_latest_table(spark, root)
    assert len(before) == 8 and len(before & set(table.inputFiles())) == 7
    got = {r.report_id: (r.offset, r.versions) for r in table.collect()}
    assert got == {i: (i, 1) for i in range(50)} | {7: (60, 2)}
    merge((55, 7, 1500))  # comes late: counted, not the latest
    assert read_latest_table(spark, root).where("report_id = 7").first().asDict()["versions"] == 3


def test_quarantine_sink_sets_aside_bad_records(spark, tmp_path):
    src, q_path = str(tmp_path / "in"), str(tmp_path / "quarantine")
    # Made-up records: a good report, a tombstone, invalid bytes and a short report.
    vals = [b"id:1\ts\tok\t1\tn\ttime:5", None, b"id:2\xff\ts", b"id:3\ts"]
    data = [(None, None if v is None else bytearray(v), "reports.raw", 0, i, _at(i), 0) for i, v in enumerate(vals)]
    spark.createDataFrame(data, MESSAGE_SCHEMA).write.parquet(src)
    q = J.start_report_cleaning(spark, read_message_files_stream(spark, src), str(tmp_path / "ck"), [],
                                raw_tap=[S.quarantine_batch(q_path, reports=True)], trigger_s=None)
    q.awaitTermination(120)
    got = sorted((r.offset, r.status) for r in spark.read.parquet(q_path).collect())
    assert got == [(1, "tombstone"), (2, "invalid_utf8"), (3, "short")]
    S.quarantine_batch(q_path, reports=True)(spark.read.parquet(src), 0)
    assert spark.read.parquet(q_path).count() == 3


def test_archive_resume_from_commits_writes_each_line_once(spark, tmp_path):
    from tidepool.operators.offsets import from_resume, resume_offsets
    from tidepool.plans.reports import report_archive_resume
    from tidepool.sources.tables import read_table
    from tests.conftest import data_root
    tables = os.path.join(data_root(), "sf0.001")
    src, root, commits = str(tmp_path / "replay"), str(tmp_path / "archive"), str(tmp_path / "commits")
    read_table(spark, tables, "report_messages").write.parquet(src)
    resume = resume_offsets(read_table(spark, tables, "offset_commits"), "report-archiver", "reports.raw")

    def run(ckpt):
        stream = from_resume(read_message_files_stream(spark, src), resume).dropDuplicates(["partition", "offset"])
        q = J.start_report_cleaning(spark, stream, str(tmp_path / ckpt), [S.archive_batch(root)], layout="hourly",
                                    commits=[S.commit_batch(commits, "report-archiver")], trigger_s=None)
        q.awaitTermination(300)

    run("ck")
    run("ck")       # the same checkpoint: nothing new to read
    run("ck-new")   # the same commits, a new checkpoint: every record is already archived
    back = sorted(r.value for r in read_archive_folder(spark, root).collect())
    # Reading text back splits a line at CR LF, CR or LF, as the archive holds it.
    want = sorted(p for r in report_archive_resume(spark, tables).collect()
                  for p in re.split("\r\n|\r|\n", r.line))
    assert back == want and back
    assert spark.read.parquet(commits).count() >= 1


def test_stream_sessions_equal_batch_closed_sessions(spark, tmp_path):
    from tidepool.plans.words import socket_sessions
    from tidepool.sources.tables import read_table
    from tests.conftest import data_root
    tables = os.path.join(data_root(), "odd")
    folder = str(tmp_path / "replay")
    src = os.path.join(folder, "socket_lines.parquet")
    lines = read_table(spark, tables, "socket_lines")
    lines.write.parquet(src)
    # A made-up line exactly 30 s after the last one joins its session; a
    # later one closes every earlier session.
    last = lines.agg(F.max("timestamp")).first()[0]
    spark.createDataFrame([("tail", last + dt.timedelta(seconds=30))], "value string, timestamp timestamp") \
        .write.mode("append").parquet(src)
    time.sleep(1.1)
    spark.createDataFrame([("end", last + dt.timedelta(hours=1))], "value string, timestamp timestamp") \
        .write.mode("append").parquet(src)
    out = Collect(["session_start", "session_end", "lines", "tokens"])
    stream = spark.readStream.schema("value string, timestamp timestamp").option("maxFilesPerTrigger", 1).parquet(src)
    q = J.start_socket_sessions(spark, stream, str(tmp_path / "ck"), [out], trigger_s=None)
    q.awaitTermination(300)
    batch = sorted(tuple(r) for r in socket_sessions(spark, folder).collect())
    # Every session but the open last one is emitted, equal to the batch job.
    assert sorted(out.rows) == batch[:-1] and len(batch) > 2
