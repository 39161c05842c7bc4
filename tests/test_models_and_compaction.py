"""Anomaly scores against a brute-force computation, clustering on
separated profiles, the restart job's invariants and exact compaction."""

import datetime as dt
import math
import os

import pytest

from tests.conftest import data_root
from tidepool.plans import archive, words

H = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _reports(spark):
    # Made-up station reports: st-a steady with a spike, st-b failing in one hour.
    rows = []
    for h in range(6):
        n = 40 if h == 5 else 10
        rows += [("st-a", H + dt.timedelta(hours=h, minutes=i % 60), "OK") for i in range(n)]
        rows += [("st-b", H + dt.timedelta(hours=h, minutes=i), "FAIL" if (h == 2 and i < 18) else "ok")
                 for i in range(20)]
    rows += [("st-c", H, "OK")]
    return spark.createDataFrame(rows, "station string, timestamp timestamp, status string")


def test_word_count_restart_invariants(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = words.word_count_restart(spark, tables).collect()
    assert rows, "the stopped run leaves open windows"
    assert all(r["count"] >= r["saved_count"] >= 0 for r in rows)
    assert sum(r["saved_count"] for r in rows) > 0


def test_compaction_is_exact_and_bounded(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    lines = [(f"{i}\t" + "x" * (i % 37), f"h{i % 3}") for i in range(600)] + [("y" * 500, "h0"), ("", "h1")]
    (spark.createDataFrame(lines, "value string, folder string").repartition(7)
     .write.partitionBy("folder").text(src))
    # A hidden in-progress leftover, which compaction must not carry over.
    with open(os.path.join(src, "folder=h0", ".part-inprogress"), "w") as fh:
        fh.write("leftover\n")
    assert archive.compact_archive(spark, src, out, max_bytes=400) == ["folder=h0", "folder=h1", "folder=h2"]
    back, files = {}, 0
    for folder, _, names in os.walk(out):
        for name in names:
            if not name.endswith(".txt"):
                continue
            data = open(os.path.join(folder, name), "rb").read()
            body = data.decode().split("\n")[:-1]
            assert len(data) <= 400 or len(body) == 1
            bucket = next(p for p in folder.split(os.sep) if p.startswith("bucket="))
            back.setdefault(bucket.split("=")[-1], []).extend(body)
            files += 1
    want = {}
    for v, f in lines:
        want.setdefault(f, []).append(v)
    assert {k: sorted(v) for k, v in back.items()} == {k: sorted(v) for k, v in want.items()}
    # Files are nearly full: a long line ends its neighbour early, nothing else does.
    assert files <= sum(len(v) + 1 for v, _ in lines) / (400 - 45) + 8


def test_readers_follow_compaction(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def add(*hours):
        spark.createDataFrame([(f"line {h}", h) for h in hours], "value string, bucket string") \
            .write.mode("append").partitionBy("bucket").text(src)

    def read():
        rows = archive.read_archive(spark, src, out).collect()
        return sorted(r.value for r in rows), sum(r.file.startswith("tree-") for r in rows)

    assert archive.compact_archive(spark, str(tmp_path / "none"), out) == []
    add("2024-03-04--01", "2024-03-04--02", "2024-03-04--03")
    everything = ["line 2024-03-04--01", "line 2024-03-04--02", "line 2024-03-04--03"]
    assert read() == (everything, 0)
    assert archive.compact_archive(spark, src, out, before="2024-03-04--03") == ["bucket=2024-03-04--01", "bucket=2024-03-04--02"]
    assert read() == (everything, 2)
    add("2024-03-04--03", "2024-03-04--04")  # hours that are still open
    everything = everything + ["line 2024-03-04--03", "line 2024-03-04--04"]
    assert read() == (everything, 2)
    # A tree without a log entry, as a crash leaves it, is not read.
    spark.createDataFrame([("half", "x")], "value string, bucket string").write.partitionBy("bucket").text(f"{out}/tree-0")
    assert read() == (everything, 2)
    assert archive.compact_archive(spark, src, out) == ["bucket=2024-03-04--03", "bucket=2024-03-04--04"]
    assert read() == (everything, 5)
    assert archive.compact_archive(spark, src, out) == []


def test_lines_that_follow_a_compaction_are_read_and_compacted(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    want = []

    def add(name, *lines):
        (src / name).parent.mkdir(parents=True, exist_ok=True)
        (src / name).write_text("".join(f"{x}\n" for x in lines))
        want.extend(lines)

    def read():
        rows = archive.read_archive(spark, str(src), out).collect()
        assert sorted(r.value for r in rows) == sorted(want)
        return sum(not r.file.startswith("tree-") for r in rows)

    # Made-up archive lines, in folders and files with odd names too.
    add("bucket=2024-03-04/part-0", "a", "b")
    add("bucket=x%3Ay+ z/part=0/part[1]", "c")
    assert archive.compact_archive(spark, str(src), out) == ["bucket=2024-03-04", "bucket=x%3Ay+ z"]
    assert read() == 0
    add("bucket=2024-03-04/part-1", "a", "late")
    add("bucket=x%3Ay+ z/part=0/part[2] %", "late too")
    assert read() == 3
    assert archive.compact_archive(spark, str(src), out, before="2024-03-05") == ["bucket=2024-03-04"]
    assert read() == 1
    assert archive.compact_archive(spark, str(src), out) == ["bucket=x%3Ay+ z"]
    assert read() == 0
    assert archive.compact_archive(spark, str(src), out) == []
    # Each folder has one file again.
    assert len({r.file for r in archive.read_archive(spark, str(src), out).collect()}) == 2


@pytest.mark.parametrize("most", [archive.MAX_FILE_BYTES, 3000])
def test_compacted_files_hold_their_folder(spark, most):
    tables = os.path.join(data_root(), "odd")
    files = archive.archive_compaction_files(spark, tables, most).collect()
    assert len({r.file for r in files}) == len(files) and all(r.lines > 0 for r in files)
    assert all(r.bytes <= most or r.lines == 1 for r in files)
    sums = {}
    for r in files:
        lines, size, count = sums.get(r.folder, (0, 0, 0))
        sums[r.folder] = lines + r.lines, size + r.bytes, count + 1
    want = {r.folder: (r.lines, r.bytes) for r in archive.archive_compaction(spark, tables).collect()}
    assert {f: s[:2] for f, s in sums.items()} == want
    if most == archive.MAX_FILE_BYTES:
        assert all(count <= 1 + 2 * size / most for _, size, count in sums.values())
