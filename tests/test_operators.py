"""Operators against brute-force versions on small rows built here,
with bucket sizes small enough that every cross-bucket path runs."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tidepool.operators.offsets import consumer_lag, latest_commits
from tidepool.operators.ordered import offset_bucket, with_previous
from tidepool.operators.sessions import slice_sessions
from tidepool.operators.topk import top_k
from tidepool.operators.watermarks import with_latest_seen, with_watermark_before
from tidepool.operators.windows import windowed_counts
from tidepool.functions.timefmt import MINUTE_US, floor_time

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def test_with_previous_equals_lag(spark):
    rnd = random.Random(3)
    rows = [("t", p, o, rnd.randint(0, 99)) for p in range(3) for o in rnd.sample(range(200), 60)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v int")
    got = {(r.partition, r.offset): (r.prev_offset, r.prev_v) for r in
           with_previous(df, ["topic", "partition"], ["offset"], ["v"], offset_bucket("offset", 16)).collect()}
    for p in range(3):
        mine = sorted((o, v) for _, q, o, v in rows if q == p)
        prev = (None, None)
        for o, v in mine:
            assert got[(p, o)] == prev
            prev = (o, v)


def test_consumer_lag_brute_force(spark):
    rnd = random.Random(5)
    recs = [("t", p, o) for p in range(2) for o in sorted(rnd.sample(range(100), 40))]
    commits = [("g1", "t", 0, 30, 1, T0, None), ("g1", "t", 0, 70, 2, T0, None), ("g2", "t", 1, 5, 9, T0, None),
               ("g2", "t", 1, 500, 3, T0, None), ("g3", "t", 7, 12, 1, T0, None)]
    rdf = spark.createDataFrame(recs, "topic string, partition int, offset long")
    cdf = spark.createDataFrame(commits, "group_id string, topic string, partition int, offset long, "
                                         "checkpoint_id long, committed_at timestamp, metadata string")
    got = {(r.group_id, r.partition): tuple(r)[3:] for r in consumer_lag(latest_commits(cdf), rdf).collect()}
    for g, p, c in [("g1", 0, 70), ("g2", 1, 5), ("g3", 7, 12)]:
        offs = [o for _, q, o in recs if q == p]
        end = max(offs) + 1 if offs else c
        assert got[(g, p)] == (c, end, end - c, sum(1 for o in offs if o >= c))


def test_top_k_equals_sort(spark):
    rnd = random.Random(7)
    rows = [(g, f"w{rnd.randint(0, 40)}", rnd.randint(1, 5)) for g in range(4) for _ in range(80)]
    df = spark.createDataFrame(rows, "g int, word string, n int").groupBy("g", "word").agg(F.sum("n").alias("c"))
    got = sorted((r.g, r.rank, r.word, r.c) for r in top_k(df, ["g"], 5, [F.col("c").desc(), F.col("word")], ["word"], splits=4).collect())
    want = []
    for g in range(4):
        tot = {}
        for gg, w, n in rows:
            if gg == g:
                tot[w] = tot.get(w, 0) + n
        ranked = sorted(tot.items(), key=lambda x: (-x[1], x[0]))[:5]
        want += [(g, i + 1, w, c) for i, (w, c) in enumerate(ranked)]
    assert got == sorted(want)


def test_slice_sessions_equal_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for k in ["a", "b"]:
        t = 0
        for _ in range(120):
            t += rnd.choice([0, 1, 3, 9, 10, 11, 25])
            rows.append((k, T0 + dt.timedelta(seconds=t), rnd.choice([1, 2, 3, None])))
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int")
    got = sorted((r.k, r.session_start, r.session_end, r.rows, r.distinct_id) for r in
                 slice_sessions(df, ["k"], "ts", 10, distinct="id").collect())
    brute = []
    for k in ["a", "b"]:
        mine = sorted(((t, i) for kk, t, i in rows if kk == k), key=lambda x: x[0])
        start = 0
        for j in range(1, len(mine) + 1):
            if j == len(mine) or (mine[j][0] - mine[j - 1][0]).total_seconds() > 10:
                s = mine[start:j]
                brute.append((k, s[0][0], s[-1][0] + dt.timedelta(seconds=10), len(s),
                              len({i for _, i in s if i is not None})))
                start = j
    got = [(k, a.replace(tzinfo=None), b.replace(tzinfo=None), n, d) for k, a, b, n, d in got]
    brute = [(k, a.replace(tzinfo=None), b.replace(tzinfo=None), n, d) for k, a, b, n, d in brute]
    assert got == sorted(brute)


def test_watermark_before_equals_running_max(spark):
    rnd = random.Random(13)
    rows = [("t", p, o, T0 + dt.timedelta(seconds=rnd.randint(0, 50))) for p in range(2) for o in range(40)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.watermark for r in with_watermark_before(df, 5, width=8).collect()}
    for p in range(2):
        seen = None
        for _, q, o, t in sorted(x for x in rows if x[1] == p):
            want = None if seen is None else seen - dt.timedelta(seconds=5)
            g = got[(p, o)]
            assert (g.replace(tzinfo=None) if g else None) == (want.replace(tzinfo=None) if want else None)
            seen = t if seen is None else max(seen, t)


def test_latest_seen_covers_all_partitions(spark):
    rnd = random.Random(14)
    # Many records arrive at the same time; none of these sees another.
    rows = [(p, o, T0 + dt.timedelta(seconds=rnd.randint(0, 90)), T0 + dt.timedelta(seconds=rnd.randint(0, 40)))
            for p in range(3) for o in range(60)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, arrived_at timestamp")
    got = {(r.partition, r.offset): r.latest_seen and r.latest_seen.replace(tzinfo=None)
           for r in with_latest_seen(df, slice_s=7).collect()}
    assert got == {(p, o): max((t.replace(tzinfo=None) for _, _, t, b in rows if b < a), default=None) for p, o, _, a in rows}


def test_lag_adds_up_buckets_of_offsets(spark):
    from tidepool.operators.offsets import consumer_lag
    offsets = {("t", 0): [o for o in range(3, 100) if o % 7], ("t", 1): [5], ("u", 0): []}
    commits = [("g", "t", 0, 50), ("h", "t", 0, 3), ("g", "t", 1, 9), ("i", "t", 0, 99), ("g", "u", 0, 4)]
    records = spark.createDataFrame([(t, p, o) for (t, p), found in offsets.items() for o in found], "topic string, partition int, offset long")
    latest = spark.createDataFrame(commits, "group_id string, topic string, partition int, offset long")
    got = {tuple(r) for r in consumer_lag(latest, records, width=8).collect()}
    end = {k: max(found, default=None) for k, found in offsets.items()}
    assert got == {(g, t, p, o, e, e - o, sum(x >= o for x in offsets[t, p]))
                   for g, t, p, o in commits for e in [o if end[t, p] is None else end[t, p] + 1]}


def test_report_dedup_equals_brute_force(spark, tmp_path):
    from tidepool.plans.reports import report_dedup
    from tidepool.sources.topics import MESSAGE_SCHEMA
    rnd = random.Random(17)
    rows, off = [], {0: 0, 1: 0}
    for i in range(400):
        p = rnd.choice([0, 1])
        key = rnd.choice([None, b"st1", b"st2"])
        val = rnd.choice([b"a", b"b", b"c\td", b""])
        ms = rnd.choice([0, 1000, 4999, 5000, 5001, 10000, 10001, 20000]) + rnd.choice([0, 0, 30000])
        rows.append((key, bytearray(val), "reports.raw", p, off[p], T0 + dt.timedelta(milliseconds=ms), 0))
        off[p] += 1
    rows.append((b"st1", None, "reports.raw", 0, 999, T0, 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "report_messages.parquet"))
    got = sorted((r.partition, r.offset) for r in report_dedup(spark, str(tmp_path)).collect())
    want = []
    for k, v, _, p, o, t, _ in rows:
        if v is None:
            continue
        retry = any(p2 == p and o2 < o and k2 == k and v2 == v and abs((t2 - t).total_seconds()) <= 5.0
                    for k2, v2, _, p2, o2, t2, _ in rows if v2 is not None)
        if not retry:
            want.append((p, o))
    assert got == sorted(want)


def test_user_map_and_flat_map(spark):
    from tidepool.functions.text import split_whitespace
    from tidepool.operators.udfs import user_flat_map, user_map
    # Made-up lines, odd ones included; a no-break space is not a separator.
    df = spark.createDataFrame([(1, "a b a"), (2, ""), (3, None), (4, "x\u00a0y")], "id int, line string")
    jvm = user_map(df, lambda c: F.upper(c), "line", "up").orderBy("id").collect()
    py = user_map(df, lambda v: v.upper(), "line", "up", python=True).orderBy("id").collect()
    assert [r.up for r in jvm] == [r.up for r in py] == ["A B A", "", None, "X\u00a0Y"]
    jvm_t = user_flat_map(df, split_whitespace, "line", "tok", keep=["id"]).collect()
    py_t = user_flat_map(df, lambda v: v.split(" ") if v else [""], "line", "tok", python=True, keep=["id"]).collect()
    assert sorted(map(tuple, jvm_t)) == sorted(map(tuple, py_t)) == [(1, "a"), (1, "a"), (1, "b"), (2, ""), (4, "x\u00a0y")]


def test_resume_options(spark):
    from tidepool.streaming.jobs import resume_options
    commits = spark.createDataFrame(
        [("g", "t", 0, 10, 1, T0, None), ("g", "t", 0, 7, 2, T0, None), ("h", "t", 1, 99, 5, T0, None)],
        "group_id string, topic string, partition int, offset long, checkpoint_id long, committed_at timestamp, metadata string")
    opts = resume_options({"subscribe": "t"}, commits, "g", "t", [0, 1])
    assert opts == {"subscribe": "t", "startingOffsets": '{"t": {"0": 7, "1": -1}}'}


def test_word_counts_take_more_tasks_for_more_text(spark, tmp_path, capsys):
    from tidepool.plans import words
    # 48 MB of text that takes little room when stored; each record comes twice.
    rows = spark.range(96).select(
        F.lit(None).cast("binary").alias("key"), F.concat(F.lit("a b "), F.repeat(F.lit("c"), 1 << 19)).cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.union(rows).write.parquet(f"{tmp_path}/line_messages.parquet")
    counts = words.topic_word_count_sliding(spark, str(tmp_path))
    got = sorted((r.window_start.timestamp() - T0.timestamp(), r.word[:2], r["count"]) for r in counts.collect())
    assert got == [(s, w, 96) for s in (-1, 0) for w in ("a", "b", "cc")]
    capsys.readouterr()
    counts.explain()
    tasks = re.search(r"Exchange hashpartitioning\(topic#\d+, partition#\d+, offset#\d+L, (\d+)\)", capsys.readouterr().out)
    assert tasks and int(tasks[1]) == 13


def _write_lines(spark, folder, rows):
    """A line topic of (offset, value, timestamp, timestampType); each record comes twice."""
    df = spark.createDataFrame(rows, "offset long, value string, timestamp timestamp, timestampType int").select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), "offset", "timestamp", "timestampType")
    df.union(df).write.parquet(f"{folder}/line_messages.parquet")


def _counted_in_place(counts, capsys):
    """Whether a task's counts per minute and word are merged without an exchange."""
    capsys.readouterr()
    counts.explain()
    return bool(re.search(r"HashAggregate\(keys=\[minute#.*\n\W*HashAggregate\(keys=\[minute#", capsys.readouterr().out))


def test_windows_counted_by_minute_equal_plain_windows(spark):
    rnd = random.Random(13)
    times = [T0 + dt.timedelta(milliseconds=rnd.choice([rnd.randint(-200_000, 200_000), 60_000 * rnd.randint(-3, 3) + rnd.randint(-2100, 2100)]))
             for _ in range(600)]
    rows = [(t, rnd.choice(["a", "b", "", None]), rnd.randint(1, 9)) for t in [*times, T0, T0 - dt.timedelta(microseconds=1), None]]
    df = spark.createDataFrame(rows, "ts timestamp, word string, n int").withColumn("minute", floor_time(F.col("ts"), MINUTE_US))
    dealt = df.repartition(5, "minute")
    for size, slide in [(2, 1), (2, 2), (30, 10), (60, 20), (60, 60), (0.5, 0.25)]:
        for weight in (None, "n"):
            want = windowed_counts(df, "ts", "word", size, slide, weight_col=weight).collect()
            got = windowed_counts(dealt, "ts", "word", size, slide, weight_col=weight, minute_col="minute").collect()
            assert sorted(got, key=str) == sorted(want, key=str)


def test_sliding_word_counts_stay_where_their_minute_is(spark, tmp_path, capsys):
    from tidepool.plans import words
    at = [0.5, 30, 59.2, 60, 61.5]
    _write_lines(spark, tmp_path, [(i, "a b a", T0 + dt.timedelta(seconds=s), 0) for i, s in enumerate(at)]
                 + [(8, None, T0, 0), (9, "a", T0 - dt.timedelta(days=9), -1)])
    counts = words.topic_word_count_sliding(spark, str(tmp_path))
    got = {(r.window_start.timestamp() - T0.timestamp(), r.word): r["count"] for r in counts.collect()}
    starts = {-1: 1, 0: 1, 29: 1, 30: 1, 58: 1, 59: 2, 60: 2, 61: 1}
    assert got == {(s, w): n * k for s, n in starts.items() for w, k in (("a", 2), ("b", 1))}
    assert _counted_in_place(counts, capsys)


def test_tumbling_word_counts_stay_where_their_minute_is(spark, tmp_path, capsys):
    from tidepool.plans import words
    _write_lines(spark, tmp_path, [(i, "a b a", T0 + dt.timedelta(seconds=s), 0) for i, s in enumerate([0, 1.9, 2, 59.9, 60])]
                 + [(8, None, T0, 0), (9, "a", T0 - dt.timedelta(days=9), -1)])
    counts = words.topic_word_count_2s(spark, str(tmp_path))
    got = {(r.window_start.timestamp() - T0.timestamp(), r.word): r["count"] for r in counts.collect()}
    assert got == {(s, w): n * k for s, n in {0: 2, 2: 1, 58: 1, 60: 1}.items() for w, k in (("a", 2), ("b", 1))}
    assert _counted_in_place(counts, capsys)


def test_bursts_exchange_minute_counts_once(spark, tmp_path, capsys):
    from tidepool.plans import words
    # Per minute, how often the line "a" and the line "b" come; None is a line without a time.
    times = {0: (20, 4), 1: (99, 20), 2: (500, 21), 4: (20, 19), None: (30, 30)}
    lines = [(None if m is None else T0 + dt.timedelta(seconds=60 * m + i % 60), w)
             for m, n in times.items() for w, k in zip("ab", n) for i in range(k)]
    _write_lines(spark, tmp_path, [(i, w, t, 0) for i, (t, w) in enumerate(lines)])
    bursts = words.word_burst_detection(spark, str(tmp_path))
    capsys.readouterr()
    bursts.explain()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*word#", capsys.readouterr().out)) == 1
    got = {((r.window_start.timestamp() - T0.timestamp()) / 60, r.word, r["count"], r.prev_count) for r in bursts.collect()}
    assert got == {(0, "a", 20, 0), (1, "b", 20, 4), (2, "a", 500, 99), (4, "a", 20, 0)}


def test_crowded_minutes_are_split_between_tasks(spark, tmp_path, capsys):
    from tidepool.plans import words
    # Each of four minutes has 6 MB of text that takes little room when stored.
    rows = spark.range(48).select(
        F.lit(None).cast("binary").alias("key"), F.concat(F.lit("a b "), F.repeat(F.lit("c"), 1 << 19)).cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(int(T0.timestamp())) + F.col("id") % 4 * 60).alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.write.parquet(f"{tmp_path}/line_messages.parquet")
    counts = words.topic_word_count_sliding(spark, str(tmp_path))
    capsys.readouterr()
    counts.explain()
    assert re.search(r"Exchange rangepartitioning\(minute#\d+ ASC NULLS FIRST, topic#\d+ .*, 13\)", capsys.readouterr().out)
    got = sorted((r.window_start.timestamp() - T0.timestamp(), r.word[:2], r["count"]) for r in counts.collect())
    assert got == [(60 * m + s, w, 12) for m in range(4) for s in (-1, 0) for w in ("a", "b", "cc")]
