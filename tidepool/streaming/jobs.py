"""The stream jobs.

Each job takes its input as a streaming DataFrame (from Kafka, a socket or
a file replay, see ``tidepool.sources``) and a checkpoint folder, and
returns the started ``StreamingQuery``.  Offsets and window state live in
the checkpoint, so a restarted job resumes where it stopped: no window is
lost or counted twice.

* ``start_socket_word_count`` -- socket lines, 5 s tumbling windows of
  arrival time, compact counts to the console.  An idle clock closes the
  last window when input stops.
* ``start_topic_word_count`` -- topic lines, 2 s tumbling or 2 s / 1 s
  sliding windows, counts to the console and as messages to a topic.
* ``start_report_cleaning`` -- reports cleaned once per batch, then
  published, printed, archived in hourly or event-date folders and/or
  committed, from one read.
* ``start_relay`` -- socket lines to topic messages with a null key.
* ``start_topic_tail`` -- topic records printed as text.
* ``start_event_time_word_count`` -- counts in event-time windows with a
  watermark; records behind the watermark are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import reports as R
from tidepool.functions.text import render_compact, render_named, split_whitespace
from tidepool.functions.timefmt import hour_bucket
from tidepool.functions.utf8 import decode_utf8
from tidepool.operators.records import NO_TIMESTAMP
from tidepool.operators.tokens import explode_tokens
from tidepool.operators.windows import windowed_counts
from tidepool.streaming import sinks as S
from tidepool.streaming.clock import with_idle_clock

RENDERERS = {"compact": render_compact, "named": render_named}


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Topic records as text lines, keeping the record identity and time."""
    return messages.select("topic", "partition", "offset", "timestamp", "timestampType",
                           decode_utf8(F.col("value")).alias("line"))


def word_counts(lines: DataFrame, time_col: str, size_s: float, slide_s: float | None = None,
                delay_s: float = 0.0, render: str = "compact", line_col: str = "line",
                watermark: bool = True) -> DataFrame:
    """Windowed word counts of a stream, emitted once per window in append
    mode: ``window_start, window_end, word, count, message``.  Pass
    ``watermark=False`` when ``time_col`` already carries one."""
    marked = lines.withWatermark(time_col, f"{int(delay_s * 1000)} milliseconds") if watermark else lines
    toks = explode_tokens(marked, line_col=line_col, keep=[time_col])
    counts = windowed_counts(toks, time_col, "word", size_s, slide_s)
    return counts.withColumn("message", RENDERERS[render]("word", "count"))


def _start(df: DataFrame, checkpoint: str, trigger_s: float | None, name: str | None,
           batch: Callable[[DataFrame, int], None] | None = None, mode: str = "append",
           fmt: str | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger_s is None:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=f"{int(trigger_s * 1000)} milliseconds")
    if batch is not None:
        w = w.foreachBatch(batch)
    else:
        w = w.format(fmt).options(**(options or {}))
    return w.start()


def start_socket_word_count(spark: SparkSession, lines: DataFrame, checkpoint: str,
                            sinks: list[S.BatchSink] | None = None, size_s: float = 5,
                            trigger_s: float | None = 1, idle_clock: bool = True) -> StreamingQuery:
    """Word counts of socket lines (``value``, ``timestamp``) in tumbling
    windows of arrival time, printed in compact form when each window closes."""
    timed = lines.select(F.col("value"), F.col("timestamp").alias("ts"))
    if idle_clock:
        timed = with_idle_clock(timed, spark, "value", "ts")
    counts = word_counts(timed, "ts", size_s, line_col="value").withColumnRenamed("message", "rendered")
    sinks = sinks or [S.console_batch(columns=["rendered"])]
    return _start(counts, checkpoint, trigger_s, "socket_word_count",
                  batch=S.fan_out(lambda d: d, sinks))


def start_topic_word_count(spark: SparkSession, messages: DataFrame, checkpoint: str,
                           sinks: list[S.BatchSink], size_s: float = 2, slide_s: float | None = None,
                           render: str = "compact", time_source: str = "processing", delay_s: float = 0,
                           trigger_s: float | None = 1, raw_tap: list[S.BatchSink] | None = None,
                           idle_clock: bool = True) -> list[StreamingQuery]:
    """Word counts of a topic's lines, published by ``sinks`` (for example
    console and a single-writer topic sink).

    ``time_source`` ``processing`` windows on the time each micro-batch
    runs, as a live counter does (an idle clock closes windows when the topic
    falls silent); ``record`` windows on the record timestamp with a
    watermark ``delay_s`` behind the newest record, dropping repeated
    records and records with no timestamp.  The trigger is at most the slide,
    so a window's result follows its end within about one trigger.  The raw
    tap, if any, runs as its own query with its own checkpoint, since the
    count query's batches hold counts, not lines.
    """
    lines = decoded_stream(messages)
    if time_source == "record":
        timed = (lines.where(F.col("timestampType") != NO_TIMESTAMP)
                 .select("topic", "partition", "offset", "line", F.col("timestamp").alias("ts"))
                 .withWatermark("ts", f"{int(delay_s * 1000)} milliseconds")
                 .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
                 .select("line", "ts"))
    else:
        timed = lines.select("line", F.current_timestamp().alias("ts"))
        if idle_clock:
            timed = with_idle_clock(timed, spark, "line", "ts")
    counts = word_counts(timed, "ts", size_s, slide_s, delay_s, render, watermark=time_source != "record")
    queries = [_start(counts, checkpoint, trigger_s, None, batch=S.fan_out(lambda d: d, sinks))]
    if raw_tap:
        queries.append(_start(lines, checkpoint.rstrip("/") + "-raw", trigger_s, None,
                              batch=S.fan_out(lambda d: d, raw_tap)))
    return queries


def cleaned_reports(batch: DataFrame, layout: str = "separated", zone: str = "UTC") -> DataFrame:
    """Clean a batch of decoded report records.  A tombstone keeps a null
    line, which sinks skip but count as read.

    ``layout``: ``separated`` (tab between fields, for republishing),
    ``hourly`` (tab-terminated, bucket = arrival hour in ``zone``) or
    ``event_date`` (tab-terminated, bucket = UTC event date or invalid).
    """
    if layout == "separated":
        return batch.select("topic", "partition", "offset", R.clean_separated(F.col("line")).alias("line"))
    line = R.clean_terminated(F.col("line")).alias("line")
    if layout == "hourly":
        return batch.select("topic", "partition", "offset", hour_bucket(F.col("timestamp"), zone).alias("bucket"), line)
    if layout == "event_date":
        return batch.select("topic", "partition", "offset", R.event_date_bucket(F.col("line")).alias("bucket"), line)
    raise ValueError(f"unknown layout {layout!r}")


def strict_event_dates(sink: S.BatchSink) -> S.BatchSink:
    """Fail the batch, before anything is written, on the first report
    whose event date is invalid."""
    def run(df: DataFrame, batch_id: int) -> None:
        bad = df.where((F.col("bucket") == R.INVALID_BUCKET) & F.col("line").isNotNull()).select("partition", "offset").limit(1).collect()
        if bad:
            raise R.InvalidReportTime(f"report at partition {bad[0][0]} offset {bad[0][1]} has no valid event time")
        sink(df, batch_id)
    return run


def start_report_cleaning(spark: SparkSession, messages: DataFrame, checkpoint: str,
                          sinks: list[S.BatchSink], layout: str = "separated", zone: str = "UTC",
                          raw_tap: list[S.BatchSink] | None = None, trigger_s: float | None = 1,
                          commits: list[S.BatchSink] | None = None) -> StreamingQuery:
    """Clean reports once per micro-batch and hand them to every sink.

    Typical sinks: ``kafka_batch(..., single_writer=True)`` to republish,
    ``console_batch()``, ``archive_batch(root)`` for the text archive
    (exactly once per record across replays).  ``commits`` takes
    ``commit_batch`` sinks, which record consumed offsets after all others.
    """
    # Taps see the raw records (key, value, envelope); sinks see cleaned lines.
    return _start(messages, checkpoint, trigger_s, None,
                  batch=S.fan_out(lambda d: cleaned_reports(decoded_stream(d), layout, zone), sinks, raw_tap, commits))


def start_relay(spark: SparkSession, lines: DataFrame, checkpoint: str, bootstrap_servers: str | None = None,
                topic: str | None = None, sinks: list[S.BatchSink] | None = None,
                trigger_s: float | None = 1, extra: dict[str, str] | None = None) -> StreamingQuery:
    """Forward every line (``value``, ``timestamp``) as a message with a null
    key and the line's UTF-8 bytes, straight to a topic, or to ``sinks``.
    ``extra`` passes client properties to the topic (``kafka.<name>``)."""
    msgs = lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                        "timestamp")
    if sinks:
        return _start(msgs, checkpoint, trigger_s, None, batch=S.fan_out(lambda d: d, sinks))
    return _start(msgs.select("key", "value"), checkpoint, trigger_s, None, fmt="kafka",
                  options=S.kafka_sink_options(bootstrap_servers, topic, extra))


def typing_sessions(lines: DataFrame, time_col: str = "timestamp", gap_s: int = 30,
                    delay_s: float = 0.0, source: str = "socket") -> DataFrame:
    """Sessions of a stream of lines: maximal runs in which each line
    arrives at most ``gap_s`` after the previous one, with their lines and
    tokens, emitted once a session can no longer grow.

    Spark's session windows are half-open, so two lines exactly ``gap_s``
    apart would start a new session; the window gap is one microsecond
    longer, which at microsecond resolution keeps them together, and that
    microsecond is taken off the reported end.  Streaming session windows
    need a key: the lines are keyed by their ``source`` name.
    """
    gap_us = gap_s * 1_000_000 + 1
    marked = (lines.withColumn("source", F.lit(source))
              .withWatermark(time_col, f"{int(delay_s * 1000)} milliseconds"))
    s = F.session_window(F.col(time_col), f"{gap_us} microseconds")
    per = (marked.groupBy("source", s.alias("s"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.size(split_whitespace(F.col("value")))).alias("tokens")))
    return per.select(F.col("s.start").alias("session_start"),
                      F.timestamp_micros(F.unix_micros(F.col("s.end")) - 1).alias("session_end"),
                      "lines", F.col("tokens").cast("long").alias("tokens"))


def start_socket_sessions(spark: SparkSession, lines: DataFrame, checkpoint: str, sinks: list[S.BatchSink],
                          gap_s: int = 30, trigger_s: float | None = 1) -> StreamingQuery:
    """Typing sessions of socket lines (``value``, ``timestamp``)."""
    return _start(typing_sessions(lines, "timestamp", gap_s), checkpoint, trigger_s, None,
                  batch=S.fan_out(lambda d: d, sinks))


def start_topic_tail(spark: SparkSession, messages: DataFrame, checkpoint: str,
                     sinks: list[S.BatchSink] | None = None, trigger_s: float | None = 1,
                     commits: list[S.BatchSink] | None = None) -> StreamingQuery:
    """Print every record of a topic as decoded text; the checkpoint makes a
    restart continue after the last printed batch.  ``commits`` record its
    offsets once it is printed."""
    lines = decoded_stream(messages).select("topic", "partition", "offset", "line")
    return _start(lines, checkpoint, trigger_s, None,
                  batch=S.fan_out(lambda d: d, sinks or [S.console_batch(columns=["line"])], commits=commits))


def start_event_time_word_count(spark: SparkSession, messages: DataFrame, checkpoint: str,
                                sinks: list[S.BatchSink], size_s: float = 2, delay_s: float = 10,
                                trigger_s: float | None = 1) -> StreamingQuery:
    """Counts in event-time windows; a record whose window the watermark has
    passed is dropped."""
    return start_topic_word_count(spark, messages, checkpoint, sinks, size_s, None, "compact", "record",
                                  delay_s, trigger_s)[0]


def starting_offsets(latest: DataFrame, topic: str, partitions: list[int]) -> str:
    """Kafka ``startingOffsets`` JSON resuming each partition at its latest
    commit; partitions without a commit start at the latest offset (-1).

    ``latest`` holds ``partition, resume_offset`` (one row per partition, so
    bringing it to the driver is bounded by the topic's partition count).
    """
    return _offsets_json({int(r["partition"]): int(r["resume_offset"]) for r in latest.collect()}, topic, partitions)


def _offsets_json(known: dict[int, int], topic: str, partitions: list[int]) -> str:
    return json.dumps({topic: {str(p): known.get(p, -1) for p in partitions}})


def _starting_at(base: dict[str, str], offsets: str) -> dict[str, str]:
    return {k: v for k, v in base.items() if not k.startswith("starting")} | {"startingOffsets": offsets}


def resume_options(base: dict[str, str], commits: DataFrame, group_id: str, topic: str,
                   partitions: list[int]) -> dict[str, str]:
    """Kafka source options that restart a stopped consumer group from its
    latest offsets in a table of commits.

    The source wants a start for every partition of the topic, so
    ``partitions`` must name all of them, not only those with commits; the
    others start at the latest offset.  A fresh checkpoint takes these
    offsets; a restarted query keeps following its own checkpoint."""
    from tidepool.operators.offsets import resume_offsets
    return _starting_at(base, starting_offsets(resume_offsets(commits, group_id, topic), topic, partitions))


def continue_options(base: dict[str, str], commits: S.Commits, topic: str,
                     partitions: Callable[[], list[int]]) -> dict[str, str]:
    """As :func:`resume_options`, for a group that keeps its newest commits
    at hand; ``base`` if it has none on this topic."""
    known = {p: offset for t, p, offset in commits.latest()["offsets"] if t == topic}
    return _starting_at(base, _offsets_json(known, topic, partitions())) if known else base
