"""Word count jobs over the line topic and the socket lines."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tidepool.functions.text import render_compact, render_named, split_whitespace
from tidepool.functions import reports as R
from tidepool.functions.timefmt import MINUTE_US, floor_time
from tidepool.operators.records import MINUTE, NO_TIMESTAMP, spread_by_text, timed
from tidepool.operators.sessions import slice_sessions
from tidepool.operators.tokens import explode_tokens
from tidepool.operators.topk import top_k
from tidepool.operators.watermarks import with_latest_seen
from tidepool.operators.windows import windowed_counts
from tidepool.plans.inputs import LINE_TOPIC_TABLE, line_records, report_records, timed_line_records
from tidepool.sources.tables import read_table

HOUR_US = 3_600_000_000


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line-topic record, with its position."""
    recs = line_records(spark, tables_dir, ["value"])
    return (explode_tokens(recs, keep=["partition", "offset"], with_pos=True, token_col="token")
            .select("partition", "offset", "pos", "token"))


def _tokens(spark: SparkSession, tables_dir: str, timed_only: bool = False) -> DataFrame:
    recs = timed_line_records(spark, tables_dir) if timed_only else line_records(spark, tables_dir, ["value"], to_count=True)
    keep = ["timestamp", MINUTE] if timed_only else []
    return explode_tokens(recs, keep=keep)


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs over the whole line topic."""
    return _tokens(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _nfc_lower_udf():
    # Built per call, so the function travels to Python workers by value and
    # workers need not import this package.
    @F.pandas_udf(T.StringType())
    def nfc_lower(words: pd.Series) -> pd.Series:
        return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w).lower())
    return nfc_lower


def normalized_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals with case and Unicode composition ignored.

    Exact totals are computed first, so the Python normaliser runs once per
    distinct word (Arrow-batched), not once per token.
    """
    _nfc_lower = _nfc_lower_udf()
    exact = word_totals(spark, tables_dir)
    return (exact.withColumn("word", _nfc_lower(F.col("word")))
            .groupBy("word").agg(F.sum("count").cast("long").alias("count")))


def topic_word_count_2s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in 2 s tumbling windows of record time, as compact messages."""
    counts = windowed_counts(_tokens(spark, tables_dir, True), "timestamp", "word", 2, minute_col=MINUTE)
    return counts.withColumn("message", render_compact("word", "count"))


def topic_word_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in 2 s windows sliding every second, as named messages."""
    counts = windowed_counts(_tokens(spark, tables_dir, True), "timestamp", "word", 2, 1, minute_col=MINUTE)
    return counts.withColumn("message", render_named("word", "count"))


def socket_word_count_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in 5 s tumbling windows of socket arrival time."""
    lines = read_table(spark, tables_dir, "socket_lines")
    toks = explode_tokens(lines, line_col="value", keep=["timestamp"])
    counts = windowed_counts(toks, "timestamp", "word", 5)
    return counts.withColumn("rendered", render_compact("word", "count"))


def _minute_counts(spark: SparkSession, tables_dir: str, in_place: bool = False) -> DataFrame:
    """How often each word occurs per minute; if ``in_place``, counted where
    the minute's lines are.  Ranking or folding the counts in that same task
    would add to its memory, so jobs that do this exchange them first."""
    minute = F.col(MINUTE) if in_place else floor_time(F.col("timestamp"), MINUTE_US)
    toks = _tokens(spark, tables_dir, True).withColumn("window_start", minute)
    return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_window(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each minute (ties by word)."""
    ranked = top_k(_minute_counts(spark, tables_dir), ["window_start"], k,
                   [F.col("count").desc(), F.col("word").asc()], ["word"])
    return ranked.select("window_start", "rank", "word", "count")


def distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens and distinct words per minute of record time."""
    recs = timed_line_records(spark, tables_dir)
    rows = recs.select(floor_time(F.col("timestamp"), MINUTE_US).alias("window_start"),
                       F.col("value").isNotNull().alias("has_value"),
                       F.posexplode_outer(split_whitespace(F.col("line"))).alias("pos", "word"))
    return rows.groupBy("window_start").agg(
        F.count_if(F.col("has_value") & (F.col("pos").isNull() | (F.col("pos") == 0))).alias("lines"),
        F.count("pos").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"))


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact tokens and a HyperLogLog++ estimate of distinct words per minute.

    ``rsd`` 0.01 keeps the estimate well within 10% of the true count; the
    sketch merges partially per task, so no minute's words meet in one place.
    """
    toks = _tokens(spark, tables_dir, True).withColumn("window_start", floor_time(F.col("timestamp"), MINUTE_US))
    return toks.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct"))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of an hour's tokens.

    Counts come from a partial (map-side) aggregation by hour and word, so
    each task sends one row per hour and word it saw; the reported counts
    are exact, which meets any error bound.
    """
    toks = _tokens(spark, tables_dir, True).withColumn("hour_start", floor_time(F.col("timestamp"), HOUR_US))
    counts = toks.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("hour_start").agg(F.sum("est_count").alias("n"))
    return (counts.join(totals, "hour_start")
            .where(F.col("est_count") >= F.lit(share) * F.col("n"))
            .select("hour_start", "word", "est_count"))


def word_burst_detection(spark: SparkSession, tables_dir: str, factor: int = 5,
                         min_count: int = 20) -> DataFrame:
    """Words whose minute count is at least ``min_count`` and ``factor``
    times the previous minute's.

    Minutes are counted where their lines are.  The counts are exchanged once,
    by word, and there each looks up the minute before.  A word has at most one
    count per minute, however frequent it is.
    """
    seconds = F.unix_seconds("window_start")
    minute_before = Window.partitionBy("word").orderBy(seconds).rangeBetween(-60, -60)
    counts = _minute_counts(spark, tables_dir, in_place=True).withColumn(
        "prev_count", F.coalesce(F.sum("count").over(minute_before), F.lit(0)))
    return (counts.where((F.col("count") >= min_count) & (F.col("count") >= factor * F.col("prev_count")))
            .select("window_start", "word", "count", "prev_count"))


def word_ewma_trend(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted per-minute count of each word over the data's span.

    With e_f = x_f at the word's first minute f and e_t = alpha*x_t + (1-alpha)*e_(t-1),
    a word's level only rises in minutes where it occurs and decays by
    (1-alpha) per minute between them.  So each word needs only its active
    minutes, folded in order; their number is bounded by the minutes in the
    data, not by its volume.
    """
    counts = _minute_counts(spark, tables_dir).withColumn(
        "m", (F.unix_micros("window_start") / MINUTE_US).cast("long"))
    # The last minute with a token, as a scalar subquery over the same minute
    # counts (Spark reuses their shuffle for it).
    last_minute = counts.agg(F.max("m").alias("M"))
    keep = 1.0 - alpha
    per_word = counts.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct(F.col("m"), F.col("count").cast("double").alias("x")))).alias("xs"))
    init = F.struct(F.lit(None).cast("double").alias("e"), F.lit(None).cast("long").alias("last"),
                    F.lit(None).cast("double").alias("peak"), F.lit(None).cast("long").alias("first"))

    def step(acc, x):
        e = F.pow(F.lit(keep), (x["m"] - acc["last"]).cast("double")) * acc["e"] + F.lit(alpha) * x["x"]
        return F.when(acc["e"].isNull(), F.struct(x["x"].alias("e"), x["m"].alias("last"),
                                                  x["x"].alias("peak"), x["m"].alias("first"))) \
            .otherwise(F.struct(e.alias("e"), x["m"].alias("last"),
                                F.greatest(acc["peak"], e).alias("peak"), acc["first"].alias("first")))

    folded = per_word.select("word", F.aggregate("xs", init, step).alias("s"))
    final = F.pow(F.lit(keep), (last_minute.scalar() - F.col("s.last")).cast("double")) * F.col("s.e")
    return folded.select("word", F.timestamp_micros(F.col("s.first") * MINUTE_US).alias("first_minute"),
                         final.alias("ewma"), F.col("s.peak").alias("peak"))


def socket_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 30) -> DataFrame:
    """Typing sessions of the socket input, split by more than ``gap_s`` of silence."""
    lines = read_table(spark, tables_dir, "socket_lines")
    sessions = slice_sessions(lines, [], "timestamp", gap_s,
                              {"tokens": F.sum(F.size(split_whitespace(F.col("value"))))})
    return sessions.select("session_start", "session_end", F.col("rows").alias("lines"), "tokens")


def report_note_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the free-text note field (index 4) of the reports."""
    recs = report_records(spark, tables_dir, ["value"])
    notes = recs.select(R.cleaned_field(F.col("line"), 4).alias("note"))
    return explode_tokens(notes, line_col="note").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _arrived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line records with a timestamp, and the greatest timestamp that the
    stream had seen when each one arrived.  A record that the broker's log
    lacks arrived at its own timestamp."""
    arrivals = (read_table(spark, tables_dir, "record_arrivals").where("topic = 'lines.raw'")
                .groupBy("partition", "offset").agg(F.min("arrived_at").alias("arrived_at")))
    records = line_records(spark, tables_dir).transform(timed).join(arrivals, ["partition", "offset"], "left")
    return with_latest_seen(records.withColumn("arrived_at", F.coalesce("arrived_at", "timestamp")))


def event_time_word_count(spark: SparkSession, tables_dir: str, size_s: int = 2,
                          delay_s: int = 10) -> DataFrame:
    """Word counts in event-time windows with a watermark, replayed in the
    order of arrival.

    A record arrives after its window closed when the window ends at or
    before the watermark it meets: the greatest record time that the stream
    saw earlier, in any partition, minus ``delay_s``.  Such records are
    dropped, as the stream job drops them.  Output: window_start, window_end,
    word, count, dropped_late (tokens of late records in that window and word).
    """
    win_us = size_s * 1_000_000
    start = floor_time(F.col("timestamp"), win_us)
    watermark = F.unix_micros("latest_seen") - delay_s * 1_000_000
    flagged = _arrived_lines(spark, tables_dir).withColumn("window_start", start).withColumn(
        "late", F.coalesce(F.unix_micros("window_start") + win_us <= watermark, F.lit(False)))
    flagged = spread_by_text(flagged, read_table(spark, tables_dir, LINE_TOPIC_TABLE))
    toks = explode_tokens(flagged, keep=["window_start", "late"])
    out = toks.groupBy("window_start", "word").agg(
        F.count_if(~F.col("late")).alias("count"), F.count_if(F.col("late")).alias("dropped_late"))
    return out.select("window_start",
                      F.timestamp_micros(F.unix_micros("window_start") + win_us).alias("window_end"),
                      "word", "count", "dropped_late")


def late_lines(spark: SparkSession, tables_dir: str, size_s: int = 2) -> DataFrame:
    """Lines that arrived after the stream had passed the end of their
    window.  A watermark delay longer than ``latest_seen - window_end`` would
    keep a line; ``tokens`` tells what dropping it costs."""
    win_us = size_s * 1_000_000
    end = F.timestamp_micros(F.unix_micros(floor_time(F.col("timestamp"), win_us)) + win_us)
    return _arrived_lines(spark, tables_dir).withColumn("window_end", end).where(F.col("window_end") <= F.col("latest_seen")).select(
        "partition", "offset", "window_end", "latest_seen",
        F.coalesce(F.size(split_whitespace(F.col("line"))), F.lit(0)).cast("long").alias("tokens"))


def word_count_restart(spark: SparkSession, tables_dir: str, group_id: str = "wordcount-2s",
                       topic: str = "lines.raw", size_s: int = 2, delay_s: int = 10) -> DataFrame:
    """Finish the windows a stopped windowed word count left open.

    The stopped run had consumed every record below its group's latest
    committed offset per partition (the saved state); a restart reads the
    records from there on.  At the stop, the watermark stood ``delay_s``
    behind the newest record time consumed, so every window ending after it
    was still open, holding partial counts.  Result, for each such window
    that holds saved counts and each word in it: window_start, window_end,
    word, saved_count (tokens counted before the stop) and count (final,
    after the restart's records are added).  Partitions without a commit are
    not resumed and contribute nothing.
    """
    from tidepool.operators import offsets as O
    resume = O.resume_offsets(read_table(spark, tables_dir, "offset_commits"), group_id, topic)
    recs = timed_line_records(spark, tables_dir).join(resume, "partition")
    recs = recs.withColumn("saved", F.col("offset") < F.col("resume_offset"))
    # Newest record time consumed before the stop, from a pruned raw scan
    # (copies do not change a maximum).
    raw = (read_table(spark, tables_dir, "line_messages").where(F.col("timestampType") != NO_TIMESTAMP)
           .select("partition", "offset", "timestamp"))
    stop = O.from_resume(raw, resume, before=True).agg(F.max("timestamp").alias("t")).scalar()
    win_us = size_s * 1_000_000
    start = floor_time(F.col("timestamp"), win_us)
    open_recs = recs.withColumn("window_start", start).where(
        F.unix_micros("window_start") + win_us > F.unix_micros(stop) - delay_s * 1_000_000)
    toks = explode_tokens(open_recs, keep=["window_start", "saved"])
    counts = toks.groupBy("window_start", "word").agg(F.count_if("saved").alias("saved_count"),
                                                      F.count(F.lit(1)).alias("count"))
    with_state = counts.groupBy("window_start").agg(F.sum("saved_count").alias("s")).where("s > 0").select("window_start")
    return (counts.join(with_state, "window_start", "left_semi")
            .select("window_start", F.timestamp_micros(F.unix_micros("window_start") + win_us).alias("window_end"),
                    "word", "saved_count", "count"))
