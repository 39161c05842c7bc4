"""Keyed sums over time windows.

Windows are epoch-aligned and half-open ``[start, end)``.  A tumbling
window has ``slide == size``; a sliding window counts each row in
``size / slide`` windows.  The aggregation is partial before the shuffle
(per-task hash aggregation), so a very frequent word costs one row per
task and window, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.functions.timefmt import MINUTE_US, floor_time


def _duration(seconds: float) -> str:
    ms = int(round(seconds * 1000))
    return f"{ms} milliseconds"


def windowed_counts(df: DataFrame, time_col: str, key_col: str, size_s: float,
                    slide_s: float | None = None, count_col: str = "count",
                    weight_col: str | None = None, minute_col: str | None = None) -> DataFrame:
    """Count (or sum ``weight_col``) per window and key.

    Returns ``window_start, window_end, <key>, <count>``.  Works on batch
    DataFrames and, after ``withWatermark(time_col, ...)``, on streams in
    append mode, where each window is emitted once when it closes.

    ``minute_col`` names the minute of ``time_col`` in a batch that is
    partitioned by it.  Windows within a minute are then counted where their
    rows are, and only those that reach into the next minute need an exchange.
    The slide must divide the size and a minute.
    """
    slide_s = slide_s or size_s
    agg = (F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)).cast("long").alias(count_col)
    if minute_col is not None:
        size_us, slide_us = round(size_s * 1_000_000), round(slide_s * 1_000_000)
        counts = _counts_by_minute(df, time_col, key_col, size_us, slide_us, agg, minute_col)
        return counts.select(F.timestamp_micros("window_start").alias("window_start"),
                             F.timestamp_micros(F.col("window_start") + size_us).alias("window_end"),
                             key_col, count_col)
    if slide_s == size_s:
        w = F.window(F.col(time_col), _duration(size_s))
    else:
        w = F.window(F.col(time_col), _duration(size_s), _duration(slide_s))
    return (df.groupBy(w.alias("w"), F.col(key_col))
            .agg(agg)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    key_col, count_col))


def _counts_by_minute(df: DataFrame, time_col: str, key_col: str, size_us: int, slide_us: int,
                      agg: Column, minute_col: str) -> DataFrame:
    """Counts per key and ``window_start`` in microseconds."""
    # Spark plans sliding F.window as an Expand, which loses the partitioning;
    # exploded starts keep it.
    latest = F.unix_micros(floor_time(F.col(time_col), slide_us))
    starts = F.array(*[latest - back for back in range(0, size_us, slide_us)])
    rows = df.where(F.col(time_col).isNotNull()).withColumn("window_start", F.explode(starts))
    if size_us == slide_us:
        return rows.groupBy(minute_col, "window_start", key_col).agg(agg)
    crosses = F.pmod("window_start", F.lit(MINUTE_US)) > MINUTE_US - size_us
    within = rows.where(~crosses).groupBy(minute_col, "window_start", key_col).agg(agg)
    # Only rows this close to a minute's edge are read again.
    overlap, since = size_us - slide_us, F.unix_micros(time_col) - F.unix_micros(minute_col)
    at_edge = (since < overlap) | (since >= MINUTE_US - overlap)
    across = rows.where(at_edge & crosses).groupBy("window_start", key_col).agg(agg)
    return within.drop(minute_col).unionByName(across)
