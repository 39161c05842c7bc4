"""Gap sessions: maximal runs in which each row follows the previous one
by at most ``gap``.

Rows are first summarised per ``(key, slice)`` where slices are
epoch-aligned and ``gap`` wide.  Two rows in one slice are less than
``gap`` apart, so a slice never splits a session; this step is a plain
partial aggregation and spreads a hot key over all tasks.  Sessions are
then stitched from the slice summaries: a slice starts a new session when
its first time is more than ``gap`` after the previous non-empty slice's
last time.  A key has at most (time span / gap) slices, so the stitching
window stays small however many rows the key holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_SLICE = "__tp_slice"


def _slice(ts: Column, gap_s: int) -> Column:
    us = F.unix_micros(ts)
    size = gap_s * 1_000_000
    return ((us - F.pmod(us, F.lit(size))) / F.lit(size)).cast("long")


def slice_sessions(df: DataFrame, keys: list[str], time_col: str, gap_s: int,
                   sums: dict[str, Column] | None = None, distinct: str | None = None) -> DataFrame:
    """Sessions of ``df`` per ``keys``.

    Returns ``keys, session_start, session_end`` (last time + gap),
    ``rows``, one column per entry of ``sums`` (an aggregate over rows,
    summed over the session) and, when ``distinct`` names a column,
    ``distinct_<column>``: its distinct non-null values in the session.

    Rows are reduced once, per (key, slice[, distinct value]); both the
    session bounds and the distinct counts come from that one aggregate.
    """
    sums = sums or {}
    t = F.col(time_col)
    base = df.withColumn(_SLICE, _slice(t, gap_s))
    group = [*keys, _SLICE] + ([distinct] if distinct else [])
    per = base.groupBy(*group).agg(F.min(t).alias("first"), F.max(t).alias("last"),
                                   F.count(F.lit(1)).alias("rows"),
                                   *[agg.alias(name) for name, agg in sums.items()])
    per_slice = per.groupBy(*keys, _SLICE).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    w = Window.partitionBy(*keys).orderBy(_SLICE)
    prev_last = F.lag("last").over(w)
    gap_us = gap_s * 1_000_000
    starts = F.when(prev_last.isNull() |
                    (F.unix_micros(F.col("first")) - F.unix_micros(prev_last) > gap_us), 1).otherwise(0)
    slice_map = (per_slice.withColumn("__tp_new", starts)
                 .select(*keys, _SLICE, F.sum("__tp_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
                         .alias("__tp_sid")))
    # The final aggregation reads every column of ``per``, so both uses of it
    # share one shuffle; the small slice map is broadcast when it is small.
    aggs = [F.min("first").alias("session_start"),
            (F.max("last") + F.make_dt_interval(secs=F.lit(gap_s))).alias("session_end"),
            F.sum("rows").cast("long").alias("rows"),
            *[F.sum(name).cast("long").alias(name) for name in sums]]
    if distinct:
        aggs.append(F.count_distinct(distinct).alias(f"distinct_{distinct}"))
    return (per.join(slice_map, [*keys, _SLICE]).groupBy(*keys, "__tp_sid").agg(*aggs)
            .drop("__tp_sid"))
