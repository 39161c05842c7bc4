"""Event-time watermarks over a replayed topic.

A stream's watermark is the greatest event time seen so far minus an
allowed delay.  A stream has one watermark, so what a record meets depends
on the records of all partitions that arrived before it (``with_latest_seen``);
``with_watermark_before`` is for a single partition read by its offsets.
Running maxima are computed per time slice or offset bucket and carried on
from one summary row each, so no task sorts a whole stream or partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidepool.operators.ordered import offset_bucket, time_bucket


def with_watermark_before(records: DataFrame, delay_s: float, time_col: str = "timestamp",
                          width: int = 1 << 20) -> DataFrame:
    """Add ``watermark``: max ``time_col`` over earlier offsets of the same
    partition, minus ``delay_s`` (null for a partition's first record)."""
    b = "__tp_wb"
    d = records.withColumn(b, offset_bucket("offset", width))
    w = (Window.partitionBy("topic", "partition", b).orderBy("offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("__tp_local", F.max(time_col).over(w))
    per_bucket = d.groupBy("topic", "partition", b).agg(F.max(time_col).alias("__tp_bmax"))
    wb = Window.partitionBy("topic", "partition").orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("topic", "partition", b, F.max("__tp_bmax").over(wb).alias("__tp_carry"))
    d = d.join(carry, ["topic", "partition", b], "left")
    seen = F.greatest(F.col("__tp_local"), F.col("__tp_carry"))
    delay_us = int(delay_s * 1_000_000)
    return (d.withColumn("watermark", F.timestamp_micros(F.unix_micros(seen) - delay_us))
            .drop(b, "__tp_local", "__tp_carry"))


def with_latest_seen(records: DataFrame, arrival: str = "arrived_at", time_col: str = "timestamp", slice_s: int = 10) -> DataFrame:
    """Add ``latest_seen``: the greatest ``time_col`` among all records that
    arrived strictly earlier (null for the first ones).

    ``arrival`` must not be null.  The order of records that arrive at the
    same time doesn't matter.  One summary row for each ``slice_s`` seconds
    is ordered in a single task.
    """
    cut = records.withColumns({"__slice": time_bucket(arrival, slice_s), "__at": F.unix_micros(arrival)})
    inside = Window.partitionBy("__slice").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    slices = cut.groupBy("__slice").agg(F.max(time_col).alias("__most"))
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("__slice", F.max("__most").over(before).alias("__carried"))
    return (cut.withColumn("__inside", F.max(time_col).over(inside)).join(carried, "__slice")
            .withColumn("latest_seen", F.greatest("__inside", "__carried"))
            .drop("__slice", "__at", "__inside", "__carried"))
