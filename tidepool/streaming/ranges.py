"""Sets of topic offsets, kept as ranges.

A sink that notes which offsets it has taken can take any batch again, from
any checkpoint, and add only what is new.  What counts is the span that a
batch consumed: a topic source delivers each partition in order, so records
that were skipped, and offsets that don't exist, leave no holes, and a
partition has one range for each time that reading jumped ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

RANGES_SCHEMA = "topic string, partition int, first long, last long"

#: Topic, partition, first and last offset.
Span = tuple[str, int, int, int]


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Join ranges (``first``, ``last``) that overlap or touch, per key."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= before + 1, 0).otherwise(1)
    return (ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
            .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def offset_ranges(records: DataFrame, keys: list[str]) -> DataFrame:
    """The offsets of ``records`` as ranges; a hole parts two ranges."""
    return merge_ranges(records.select(*keys, F.col("offset").alias("first"), F.col("offset").alias("last")), keys)


def outside(records: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The records whose offset no range holds."""
    r = ranges.alias("r")
    same = [F.col(f"b.{k}") == F.col(f"r.{k}") for k in keys]
    return records.alias("b").join(r, [*same, F.col("b.offset").between(F.col("r.first"), F.col("r.last"))], "left_anti")


class Spans:
    """What one stream consumes, batch by batch.

    Between two batches in a row nothing was left out, so the second one's
    span starts where the first one's ended.  With ``ordered=False``, for
    replays of files in any order, only the offsets that were seen count.
    """

    def __init__(self, ordered: bool = True):
        self.ordered, self.batch, self.ends = ordered, None, {}

    def of(self, records: DataFrame, batch_id: int) -> list[Span]:
        """The spans of a batch: one for each partition of its topics."""
        if self.ordered:
            found = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        else:
            found = offset_ranges(records, ["topic", "partition"])
        spans = [(r.topic, r.partition, r.first, r.last) for r in found.select("topic", "partition", "first", "last").collect()]
        if not self.ordered or self.batch is None or batch_id != self.batch + 1:
            return spans
        return [(t, p, min(first, self.ends.get((t, p), first) + 1), last) for t, p, first, last in spans]

    def done(self, spans: list[Span], batch_id: int) -> None:
        """Note that a batch is safe."""
        if self.batch is None or batch_id != self.batch + 1:
            self.ends = {}
        self.batch = batch_id
        self.ends |= {(t, p): last for t, p, _, last in spans}


class Held:
    """The offsets that an output has taken."""

    def __init__(self, ranges: list[Span] | None = None):
        self.ranges = sorted(tuple(r) for r in ranges or [])

    def touches(self, spans: list[Span]) -> bool:
        """Whether some offset of ``spans`` was taken before."""
        return any(t == u and p == q and first <= b and a <= last for t, p, first, last in spans for u, q, a, b in self.ranges)

    def new(self, records: DataFrame, spans: list[Span]) -> DataFrame:
        """The records of a batch that were not taken before."""
        return outside(records, self.frame(records.sparkSession), ["topic", "partition"]) if self.touches(spans) else records

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.ranges, RANGES_SCHEMA)

    def add(self, spans: list[Span]) -> "Held":
        """These offsets and ``spans``, with ranges joined that touch."""
        merged: list[Span] = []
        for t, p, first, last in sorted([*self.ranges, *map(tuple, spans)]):
            if merged and merged[-1][:2] == (t, p) and first <= merged[-1][3] + 1:
                merged[-1] = (t, p, merged[-1][2], max(last, merged[-1][3]))
            else:
                merged.append((t, p, first, last))
        return Held(merged)
