"""Topic records: one row per record, decoded lines.

A record is identified by ``(topic, partition, offset)``.  A topic dump can
hold the same record more than once (a replayed fetch); such copies are
whole-row equal, so keeping any one of them is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.functions.timefmt import MINUTE_US, floor_time
from tidepool.functions.utf8 import decode_utf8, is_wellformed_utf8

RECORD_KEY = ["topic", "partition", "offset"]

# Column with the minute of a record's timestamp, where records are dealt by it.
MINUTE = "minute"

# timestampType of a record that carries no timestamp.
NO_TIMESTAMP = -1


def distinct_records(df: DataFrame, columns: list[str] | None = None,
                     key: list[str] | None = None) -> DataFrame:
    """One row per record.

    Copies of a record are whole-row equal, so a ``distinct`` over the key
    and the kept ``columns`` is exact.  It plans as a hash aggregation that
    de-duplicates within each task before the exchange (copies cost no
    network), and filters on kept columns (a non-null value, a timestamp
    type) are pushed below it into the Parquet scan.  The exchange hashes
    the whole record, so a hot topic partition still spreads evenly.  The
    ``minute`` that records were dealt by is kept too.
    """
    key = key or RECORD_KEY
    dealt_by = [MINUTE] if MINUTE in df.columns else []
    keep = list(dict.fromkeys(key + ([c for c in df.columns if c not in key] if columns is None else columns) + dealt_by))
    return df.select(*keep).distinct()


def spread_by_text(df: DataFrame, table: DataFrame | None = None, task_bytes: int = 8 << 20) -> DataFrame:
    """Deal records to tasks that hold at most about ``task_bytes`` of values
    each.

    For records that are split into words and counted.  Spark sizes a task by
    the bytes that it reads, but there each word becomes a row, or one per
    window, and the task's counts need many times the memory of its text.
    With more text there are more tasks, not larger ones.  The values' size is
    summed up first, in a pass over that column of ``table``, the stored
    records (``df`` itself by default).  A ``distinct_records`` that follows
    keeps this partitioning.

    Stored records that are counted by time (see ``timed``) are dealt by the
    minute of their timestamp, which becomes the column ``minute``.  Counts
    grouped by it need no further exchange.  As a task then holds them twice,
    before and after they are merged, it gets a quarter of the text.

    A minute that would fill half a task alone is split: tasks get ranges of
    time with equally many records.  Counts are exchanged then, but most of a
    window's words have met before.  Other records, and those that mostly come
    from a single minute, are dealt by their key.
    """
    length = F.octet_length("value")
    if table is None and {"timestamp", "timestampType"} <= set(df.columns):
        df = df.withColumn(MINUTE, floor_time(F.col("timestamp"), MINUTE_US))
        minutes = timed(df).groupBy(MINUTE).agg(F.sum(length).alias("size"))
        size, busiest = (n or 0 for n in minutes.agg(F.sum("size"), F.max("size")).first())
        tasks = _tasks(df, size, task_bytes // 4)
        if busiest <= task_bytes // 2:
            return df.repartition(tasks, MINUTE)
        if busiest <= size // 2:
            return df.repartitionByRange(tasks, MINUTE, *RECORD_KEY)
    else:
        size = (df if table is None else table).agg(F.sum(length)).first()[0] or 0
    return df.repartition(_tasks(df, size, task_bytes), *RECORD_KEY)


def _tasks(df: DataFrame, size: int, task_bytes: int) -> int:
    return max(-(-size // task_bytes), df.sparkSession.sparkContext.defaultParallelism)


def decoded_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the value decoded as UTF-8 (invalid sequences become U+FFFD)."""
    return df.withColumn(line_col, decode_utf8(F.col("value")))


def timed(df: DataFrame) -> DataFrame:
    """Drop records that carry no timestamp (``timestampType == -1``)."""
    return df.where(F.col("timestampType") != NO_TIMESTAMP)


def decode_status(value_col: str = "value"):
    """``tombstone``, ``invalid_utf8`` or ``ok`` for a record value."""
    v = F.col(value_col)
    return (F.when(v.isNull(), F.lit("tombstone"))
            .when(~is_wellformed_utf8(v), F.lit("invalid_utf8"))
            .otherwise(F.lit("ok")))
