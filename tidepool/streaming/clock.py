"""Processing-time windows that close on an idle stream.

A streaming aggregation in append mode emits a window once the watermark
passes its end, and the watermark moves only when rows arrive.  For
processing-time windows the input may fall silent, leaving the last window
open.  ``with_idle_clock`` unions a ``rate`` stream of heartbeat rows whose
line is null and whose time is the micro-batch time: they advance the
watermark but produce no tokens, because tokenizing a null line gives no
rows.  The heartbeat rows must not be filtered out before the aggregation;
the filter would be pushed below the watermark and stop it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def processing_time(lines: DataFrame, line_col: str = "value", time_col: str = "ts") -> DataFrame:
    """Stamp each line with the micro-batch time as ``time_col``."""
    return lines.select(F.col(line_col).cast("string").alias(line_col), F.current_timestamp().alias(time_col))


def with_idle_clock(lines: DataFrame, spark: SparkSession, line_col: str = "value", time_col: str = "ts",
                    rows_per_second: int = 1) -> DataFrame:
    """Union heartbeat rows (null line, micro-batch time) into ``lines``."""
    beats = (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
             .select(F.lit(None).cast("string").alias(line_col), F.current_timestamp().alias(time_col)))
    return lines.select(F.col(line_col).cast("string").alias(line_col), F.col(time_col)).unionByName(beats)
