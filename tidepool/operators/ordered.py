"""Look-back to the previous row in a key's order, without hot partitions.

A plain ``lag()`` over ``Window.partitionBy(key)`` sorts every row of a key
in one task.  When one topic partition, station or report holds a large
share of the data, that task is the whole job.  ``with_previous`` instead
windows over ``(key, bucket)`` where ``bucket`` is a monotone function of
the order (an offset range, a time slice) chosen so a bucket stays small,
then carries each bucket's last row into the next non-empty bucket using
one summary row per bucket.  The result equals ``lag()`` over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_B = "__tp_bucket"
_PREV = "__tp_prev"
_LAST = "__tp_last"
_IN = "__tp_in"


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``order + carry``: the values of
    the row just before, in ``order`` within ``keys`` (null for the first).

    ``order`` must be a total, non-null order within a key; ``bucket`` must
    not decrease along it.  ``keys`` must be non-null.
    """
    cols = list(dict.fromkeys(order + carry))
    rec = F.struct(*[F.col(c) for c in cols])
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c) for c in order])
    d = d.withColumn(_PREV, F.lag(rec).over(w))
    # Last row of every (key, bucket): the greatest record by order, reduced
    # per task before its (small) shuffle.
    last = d.groupBy(*keys, _B).agg(F.max(rec).alias(_LAST))
    ws = Window.partitionBy(*keys).orderBy(_B)
    carry_in = last.select(*keys, _B, F.lag(_LAST).over(ws).alias(_IN))
    out = d.join(carry_in, on=keys + [_B], how="left")
    prev = F.coalesce(F.col(_PREV), F.col(_IN))
    return (out.withColumns({f"{prefix}{c}": prev[c] for c in cols})
            .drop(_B, _PREV, _IN))


def offset_bucket(offset: str = "offset", width: int = 1 << 20) -> Column:
    """Bucket of offsets: at most ``width`` distinct offsets per bucket."""
    o = F.col(offset)
    return ((o - F.pmod(o, F.lit(width))) / F.lit(width)).cast("long")


def time_bucket(ts: str, width_s: int) -> Column:
    """Bucket of a timestamp column: epoch-aligned slices of ``width_s``."""
    us = F.unix_micros(F.col(ts))
    size = width_s * 1_000_000
    return ((us - F.pmod(us, F.lit(size))) / F.lit(size)).cast("long")
