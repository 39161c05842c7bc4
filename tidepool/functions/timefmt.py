"""Time bucketing that does not depend on the session time zone.

Spark renders ``TIMESTAMP`` values in the session zone.  Bucket names must
not change with a reader's settings, so these helpers first turn the
instant into a zone-free wall clock (``TIMESTAMP_NTZ``) in an explicit zone
and format that.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MINUTE_US = 60_000_000

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def local_wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """The wall-clock time of instant ``ts`` in ``zone`` as TIMESTAMP_NTZ."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_in_zone(ts: Column, pattern: str, zone: str = "UTC") -> Column:
    """Render instant ``ts`` with a datetime ``pattern`` in ``zone``."""
    return F.date_format(local_wall_clock(ts, zone), pattern)


def hour_bucket(ts: Column, zone: str = "UTC") -> Column:
    """Hourly folder name ``yyyy-MM-dd--HH`` of ``ts`` in ``zone``."""
    return format_in_zone(ts, "yyyy-MM-dd--HH", zone)


def floor_time(ts: Column, size_us: int) -> Column:
    """Start of the epoch-aligned interval of ``size_us`` microseconds that
    holds ``ts``; the same as a tumbling window's start."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))
