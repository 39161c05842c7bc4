"""Column expressions.  Each function maps Columns to a Column and stays
inside Spark's JVM-side expression engine, so it works in batch and in
streaming plans and keeps whole-stage code generation intact."""

from tidepool.functions.utf8 import decode_utf8, is_wellformed_utf8, encode_utf8
from tidepool.functions.text import ASCII_WHITESPACE, split_whitespace, render_compact, render_named
from tidepool.functions.reports import (
    split_fields, strip_label, label_of, clean_separated, clean_terminated,
    clean_fields, epoch_millis_field, event_date_bucket, INVALID_BUCKET,
)
from tidepool.functions.timefmt import local_wall_clock, format_in_zone, hour_bucket, floor_time

__all__ = [
    "decode_utf8", "is_wellformed_utf8", "encode_utf8",
    "ASCII_WHITESPACE", "split_whitespace", "render_compact", "render_named",
    "split_fields", "strip_label", "label_of", "clean_separated", "clean_terminated",
    "clean_fields", "epoch_millis_field", "event_date_bucket", "INVALID_BUCKET",
    "local_wall_clock", "format_in_zone", "hour_bucket", "floor_time",
]
