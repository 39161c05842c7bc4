"""Reusable DataFrame operators.  Each takes and returns DataFrames and
works on batch inputs; the stateless ones also work on streams.

* ``records`` -- one row per topic record, decoding, decode status.
* ``tokens`` -- lines to token rows.
* ``windows`` -- counts per tumbling or sliding window and key.
* ``ordered`` -- the previous row in a key's order, in bounded buckets.
* ``sessions`` -- gap sessions stitched from per-slice summaries.
* ``topk`` -- exact top-k per group in two phases.
* ``watermarks`` -- the watermark each replayed record meets.
* ``offsets`` -- latest commits, resume points, lag and rewinds.
* ``models`` -- station volume/failure scores and station clusters.
* ``udfs`` -- user map and flat map (JVM columns or Arrow-batched Python).
"""
