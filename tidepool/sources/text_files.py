"""Text files of bounded size, few in each folder.

Lines are brought together by folder.  Adaptive execution then evens out the
tasks: it splits a large folder among several and gives small ones to one.
Each task counts the bytes that it puts into a file and starts the next one
before the bound is passed, so a long line affects no file but its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Largest text file, in bytes, unless a single line is longer.
MAX_FILE_BYTES = 128 * 1024 * 1024


def write_lines(lines: DataFrame, path: str, max_bytes: int = MAX_FILE_BYTES) -> None:
    """Write ``lines`` (value, bucket) to ``path/bucket=<bucket>/part=<n>/``.

    Without a column ``bucket`` the files are in ``path/part=<n>/``.  ``path``
    must not exist yet.  A null value is an empty line.
    """
    folders = [c for c in lines.columns if c == "bucket"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str | None, tuple[int, int]] = {}
        for batch in batches:
            sizes = pc.add(pc.binary_length(batch.column("value")), 1).to_pylist()
            buckets = batch.column("bucket").to_pylist() if folders else [None] * len(sizes)
            parts = []
            for bucket, size in zip(buckets, sizes):
                part, used = files.get(bucket, (0, 0))
                if used and used + size > max_bytes:
                    part, used = part + 1, 0
                files[bucket] = part, used + size
                parts.append(part)
            yield pa.record_batch([*batch.columns, pa.array(parts, pa.int32())], [*batch.schema.names, "part"])

    rows = lines.select(F.coalesce("value", F.lit("")).alias("value"), *folders)
    if folders:
        rows = rows.hint("rebalance", "bucket")
    rows.mapInArrow(number, "value string, " + "bucket string, " * len(folders) + "part int") \
        .write.partitionBy(*folders, "part").text(path)
