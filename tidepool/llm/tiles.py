"""Stated queries against all rows, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.arrays import whole_runs

#: Most tasks that the tiles are spread over.
TASKS = 10_000


def pieces(rows: int, size: int) -> int:
    """How many pieces of about ``size`` hold ``rows``; one at least."""
    return max(1, -(-rows // size))


def piece_of(ident: str, count: int, seed: int) -> Column:
    """The piece, from 0 on, that a row is dealt to by its id."""
    return F.pmod(F.xxhash64(F.col(ident), F.lit(seed)), F.lit(count)).cast("int")


def tiles(stored: DataFrame, parts: int, asked: DataFrame, blocks: int, order: list[str]) -> DataFrame:
    """Let every row of ``asked`` meet every row of ``stored``.

    ``stored`` has a column ``part`` below ``parts``, ``asked`` a column
    ``block`` below ``blocks``; each pair of a part and a block is a tile.
    The result has the columns of both (null where a side lacks one),
    ``tile`` and ``asks``, which marks the rows of ``asked``.  A tile lies in
    one partition, sorted by ``order``.
    """
    number = F.col("part") * F.lit(blocks).cast("long") + F.col("block")
    both = stored.withColumn("asks", F.lit(False)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .unionByName(asked.withColumn("asks", F.lit(True)).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), allowMissingColumns=True)
    tasks = min(parts * blocks, TASKS)
    return both.withColumn("tile", number).drop("part", "block") \
        .repartitionById(tasks, (F.col("tile") % tasks).cast("int")).sortWithinPartitions("tile", *order)


def each_run(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys in sorted batches, one by one."""
    for table in whole_runs(batches, keys):
        edge = np.zeros(table.num_rows, bool)
        for k in keys:
            values = table.column(k).to_numpy()
            edge[1:] |= values[1:] != values[:-1]
        starts = np.append(0, np.flatnonzero(edge))
        for start, stop in zip(starts, np.append(starts[1:], table.num_rows)):
            yield table.slice(start, stop - start)
