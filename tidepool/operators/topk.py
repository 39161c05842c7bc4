"""Exact top-k per group without sorting a whole group in one task.

Phase one ranks within ``(group, split)`` where ``split`` is a hash of a
column, keeping the best ``k`` of each split; phase two ranks the at most
``k * splits`` survivors of each group.  Every member of a group's top k is
in the top k of its split, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, group: list[str], k: int, order: list[Column],
          split_on: list[str], splits: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` by ``order`` within each ``group``.

    ``order`` must be a total order within a group (add a unique tiebreak),
    so ranks are deterministic.
    """
    split = F.pmod(F.xxhash64(*[F.col(c) for c in split_on]), F.lit(splits))
    w1 = Window.partitionBy(*group, split).orderBy(*order)
    first = (df.withColumn("__tp_r", F.row_number().over(w1))
             .where(F.col("__tp_r") <= k).drop("__tp_r"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (first.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k))
