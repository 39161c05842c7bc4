"""Tables of vectors: which rows count, and their numbers in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def one_per_id(vectors: DataFrame, *fields: str) -> DataFrame:
    """``vec_id, *fields, embedding, size`` of the rows that hold a vector.

    Leaves out rows where vec_id or a field is null, or where the vector is
    null, empty, or holds a null or non-finite component.  Of rows that
    repeat a vec_id the smallest by fields and vector stays.  ``size`` is the
    dimension.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size("embedding") > 0)
    for c in ("vec_id", *fields):
        fine &= F.col(c).isNotNull()
    return vectors.where(fine).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(*fields, "embedding")).alias("row")).select("vec_id", "row.*", F.size("row.embedding").alias("size"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one dimension as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
