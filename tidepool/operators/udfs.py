"""User transforms: one row in and one row out (map), or one row in and
any number out (flat map).

The preferred form is a ``Column -> Column`` function built from Spark
expressions; it stays in the JVM and in generated code.  For logic that
Spark's functions cannot express, a plain Python function is wrapped as an
Arrow-batched UDF, so rows cross to Python in columnar batches, never one
at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T


def user_map(df: DataFrame, fn: Callable, input_col: str, output_col: str,
             python: bool = False, return_type: T.DataType | None = None) -> DataFrame:
    """Add ``output_col = fn(input_col)``.

    With ``python=False`` (default) ``fn`` maps a Column to a Column.  With
    ``python=True`` ``fn`` maps one Python value to one value of
    ``return_type`` (default string), applied over Arrow batches.
    """
    if not python:
        return df.withColumn(output_col, fn(F.col(input_col)))
    rtype = return_type or T.StringType()

    @F.pandas_udf(rtype)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return df.withColumn(output_col, apply(F.col(input_col)))


def user_flat_map(df: DataFrame, fn: Callable, input_col: str, output_col: str,
                  python: bool = False, element_type: T.DataType | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """One output row per element of ``fn(input_col)``.

    With ``python=False`` ``fn`` maps a Column to an array Column, which is
    exploded.  With ``python=True`` ``fn`` maps one Python value to an
    iterable of ``element_type`` (default string) values, evaluated over
    Arrow batches and exploded in the JVM.  ``keep`` lists columns carried
    to each output row (default: all other columns).
    """
    keep = keep if keep is not None else [c for c in df.columns if c != output_col]
    if not python:
        arr = fn(F.col(input_col))
    else:
        etype = element_type or T.StringType()

        @F.pandas_udf(T.ArrayType(etype))
        def apply(values: pd.Series) -> pd.Series:
            return values.map(lambda v: None if v is None else list(_as_list(fn(v))))

        arr = apply(F.col(input_col))
    return df.select(*keep, F.explode(arr).alias(output_col))


def _as_list(items: Iterable) -> list:
    return list(items)
