"""Stored tables: one Parquet data set per name below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``).

    Column pruning and filters reach the Parquet scan through Catalyst, so a
    job that needs two columns reads two columns.
    """
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
