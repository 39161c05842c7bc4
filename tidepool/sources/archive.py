"""The text archive folder.

The archive holds one UTF-8 line per cleaned report, in files below
``<root>/<folder>/<name>``.  Finished files have plain names; names starting
with ``.`` or ``_`` are in-progress leftovers or markers.  Spark's file
listing skips such hidden names, so ``read_archive_folder`` sees finished
files only, exactly what a batch reader should take.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Characters that Spark would take for a pattern in a path.
GLOB, ESCAPED = re.compile(r"([\\{}\[\]*?])"), r"\\\1"


def _below(root: str) -> Column:
    """The path below ``root`` of the file that a row comes from."""
    # The scan reports paths as URIs; decode them ('+' is literal in a path).
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), "\\+", "%2B"))
    rel = F.regexp_extract(path, r"^(?:file:)?/*(.*)$", 1)
    want = (root.rstrip("/") + "/").lstrip("/")
    return F.when(F.startswith(rel, F.lit(want)), F.substring(rel, len(want) + 1, 1 << 30)).otherwise(rel)


def _paths(root: str, names: list[str] | None) -> str | list[str]:
    return [f"{root.rstrip('/')}/{GLOB.sub(ESCAPED, n)}" for n in names] if names else root


def read_archive_folder(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Every line of every finished file below ``root``, or of those of its
    folders and files that ``names`` lists.

    Columns: ``file`` (path below ``root``), ``modified`` (file modification
    time), ``value`` (the line).  File path and time come from the scan's
    hidden ``_metadata`` column, so nothing is listed on the driver beyond
    Spark's own file index.
    """
    return spark.read.option("recursiveFileLookup", "true").text(_paths(root, names)).select(
        _below(root).alias("file"), F.col("_metadata.file_modification_time").alias("modified"), "value")


def list_archive_files(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """``file`` and ``bytes`` of every finished file, without reading any."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(_paths(root, names)).select(
        _below(root).alias("file"), F.col("length").alias("bytes"))


def measure_text_files(spark: SparkSession, root: str) -> DataFrame:
    """``file``, ``lines`` and ``bytes`` of every finished text file below
    ``root``, counted and measured on the files themselves.  Only a line feed
    ends a line.  An empty file gives no row."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
            .select(_below(root).alias("file"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy("file", "bytes").agg(F.count("*").alias("lines")).select("file", "lines", "bytes"))


def file_name(file: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(file, "/", -1)


def folder_of(file: Column) -> Column:
    """The path segment just before the file name (empty when none)."""
    parent = F.regexp_extract(file, r"(?:^|/)([^/]*)/[^/]*$", 1)
    return parent


def is_finished(file: Column) -> Column:
    """A file is finished unless its name starts with ``.`` or ``_``."""
    name = file_name(file)
    return ~(name.startswith(".") | name.startswith("_"))


def with_archive_entry(df: DataFrame, file_col: str = "file") -> DataFrame:
    """Add ``folder``, ``name`` and ``finished`` derived from the path."""
    f = F.col(file_col)
    return df.withColumns({"folder": folder_of(f), "name": file_name(f), "finished": is_finished(f)})
