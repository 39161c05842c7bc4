"""Written intermediate steps in the folder that a cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.session import checkpoint_root, fresh_subdir

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Most rows of a frame that a job sends to every executor.
BROADCAST_ROWS = 100_000


class Workspace:
    """One run's folder below ``spark.checkpoint.dir``.

    A step written here survives lost executors: later steps read it again
    instead of computing it anew.  Where the setting is absent, a session in
    one process gets a temporary folder; a cluster must name a shared one.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.root = fresh_subdir(checkpoint_root(spark), prefix)
        self._steps = 0

    def path(self, name: str) -> str:
        """A new folder name for one step."""
        self._steps += 1
        return f"{self.root}/{self._steps:03d}-{name}"

    @contextmanager
    def clean_shuffles(self) -> Iterator[None]:
        """What is written meanwhile leaves no shuffle files behind."""
        before = self.spark.conf.get(CLEAN_SHUFFLES)
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            yield
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; its shuffle files go at once."""
        path = self.path(name)
        with self.clean_shuffles():
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def forget(self, kept: DataFrame) -> None:
        """Delete the files of a step that this workspace wrote."""
        jvm = self.spark.sparkContext._jvm
        for folder in {f.rsplit("/", 1)[0] for f in kept.inputFiles()}:
            if self.root.split(":")[-1].lstrip("/") in folder:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small(df: DataFrame) -> DataFrame:
    """Mark a written frame for broadcast if it has few rows; a larger one
    is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
