"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "tidepool", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Create (or reuse) a session with settings the jobs rely on.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    joins split at run time.  Streaming window state lives in RocksDB, off
    the JVM heap, so a large vocabulary of open windows does not press on
    executor memory.  The web UI is off: jobs are batch or headless streams.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


#: Folders made for sessions in one process that name none.
_OWN_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    A session that runs in one process may leave it unset and gets a
    temporary folder, the same one each time; a cluster must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or "cluster" in master:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _OWN_ROOTS:
        _OWN_ROOTS[app] = tempfile.mkdtemp(prefix="checkpoints-")
    return _OWN_ROOTS[app]


def fresh_subdir(root: str, prefix: str) -> str:
    """A new, unique folder name below ``root`` for one run's output."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")
