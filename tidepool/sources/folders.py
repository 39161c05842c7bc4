"""Folders with a numbered log, in any store that Spark can read.

Entries of the log are only added.  A reader takes the newest complete one,
so it sees a change as a whole or not at all.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class LoggedFolder:
    """A folder whose content the entries below ``_log`` describe.

    An entry is a folder of tables, or one small file with the folder's
    whole state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.written: list[str] = []

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        path = self.path(folder)
        return [f.getPath().getName() for f in self.fs.listStatus(path)] if self.fs.exists(path) else []

    def entries(self) -> list[str]:
        """Names of the log's entries, oldest first."""
        return sorted(n for n in self.names(f"{self.root}/_log") if not n.startswith("."))

    def newest(self, last: str = "") -> str | None:
        """The newest complete entry, whose table ``last`` is written last."""
        for name in reversed(self.entries()):
            entry = f"{self.root}/_log/{name}"
            if self.fs.exists(self.path(f"{entry}/{last}/_SUCCESS" if last else f"{entry}/_SUCCESS")):
                return entry
        return None

    def next_entry(self) -> str:
        """Path of an entry after all others."""
        return f"{self.root}/_log/{max((int(n.split('.')[0]) for n in self.entries()), default=0) + 1:012d}"

    def state(self) -> dict:
        """The newest state; empty if there is none."""
        files = [n for n in self.entries() if n.endswith(".json")]
        if not files:
            return {}
        stream = self.fs.open(self.path(f"{self.root}/_log/{files[-1]}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def set_state(self, state: dict) -> None:
        """Add an entry with a new state.

        It appears as a whole.  Of the entries that this object wrote, the
        newest two stay, so the log of a long run stays short.
        """
        entry = self.next_entry() + ".json"
        hidden = f"{self.root}/_log/.{uuid.uuid4().hex}"
        stream = self.fs.create(self.path(hidden))
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        if self.fs.exists(self.path(entry)) or not self.fs.rename(self.path(hidden), self.path(entry)):
            raise OSError(f"{entry} exists: the folder has another writer")
        self.written.append(entry)
        while len(self.written) > 2:
            self.fs.delete(self.path(self.written.pop(0)), False)
