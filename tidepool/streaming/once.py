"""Output folders that hold each record of a topic once, whatever is
replayed, and that gather small batches into large files."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.sources.folders import LoggedFolder
from tidepool.streaming.ranges import Held, Spans


class OnceFolder:
    """Adds the records of micro-batches to the folder ``root``.

    A batch's rows are first written to a hidden place.  Then a log entry
    names them and the offsets taken so far; this commits the batch.  Once
    the rows waiting there are ``roll_s`` seconds old or make ``roll_bytes``,
    ``write`` puts them all together into folders of their own, another entry
    commits these, and they are moved into place.  Moving can be repeated, so
    the next batch finishes what a crash left.  What no entry names is never
    read.  One writer at a time.
    """

    def __init__(self, root: str, write: Callable[[DataFrame, str], None], roll_s: float = 0, roll_bytes: int = 0,
                 ordered: bool = True, clock: Callable[[], float] = time.time):
        self.root, self.write, self.roll_s, self.roll_bytes, self.clock = root, write, roll_s, roll_bytes, clock
        self.spans, self.lock, self.home = Spans(ordered), threading.RLock(), None
        self.staged: set[str] = set()

    def _open(self, spark: SparkSession) -> dict:
        self.home = self.home or LoggedFolder(spark, self.root)
        state = self.home.state()
        self._move(state)
        return state

    def _place(self, name: str) -> str:
        return f"{self.home.root}/_staging/{name}"

    def _move(self, state: dict) -> None:
        """Move the folders that were committed last into place."""
        made = state.get("published")
        for name in self.home.names(self._place(made)) if made else []:
            if not name.startswith(("_", ".")):
                self.home.fs.mkdirs(self.home.path(f"{self.home.root}/{name}"))
                self.home.fs.rename(self.home.path(f"{self._place(made)}/{name}"),
                                    self.home.path(f"{self.home.root}/{name}/batch={made}"))

    def _due(self, since: float, size: int) -> bool:
        return self.clock() - since >= self.roll_s or 0 < self.roll_bytes <= size

    def add(self, records: DataFrame, batch_id: int, rows: Column, size: Column) -> bool:
        """Take a batch: all ``records`` count as consumed, and those where
        ``rows`` is true are added.  ``size`` is a row's size in bytes.
        Returns whether there was anything new to add."""
        with self.lock:
            cached = records.is_cached
            records = records if cached else records.persist()
            try:
                state = self._open(records.sparkSession)
                held = Held(state.get("held"))
                spans = self.spans.of(records, batch_id)
                taken = held.add(spans)
                count = taken.ranges != held.ranges and self._take(
                    taken, held.new(records, spans).where(rows), size, state)
                self.spans.done(spans, batch_id)
                return bool(count)
            finally:
                if not cached:
                    records.unpersist()

    def _take(self, taken: Held, new: DataFrame, size: Column, state: dict) -> int:
        """Commit ``new`` rows; returns how many there are."""
        count, total = new.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
        waiting, total = state.get("waiting", []), total + state.get("bytes", 0)
        since = state["since"] if waiting else self.clock()
        if (count or waiting) and self._due(since, total):
            self._publish(new, taken, waiting)
            return count
        if count:
            name = uuid.uuid4().hex
            new.write.parquet(self._place(name))
            self.staged.add(name)
            waiting = [*waiting, name]
        self.home.set_state({"held": taken.ranges, "waiting": waiting, "bytes": total, "since": since})
        return count

    def _publish(self, new: DataFrame | None, held: Held, waiting: list[str]) -> None:
        """Write ``new`` rows and those that wait together, and commit them."""
        parts = [self.home.spark.read.parquet(*map(self._place, waiting))] if waiting else []
        name = uuid.uuid4().hex
        self.write(reduce(DataFrame.unionByName, parts + ([new] if new is not None else [])), self._place(name))
        state = {"held": held.ranges, "published": name}
        self.home.set_state(state)
        self._move(state)
        for old in self.staged.intersection(waiting):
            self.home.fs.delete(self.home.path(self._place(old)), True)
            self.staged.discard(old)

    def publish(self, spark: SparkSession, due_only: bool = False) -> None:
        """Publish what waits, for a stream that falls silent or stops."""
        with self.lock:
            state = self._open(spark)
            if state.get("waiting") and (not due_only or self._due(state["since"], state["bytes"])):
                self._publish(None, Held(state["held"]), state["waiting"])
