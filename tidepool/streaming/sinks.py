"""Sinks of the stream jobs: console, topic, text archive, and fan-out of
one micro-batch to several of them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.operators.offsets import latest_commits
from tidepool.sources.folders import LoggedFolder
from tidepool.sources.text_files import MAX_FILE_BYTES, write_lines
from tidepool.streaming.once import OnceFolder

BatchSink = Callable[[DataFrame, int], None]


def kafka_sink_options(bootstrap_servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka sink publishing to one topic."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    if extra:
        opts.update(extra)
    return opts


def to_messages(df: DataFrame, value_col: str = "line") -> DataFrame:
    """Outgoing messages: null key, the text as UTF-8 value."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(value_col).cast("binary").alias("value"))


def console_batch(columns: list[str] | None = None) -> BatchSink:
    """Print every row of a micro-batch, its columns parted by tabs; a row of
    nulls only, such as a tombstone's text, is skipped.

    Rows come to the Spark driver one partition at a time."""
    def sink(df: DataFrame, batch_id: int) -> None:
        for row in (df.select(*columns) if columns else df).dropna("all").toLocalIterator():
            print(*row, sep="\t")
    return sink


def kafka_batch(bootstrap_servers: str, topic: str, value_col: str = "line", single_writer: bool = False,
                extra: dict[str, str] | None = None) -> BatchSink:
    """Publish a micro-batch's ``value_col`` as messages with a null key; a
    null gives no message.

    ``single_writer`` sends all messages through one task, keeping their
    order within the batch; the work before it stays parallel.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        msgs = to_messages(df.where(F.col(value_col).isNotNull()), value_col)
        if single_writer:
            msgs = msgs.repartition(1)
        msgs.write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic, extra)).save()
    return sink


class FolderSink:
    """A batch sink into a folder that holds each record once."""

    def __init__(self, folder: OnceFolder, rows: Column, size: Column, prepare: Callable[[DataFrame], DataFrame] = lambda d: d):
        self.folder, self.rows, self.size, self.prepare = folder, rows, size, prepare

    def __call__(self, df: DataFrame, batch_id: int) -> bool:
        return self.folder.add(self.prepare(df), batch_id, self.rows, self.size)

    def publish(self, spark: SparkSession, due_only: bool = False) -> None:
        """Move waiting lines into place: all, or those that waited long
        enough.  Call it when a stream stops or falls silent."""
        self.folder.publish(spark, due_only)


def archive_batch(root: str, line_col: str = "line", bucket_col: str = "bucket", max_bytes: int = MAX_FILE_BYTES,
                  roll_s: float = 0, ordered: bool = True) -> FolderSink:
    """Archive lines in folders ``<root>/bucket=<b>``, each record once, even
    if it comes again in a replay, after a restart from older offsets, or with
    a new checkpoint.

    Batches have topic, partition and offset besides the line and its bucket;
    a null line counts as read and isn't archived.  Files hold at most
    ``max_bytes`` unless a single line is longer.  Lines of small batches wait
    up to ``roll_s`` seconds, or until they fill a file, and are then written
    together.  ``ordered`` says that each partition comes in the order of its
    offsets, as a topic delivers it; pass False to replay files in any order.
    """
    def write(new: DataFrame, path: str) -> None:
        write_lines(new.select(F.col(line_col).alias("value"), F.col(bucket_col).alias("bucket")), path, max_bytes)

    line = F.col(line_col)
    return FolderSink(OnceFolder(root, write, roll_s, max_bytes, ordered), line.isNotNull(), F.octet_length(line) + 1)


def write_archive_batch(df: DataFrame, root: str, line_col: str = "line", bucket_col: str = "bucket",
                        max_bytes: int = MAX_FILE_BYTES) -> bool:
    """Archive one batch at once (see :func:`archive_batch`).  Returns whether
    there was anything new."""
    return archive_batch(root, line_col, bucket_col, max_bytes)(df, 0)


def quarantine_batch(path: str, reports: bool = False, roll_s: float = 0, ordered: bool = True) -> FolderSink:
    """Write a raw micro-batch's unusable records, with raw key, value,
    envelope and ``status``, to a Parquet table at ``path``, each once.

    ``reports=False`` sets aside tombstones and values that are not valid
    UTF-8; ``reports=True`` applies the report checks as well (empty, short,
    bad time).  Put it on a job's raw tap.  ``roll_s`` and ``ordered`` are
    those of :func:`archive_batch`.
    """
    from tidepool.operators.records import decode_status
    from tidepool.plans.reports import with_report_status

    def mark(df: DataFrame) -> DataFrame:
        raw = df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
        if reports:
            return with_report_status(raw).drop("line")
        return raw.withColumn("status", decode_status("value"))

    folder = OnceFolder(path, lambda new, to: new.write.partitionBy("status").parquet(to), roll_s, MAX_FILE_BYTES, ordered)
    return FolderSink(folder, F.col("status") != "ok", F.coalesce(F.octet_length("value"), F.lit(0)), mark)


COMMIT_SCHEMA = ("group_id string, topic string, partition int, offset long, checkpoint_id long, committed_at timestamp, "
                 "metadata string")


class Commits:
    """The offsets that a consumer group committed to the table at ``path``.

    The table keeps every commit.  The newest ones of the group are also in
    the log below ``_groups/<group>``, so going on takes one small file, and
    only a table that another writer made is read whole, once.
    """

    def __init__(self, spark: SparkSession, path: str, group_id: str):
        self.spark, self.table, self.group_id = spark, path.rstrip("/"), group_id
        self.log = LoggedFolder(spark, f"{self.table}/_groups/{quote(group_id, safe='')}")

    def latest(self) -> dict:
        """``checkpoint_id`` and ``offsets`` (topic, partition, next offset)."""
        state = self.log.state()
        if state or not any(n.endswith(".parquet") for n in self.log.names(self.table)):
            return state or {"checkpoint_id": -1, "offsets": []}
        rows = latest_commits(self.spark.read.parquet(self.table).where(F.col("group_id") == self.group_id)).collect()
        return {"checkpoint_id": max((r.checkpoint_id for r in rows), default=-1),
                "offsets": [(r.topic, r.partition, r.offset) for r in rows]}

    def add(self, offsets: list[tuple[str, int, int]]) -> None:
        """Commit the next offsets of some partitions."""
        before = self.latest()
        number, now = before["checkpoint_id"] + 1, datetime.now(timezone.utc)
        self.spark.createDataFrame([(self.group_id, *o, number, now, None) for o in offsets], COMMIT_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.table)
        merged = {(t, p): o for t, p, o in [*before["offsets"], *offsets]}
        self.log.set_state({"checkpoint_id": number, "offsets": [(*k, o) for k, o in sorted(merged.items())]})


def commit_batch(path: str, group_id: str) -> BatchSink:
    """Record the batch's next offsets per topic partition as commit rows
    (``group_id, topic, partition, offset, checkpoint_id, committed_at,
    metadata``), appended to the table at ``path``.

    A batch's ``checkpoint_id`` follows the group's latest, also after a
    restart with a new checkpoint.  A replayed batch commits the same offsets
    again, which changes nothing.
    """
    opened: list[Commits] = []

    def sink(df: DataFrame, batch_id: int) -> None:
        ends = df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next")).collect()
        if ends:
            if not opened:
                opened.append(Commits(df.sparkSession, path, group_id))
            opened[0].add([tuple(r) for r in ends])
    return sink


def fan_out(prepare: Callable[[DataFrame], DataFrame], sinks: list[BatchSink],
            raw_sinks: list[BatchSink] | None = None, commits: list[BatchSink] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: hand the raw batch to the raw taps, and
    what ``prepare`` makes of it to every sink.  ``commits`` get the raw
    batch once all others are done, so no offset is committed before its
    output is safe.  Only a frame that is read more than once is cached."""
    def run(batch: DataFrame, batch_id: int) -> None:
        uses = len(raw_sinks or []) + len(commits or []) + bool(sinks)
        raw = batch.persist() if uses > 1 else batch
        try:
            for tap in raw_sinks or []:
                tap(raw, batch_id)
            out = prepare(raw).persist() if len(sinks) > 1 else prepare(raw)
            try:
                for sink in sinks:
                    sink(out, batch_id)
            finally:
                if len(sinks) > 1:
                    out.unpersist()
            for commit in commits or []:
                commit(raw, batch_id)
        finally:
            if uses > 1:
                raw.unpersist()
    return run
