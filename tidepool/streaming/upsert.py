"""A latest-version table of reports, kept by a stream.

The table is split into parts by hash of the report id.  Each micro-batch
rewrites only the parts that its reports fall into, as a new version below
``<root>/<version>/part=<n>``.  A log entry then names the version of every
part and the offsets merged so far; readers follow the newest one.  A record
that comes again changes nothing.  Files of earlier versions stay, for
readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions import reports as R
from tidepool.functions.utf8 import decode_utf8
from tidepool.plans.reports import merge_versions
from tidepool.sources.folders import LoggedFolder
from tidepool.streaming.ranges import Held, Spans

TABLE_SCHEMA = ("report_id bigint, station string, status string, score double, event_time timestamp, "
                "partition int, offset bigint, timestamp timestamp, versions bigint")


def _read_parts(spark: SparkSession, root: str, versions: list[str | None], parts: list[int]) -> DataFrame:
    """Some parts of the table; a part without a version has no rows."""
    paths = [f"{root}/{versions[part]}/part={part}" for part in parts if versions[part]]
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TABLE_SCHEMA)


def read_latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete state of the table (empty when none)."""
    folder = LoggedFolder(spark, root)
    versions = folder.state().get("versions", [])
    return _read_parts(spark, folder.root, versions, list(range(len(versions))))


def versions_of(batch: DataFrame) -> DataFrame:
    """Parsed report versions of topic records (id and event time present);
    copies of a record within the batch count once."""
    parsed = (batch.where(F.col("value").isNotNull())
              .select("topic", "partition", "offset", "timestamp", "value").distinct()
              .select("partition", "offset", "timestamp", *R.structured(decode_utf8(F.col("value")))))
    return parsed.where(F.col("report_id").isNotNull() & F.col("event_time").isNotNull())


def upsert_batch(root: str, parts: int = 64, ordered: bool = True):
    """A ``foreachBatch`` function merging each batch into the table.

    ``parts`` counts for a new table; an existing one keeps its number.
    ``ordered`` says that each partition comes in the order of its offsets,
    as a topic delivers it; pass False to replay files in any order.
    """
    spans, opened = Spans(ordered), []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not opened:
            opened.append(LoggedFolder(spark, root))
        folder = opened[0]
        state = folder.state()
        versions, held = state.get("versions", [None] * parts), Held(state.get("held"))
        batch = batch.persist()
        try:
            found = spans.of(batch, batch_id)
            taken = held.add(found)
            if taken.ranges != held.ranges:
                part = F.pmod(F.xxhash64("report_id"), F.lit(len(versions))).cast("int")
                updates = versions_of(held.new(batch, found))
                touched = [r.part for r in updates.select(part.alias("part")).distinct().collect()]
                if touched:
                    version = uuid.uuid4().hex
                    table = merge_versions(_read_parts(spark, folder.root, versions, touched), updates)
                    table.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{folder.root}/{version}")
                    versions = [version if p in touched else v for p, v in enumerate(versions)]
                folder.set_state({"versions": versions, "held": taken.ranges})
            spans.done(found, batch_id)
        finally:
            batch.unpersist()
    return run


def start_latest_upsert(spark: SparkSession, messages: DataFrame, checkpoint: str, root: str,
                        trigger_s: float | None = 1) -> StreamingQuery:
    """Keep the latest version of every report under ``root`` from a stream
    of topic records."""
    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert_batch(root))
    w = w.trigger(availableNow=True) if trigger_s is None else w.trigger(processingTime=f"{int(trigger_s * 1000)} milliseconds")
    return w.start()
