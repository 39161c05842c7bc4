"""Topic records.

A topic reader yields rows of ``key, value, topic, partition, offset,
timestamp, timestampType``, as Spark's Kafka source does.  The same shape
is read from Kafka (live), from Parquet files written by a topic dump
(replay and tests), or from a stored table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def start_options(start: str) -> dict[str, str]:
    """Kafka source options for where to start: ``earliest``, ``latest``,
    offsets as JSON, or a time (ISO 8601, UTC unless it names a zone).

    From a time on, a partition starts at its first record of that time or
    later; one without such records starts at its end.
    """
    if start in ("earliest", "latest") or start.startswith("{"):
        return {"startingOffsets": start}
    time = datetime.fromisoformat(start)
    time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
    return {"startingTimestamp": str(round(time.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}


def topic_partitions(spark: SparkSession, options: dict[str, str]) -> list[int]:
    """All partitions of the topic that ``options`` subscribe to, as its
    brokers name them.  Takes the client that comes with the Kafka connector.
    """
    jvm = spark.sparkContext._jvm
    client = jvm.java.util.Properties()
    for key, value in options.items():
        if key.startswith("kafka."):
            client.setProperty(key.removeprefix("kafka."), value)
    for side in ("key", "value"):
        client.setProperty(f"{side}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(client)
    try:
        return sorted(p.partition() for p in consumer.partitionsFor(options["subscribe"]))
    finally:
        consumer.close()


def kafka_source_options(bootstrap_servers: str, topic: str,
                         starting_offsets: str = "latest",
                         max_offsets_per_trigger: int | None = None,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to one topic.

    ``starting_offsets`` is anything that :func:`start_options` takes.  It applies only to a fresh checkpoint: a restarted query
    resumes from the offsets in its checkpoint.  ``extra`` passes client
    properties through (prefix them with ``kafka.``).  Tombstones and bad
    payloads are kept: decoding happens downstream, per row.  A stream fails if
    offsets it has yet to read are gone from the topic; to skip them, pass
    ``failOnDataLoss`` as ``false`` in ``extra``.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "includeHeaders": "false",
        **start_options(starting_offsets),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if extra:
        opts.update(extra)
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming DataFrame of topic records from Kafka."""
    return spark.readStream.format("kafka").options(**options).load()


def read_message_files_stream(spark: SparkSession, path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of topic records from Parquet files in ``path``.

    Used to replay a topic dump through the stream jobs; the schema is fixed,
    nothing is inferred.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
