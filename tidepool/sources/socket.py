"""Text socket source.

The socket source is read by one reader on the Spark driver and cannot be
replayed; every stage after it is distributed.  Lines carry their arrival
time, which the socket word count uses as its clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_source_options(host: str = "localhost", port: int = 9999) -> dict[str, str]:
    """Options for Spark's socket source, with arrival timestamps."""
    return {"host": host, "port": str(int(port)), "includeTimestamp": "true"}


def read_socket_stream(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Streaming DataFrame ``value STRING, timestamp TIMESTAMP`` from a socket."""
    return (spark.readStream.format("socket")
            .options(**socket_source_options(host, port)).load())
