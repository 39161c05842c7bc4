"""Readers for the inputs of the jobs: topic records (live or stored),
text sockets, the text archive folder and offset commits."""

from tidepool.sources.tables import read_table
from tidepool.sources.topics import (
    MESSAGE_SCHEMA, kafka_source_options, read_kafka_stream, read_message_files_stream,
)
from tidepool.sources.socket import socket_source_options, read_socket_stream
from tidepool.sources.archive import read_archive_folder, with_archive_entry

__all__ = [
    "read_table", "MESSAGE_SCHEMA", "kafka_source_options", "read_kafka_stream",
    "read_message_files_stream", "socket_source_options", "read_socket_stream",
    "read_archive_folder", "with_archive_entry",
]
