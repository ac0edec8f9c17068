"""Readers for the word-count inputs: Kafka records, landed files, feeder messages."""

from wordstream.sources.files import corpus_lines, read_text_stream, text_stream_lines
from wordstream.sources.kafka import (
    dedup_records,
    message_values,
    parse_topics,
    read_kafka_stream,
    subscribe,
    to_kafka_records,
    write_kafka,
)
from wordstream.sources.messages import message_stream_lines, read_message_stream
from wordstream.sources.tables import SCHEMAS, read_table, read_table_stream, table_path

__all__ = [
    "SCHEMAS",
    "corpus_lines",
    "dedup_records",
    "message_stream_lines",
    "message_values",
    "parse_topics",
    "read_kafka_stream",
    "read_message_stream",
    "read_table",
    "read_table_stream",
    "read_text_stream",
    "subscribe",
    "table_path",
    "text_stream_lines",
    "to_kafka_records",
    "write_kafka",
]
