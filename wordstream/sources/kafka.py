"""Kafka records: subscription, deduplication, decoding, and the producer side.

A stored record table has the exact shape the Kafka source yields, so every
function here works the same on a table, a Parquet stream or a live Kafka
stream.  Only :func:`read_kafka_stream` and :func:`write_kafka` need the Kafka
connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.text import decode_lenient

RECORD_KEY = ["topic", "partition", "offset"]


def parse_topics(topics: str | Iterable[str] | None) -> list[str] | None:
    """Topic list from a comma-separated string or an iterable; repeats once.

    ``None`` means every topic.  Names are kept exactly as given.
    """
    if topics is None:
        return None
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: dict[str, None] = {}
    for name in names:
        seen.setdefault(name, None)
    return list(seen)


def subscribe(records: DataFrame, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Keep only records of the subscribed topics (a filter pushed to the scan)."""
    names = parse_topics(topics)
    if names is None:
        return records
    return records.where(F.col("topic").isin(names))


def dedup_records(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once.

    Stored copies of a record are exact, so on a table ``distinct()`` over the
    selected columns keeps one row per record.  Unlike ``dropDuplicates`` on
    the key, it keeps no variable-length value in an aggregation buffer, so
    Spark plans a hash aggregate (partial before the shuffle) rather than two
    sorts.  Project the columns you need first; the key columns must be among
    them.  On a stream pass ``watermark`` (e.g. ``"15 minutes"``) to bound the
    state: keys are kept until the watermark passes their record time.
    """
    if records.isStreaming:
        if watermark is None:
            return records.dropDuplicates(RECORD_KEY)
        return records.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(RECORD_KEY)
    return records.distinct()


def message_values(
    records: DataFrame,
    topics: str | Iterable[str] | None = None,
    dedup: bool = True,
) -> DataFrame:
    """Text values of subscribed records: ``topic, partition, offset, ts, line``.

    The key is dropped.  The value is decoded as UTF-8 with each ill-formed
    byte subpart replaced by U+FFFD; a null value stays a null line.
    """
    recs = subscribe(records, topics).select(*RECORD_KEY, "timestamp", "value")
    if dedup:
        recs = dedup_records(recs)
    return recs.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        decode_lenient("value").alias("line"),
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: str | Iterable[str],
    group_prefix: str | None = None,
    min_partitions: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to Kafka topics as a stream of records (needs the Kafka connector).

    Offsets are stored in the query's checkpoint, so a restarted query resumes
    where its last committed batch ended.
    """
    names = parse_topics(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(names or []))
        .option("startingOffsets", starting_offsets)
    )
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def to_kafka_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """Keyless records of one topic from text lines, as the Kafka sink expects.

    Other columns of ``lines`` pass through so each record can be traced back.
    """
    passthrough = [c for c in lines.columns if c != line_col]
    return lines.select(
        *passthrough,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line_col), "UTF-8").alias("value"),
    )


def write_kafka(records: DataFrame, servers: str, checkpoint: str | None = None):
    """Publish ``topic, key, value`` rows to Kafka, as a batch or as a stream."""
    out = records.select("topic", "key", "value")
    if out.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming Kafka sink needs a checkpoint location")
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
