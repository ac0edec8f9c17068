"""Health checks on stored Kafka records: copies, gaps, lateness, bad bytes, volume, hot keys.

Ordered work inside a topic partition (neighbouring offsets, running maxima)
is done in two levels so that no single partition, however large, has to be
sorted by one task: offsets are cut into fixed ranges ("buckets"), each bucket
is handled by its own window, and the few facts that cross a bucket edge come
from a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.functions.text import count_replacements, is_valid_utf8
from wordstream.functions.timing import floor_to, to_ms
from wordstream.sources.kafka import RECORD_KEY, dedup_records

# Offsets per bucket: bounds the rows one window task sorts.
DEFAULT_OFFSET_BUCKET = 1 << 20


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, copies`` for every record stored more than once."""
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _bucketed(records: DataFrame, cols: list[str], bucket_size: int) -> DataFrame:
    """Distinct records with their offset bucket, hash-partitioned by (topic, partition, bucket).

    The one shuffle serves the deduplication and every window that follows.
    """
    rows = records.select(*cols, F.floor(F.col("offset") / F.lit(bucket_size)).cast("long").alias("bucket"))
    rows = rows.repartition("topic", "partition", "bucket")
    return rows.dropDuplicates(["topic", "partition", "bucket", "offset"])


def offset_gaps(records: DataFrame, bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Missing offset ranges inside each topic partition.

    ``topic, partition, gap_start, gap_end, missing`` for every pair of stored
    neighbours ``a < b`` with ``b > a + 1``.  Nothing before the lowest or after
    the highest offset is a gap.
    """
    offs = _bucketed(records, ["topic", "partition", "offset"], bucket_size)
    inner_w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    inner = offs.select(
        "topic", "partition", F.lag("offset").over(inner_w).alias("a"), F.col("offset").alias("b")
    )
    edges = offs.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    edge_w = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = edges.select("topic", "partition", F.lag("hi").over(edge_w).alias("a"), F.col("lo").alias("b"))
    pairs = inner.unionByName(across).where(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select(
        "topic",
        "partition",
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )


def with_high_water(records: DataFrame, bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Distinct records with ``high``: the greatest timestamp among earlier offsets of their partition.

    ``high`` is null for a partition's first record.  It is what a consumer
    reading the partition in offset order has already seen, so
    ``greatest(timestamp, high)`` is the partition's clock when the record
    arrives.  Computed in two levels: a running maximum within each offset
    bucket, and the carried maximum of earlier buckets.
    """
    cols = [c for c in records.columns]
    recs = _bucketed(records, cols, bucket_size)
    before = Window.partitionBy("topic", "partition", "bucket").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    recs = recs.withColumn("inner_high", F.max("timestamp").over(before))
    buckets = recs.groupBy("topic", "partition", "bucket").agg(F.max("timestamp").alias("bucket_high"))
    earlier = Window.partitionBy("topic", "partition").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = buckets.select(
        "topic", "partition", "bucket", F.max("bucket_high").over(earlier).alias("carried_high")
    )
    joined = recs.join(carried, on=["topic", "partition", "bucket"], how="left")
    return joined.select(*cols, F.greatest(F.col("inner_high"), F.col("carried_high")).alias("high"))


def late_records(records: DataFrame, delay_ms: int = 10_000, bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Records whose time lags the partition's earlier records by more than ``delay_ms``.

    ``high`` is the greatest timestamp among records of the same topic
    partition with a smaller offset; a record is late when
    ``timestamp < high - delay``.  Returns ``topic, partition, offset,
    timestamp, lateness_ms`` with ``lateness_ms = high - timestamp`` truncated.
    """
    recs = with_high_water(records.select("topic", "partition", "offset", "timestamp"), bucket_size)
    lag_us = F.unix_micros(F.col("high")) - F.unix_micros(F.col("timestamp"))
    return recs.where(F.col("high").isNotNull() & (lag_us > F.lit(delay_ms * 1000))).select(
        "topic", "partition", "offset", "timestamp", F.floor(lag_us / 1000).cast("long").alias("lateness_ms")
    )


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Records whose value is not well-formed UTF-8, raw bytes kept.

    ``topic, partition, offset, value, n_bad``; ``n_bad`` is how many U+FFFD the
    lenient decode puts in the value's place.  Null and empty values are valid.
    """
    recs = dedup_records(records.select(*RECORD_KEY, "value"))
    return recs.where(~is_valid_utf8("value")).select(
        *RECORD_KEY, "value", count_replacements("value").alias("n_bad")
    )


def topic_volume(records: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    """Hourly traffic per topic: records, bytes, tombstones, empty values, keyed and distinct keys."""
    recs = dedup_records(records.select(*RECORD_KEY, "timestamp", "key", "value"))
    hourly = recs.select(
        "topic",
        F.timestamp_millis(floor_to(to_ms("timestamp"), hour_ms)).alias("hour"),
        "key",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"),
        F.col("value").isNull().alias("tomb"),
        (F.octet_length("value") == 0).alias("empty"),
    )
    return hourly.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("nbytes").cast("long").alias("bytes"),
        F.count_if("tomb").alias("tombstones"),
        F.count_if(F.coalesce(F.col("empty"), F.lit(False))).alias("empty_values"),
        F.count("key").alias("keyed"),
        F.countDistinct("key").alias("distinct_keys"),
    )


def hot_keys(records: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keys carrying more than ``threshold`` of all records.

    ``key, records, share, n_partitions``.  Null keys are not a key but count
    in the total, which is the sum over the same per-key aggregate (read once).
    """
    recs = dedup_records(records.select(*RECORD_KEY, "key"))
    per_key = recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("topic", "partition").alias("n_partitions"),
    )
    total = per_key.agg(F.sum("records")).scalar()
    share = F.col("records") / total
    return per_key.where(F.col("key").isNotNull() & (share > F.lit(threshold))).select(
        "key", "records", share.cast("double").alias("share"), "n_partitions"
    )
