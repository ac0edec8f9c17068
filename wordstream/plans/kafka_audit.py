"""Audit plans over stored Kafka records: copies, gaps, lateness, bad bytes, traffic, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordstream.operators import record_audit as RA
from wordstream.plans.sql_common import KAFKA_LINES_CTE
from wordstream.sources.tables import kafka_records


def kafka_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stored more than once, with how many copies."""
    return RA.duplicate_deliveries(kafka_records(spark, data_dir))


KAFKA_DUPLICATE_DELIVERIES_SQL = """SELECT topic, partition, "offset", count(*) AS copies
FROM kafka_records GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def kafka_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return RA.offset_gaps(kafka_records(spark, data_dir))


KAFKA_OFFSET_GAPS_SQL = """SELECT topic, partition, a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing
FROM (SELECT topic, partition, "offset" AS b,
             lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS a
      FROM (SELECT DISTINCT topic, partition, "offset" FROM kafka_records))
WHERE b > a + 1"""


def kafka_late_records(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Records more than ``delay_ms`` behind earlier records of their partition."""
    return RA.late_records(kafka_records(spark, data_dir), delay_ms)


KAFKA_LATE_RECORDS_SQL = """SELECT topic, partition, "offset", timestamp,
       (epoch_us(high) - epoch_us(timestamp)) // 1000 AS lateness_ms
FROM (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM kafka_records))
WHERE high IS NOT NULL AND epoch_us(timestamp) < epoch_us(high) - 10000000"""


def kafka_invalid_utf8_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is not well-formed UTF-8, raw bytes kept."""
    return RA.invalid_utf8(kafka_records(spark, data_dir))


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write quarantined rows as a Parquet table for inspection; a repeated run replaces its table."""
    rows.write.mode("overwrite").parquet(path)


KAFKA_INVALID_UTF8_QUARANTINE_SQL = f"""WITH {KAFKA_LINES_CTE}
SELECT topic, partition, "offset", value,
       (length(line) - length(replace(line, chr(65533), '')))::BIGINT AS n_bad
FROM kafka_lines WHERE value IS NOT NULL AND try(decode(value)) IS NULL"""


def kafka_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records, bytes, tombstones, empty values and keys of each topic."""
    return RA.topic_volume(kafka_records(spark, data_dir))


KAFKA_TOPIC_VOLUME_SQL = """SELECT topic, make_timestamptz(((epoch_us(timestamp) // 1000) // 3600000 * 3600000) * 1000) AS hour,
       count(*) AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(key) AS keyed, count(DISTINCT key) AS distinct_keys
FROM (SELECT DISTINCT * FROM kafka_records) GROUP BY 1, 2"""


def kafka_hot_keys(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Keys carrying more than ``threshold`` of all records."""
    return RA.hot_keys(kafka_records(spark, data_dir), threshold)


KAFKA_HOT_KEYS_SQL = """WITH r AS (SELECT DISTINCT * FROM kafka_records),
t AS (SELECT count(*) AS total FROM r)
SELECT key, count(*) AS records, count(*) / any_value(total) AS share,
       count(DISTINCT (topic, partition)) AS n_partitions
FROM r, t WHERE key IS NOT NULL GROUP BY key HAVING count(*) / any_value(total) > 0.01"""
