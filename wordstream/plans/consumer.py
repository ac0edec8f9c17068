"""Plans over stored records and their arrivals: how far the consumer is behind and how long jobs must wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators import arrivals
from wordstream.operators.topk import top_k
from wordstream.plans import kafka_jobs
from wordstream.sources.tables import kafka_arrivals, kafka_records


def arrived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record that arrived once: topic, partition, offset, timestamp and first arrival; no keys or values."""
    records = kafka_records(spark, data_dir).select("topic", "partition", "offset", "timestamp").distinct()
    return arrivals.first_arrivals(records, kafka_arrivals(spark, data_dir))


ARRIVED_CTE = """arrived AS (
  SELECT r.*, a.arrived_at FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM kafka_records) r
  JOIN (SELECT topic, partition, "offset", min(arrived_at) AS arrived_at FROM kafka_arrivals GROUP BY ALL) a
  USING (topic, partition, "offset"))"""


def kafka_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each partition still waiting for the consumer at every whole minute, and the longest wait."""
    return arrivals.waiting_by_minute(arrived_records(spark, data_dir))


KAFKA_CONSUMER_LAG_SQL = f"""WITH {ARRIVED_CTE},
w AS (SELECT topic, partition, epoch_us(timestamp) AS t, unnest(range(epoch_us(timestamp) // 60000000, epoch_us(arrived_at) // 60000000 + 1)) * 60000000 AS m,
             epoch_us(arrived_at) AS a FROM arrived)
SELECT topic, partition, make_timestamptz(m) AS minute, count(*) AS n_waiting, max(m - t) // 1000 AS oldest_wait_ms
FROM w WHERE t <= m AND m < a GROUP BY topic, partition, m"""


def kafka_watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the watermark delays that keep 99%, 99.9% and all records of the window job."""
    return arrivals.watermark_delays(arrived_records(spark, data_dir), kafka_jobs.BATCH_MS)


KAFKA_WATERMARK_SIZING_SQL = f"""WITH {ARRIVED_CTE},
l AS (SELECT topic, epoch_us(timestamp) // 1000 AS t, epoch_us(arrived_at) // 1000 // 2000 AS b FROM arrived),
m AS (SELECT b, max(max(t)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM l GROUP BY b),
g AS (SELECT topic, greatest(coalesce(seen - t, 0), 0) AS lag FROM l JOIN m USING (b)),
r AS (SELECT topic, lag, count(*) OVER (PARTITION BY topic ORDER BY lag) AS upto, count(*) OVER (PARTITION BY topic) AS n FROM g)
SELECT topic, any_value(n) AS n_records, count(*) FILTER (lag > 0) AS n_late, min(lag) FILTER (upto * 100 >= n * 99) AS delay_99_ms,
       min(lag) FILTER (upto * 1000 >= n * 999) AS delay_999_ms, max(lag) AS delay_all_ms
FROM r GROUP BY topic"""


def closed_window_top_k(spark: SparkSession, data_dir: str, k: int = 10, delay_ms: int = 30_000) -> DataFrame:
    """The ``k`` most frequent words of every sliding window that the watermark has closed.

    This is the table form of the live job
    :func:`wordstream.streaming.jobs.closed_window_top_words`: windows still open
    after the last arrival give no rows.
    """
    last = arrived_records(spark, data_dir).agg(F.max(F.unix_millis("timestamp")) - delay_ms).scalar()
    counts = kafka_jobs.late_window_counts(spark, data_dir, delay_ms).where(F.col("batch_ms") <= last)
    return top_k(counts, k, group=["span", "batch_ms"]).select("batch_ms", "rnk", "word", "cnt")


CLOSED_WINDOW_TOP_K_SQL = f"""WITH {ARRIVED_CTE},
counts AS (SELECT * FROM ({kafka_jobs.KAFKA_LATE_WINDOW_COUNT_SQL})
           WHERE batch_ms <= (SELECT max(epoch_us(timestamp) // 1000) - 30000 FROM arrived))
SELECT batch_ms, row_number() OVER (PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rnk, word, cnt
FROM counts QUALIFY rnk <= 10"""
