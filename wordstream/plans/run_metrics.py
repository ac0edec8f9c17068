"""Plans over the metrics sink's batch reports and the submitted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.operators import run_metrics as RM
from wordstream.operators.contention import run_contention as _contention
from wordstream.operators.sketches import approx_quantiles
from wordstream.plans.sql_common import MERGED_BATCHES_CTE
from wordstream.sources.tables import batch_reports, stream_runs


def merged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return RM.merge_reports(batch_reports(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, the small side of the batch joins."""
    return stream_runs(spark, data_dir)


def batch_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per batch of each run, merged from repeated partial reports."""
    return merged_batches(spark, data_dir)


BATCH_METRICS_UPSERT_SQL = f"""WITH {MERGED_BATCHES_CTE} SELECT * FROM merged_batches"""


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches, records taken in, input rate, mean processing time and worst delay."""
    return RM.run_throughput(merged_batches(spark, data_dir), _runs(spark, data_dir))


RUN_THROUGHPUT_SQL = f"""WITH {MERGED_BATCHES_CTE}
SELECT r.run_id, r.job, count(*) AS n_batches, sum(b.input_records)::BIGINT AS records,
       sum(b.input_records) / (count(*) * any_value(r.batch_interval_s)) AS records_per_sec,
       avg(b.processing_delay_ms) AS mean_processing_ms, max(b.total_delay_ms) AS max_total_delay_ms
FROM merged_batches b JOIN stream_runs r USING (app_id) GROUP BY r.run_id, r.job"""


def batch_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of total delay per job and interval."""
    b = merged_batches(spark, data_dir).where(F.col("total_delay_ms").isNotNull())
    joined = b.join(_runs(spark, data_dir).select("app_id", "job", "batch_interval_s"), "app_id")
    return approx_quantiles(
        joined, "total_delay_ms", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], ["job", "batch_interval_s"]
    )


def unstable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with batches whose total delay exceeded the batch interval."""
    return RM.unstable_runs(merged_batches(spark, data_dir), _runs(spark, data_dir))


UNSTABLE_RUNS_SQL = f"""WITH {MERGED_BATCHES_CTE}
SELECT r.run_id, count(*) FILTER (WHERE total_delay_ms > 1000 * r.batch_interval_s) AS n_overrun,
       count(*) AS n_batches,
       min(batch_time) FILTER (WHERE total_delay_ms > 1000 * r.batch_interval_s) AS first_overrun,
       max(total_delay_ms) AS max_total_delay_ms
FROM merged_batches b JOIN stream_runs r USING (app_id)
WHERE total_delay_ms IS NOT NULL GROUP BY r.run_id
HAVING count(*) FILTER (WHERE total_delay_ms > 1000 * r.batch_interval_s) > 0"""


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of consecutive batches of a run that waited before starting."""
    return RM.backlog_episodes(merged_batches(spark, data_dir))


BACKLOG_EPISODES_SQL = f"""WITH {MERGED_BATCHES_CTE},
k AS (SELECT app_id, batch_time, scheduling_delay_ms, scheduling_delay_ms > 0 AS waited,
             row_number() OVER (PARTITION BY app_id ORDER BY batch_time)
             - row_number() OVER (PARTITION BY app_id, scheduling_delay_ms > 0 ORDER BY batch_time) AS island
      FROM merged_batches WHERE scheduling_delay_ms IS NOT NULL)
SELECT app_id, min(batch_time) AS start_batch, max(batch_time) AS end_batch, count(*) AS n_batches,
       max(scheduling_delay_ms) AS max_scheduling_delay_ms
FROM k WHERE waited GROUP BY app_id, island"""


def missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stopped run: expected, reported and missing batch times between its first and last report."""
    return RM.missing_batches(batch_reports(spark, data_dir), _runs(spark, data_dir))


MISSING_BATCHES_SQL = """WITH t AS (SELECT DISTINCT app_id, epoch_us(batch_time) AS bt FROM batch_reports),
j AS (SELECT r.run_id, t.bt, r.batch_interval_s::BIGINT * 1000000 AS step,
             min(t.bt) OVER (PARTITION BY t.app_id) AS first
      FROM t JOIN stream_runs r USING (app_id) WHERE r.stopped_at IS NOT NULL)
SELECT run_id, (max(bt) - any_value(first)) // any_value(step) + 1 AS n_expected,
       count(*) FILTER (WHERE (bt - first) % step = 0) AS n_reported,
       (max(bt) - any_value(first)) // any_value(step) + 1 - count(*) FILTER (WHERE (bt - first) % step = 0) AS n_missing
FROM j GROUP BY run_id"""


def run_argument_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's command line checked against its job's usage."""
    return RM.validate_arguments(stream_runs(spark, data_dir))


def write_invalid_runs(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the runs that fail validation, with their reason, as a table; a repeated run replaces it."""
    runs = stream_runs(spark, data_dir)
    checked = RM.validate_arguments(runs).where(~F.col("valid"))
    runs.join(checked.select("run_id", "reason"), "run_id").write.mode("overwrite").parquet(path)


_POS = r"regexp_full_match(coalesce(a[{i}], ''), '[0-9]*[1-9][0-9]*')"

RUN_ARGUMENT_VALIDATION_SQL = f"""WITH s AS (SELECT run_id, job, string_split(args, ' ') AS a FROM stream_runs),
c AS (SELECT run_id, CASE
  WHEN job NOT IN ('file_word_count', 'message_word_count', 'kafka_word_count') THEN 'argument_count'
  WHEN job = 'file_word_count' AND len(a) <> 3 THEN 'argument_count'
  WHEN job = 'message_word_count' AND len(a) <> 4 THEN 'argument_count'
  WHEN job = 'kafka_word_count' AND len(a) NOT IN (6, 8) THEN 'argument_count'
  WHEN job = 'file_word_count' AND NOT {_POS.format(i=2)} THEN 'interval'
  WHEN job = 'message_word_count' AND NOT {_POS.format(i=3)} THEN 'interval'
  WHEN job = 'kafka_word_count' AND NOT {_POS.format(i=5)} THEN 'interval'
  WHEN job = 'kafka_word_count' AND NOT {_POS.format(i=4)} THEN 'threads'
  WHEN job = 'kafka_word_count' AND len(a) = 8 AND NOT {_POS.format(i=8)} THEN 'window'
  WHEN job = 'file_word_count' AND coalesce(a[3], '') NOT IN ('0', '1') THEN 'flag'
  WHEN job = 'message_word_count' AND coalesce(a[4], '') NOT IN ('0', '1') THEN 'flag'
  WHEN job = 'kafka_word_count' AND coalesce(a[6], '') NOT IN ('0', '1') THEN 'flag'
  END AS reason FROM s)
SELECT run_id, reason IS NULL AS valid, reason FROM c"""


def processing_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: processing time fitted as a line of batch input size."""
    return RM.processing_delay_model(merged_batches(spark, data_dir), _runs(spark, data_dir))


def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each running job's total delay forecast a few batches ahead, with a falling-behind flag."""
    return RM.delay_forecast(merged_batches(spark, data_dir), _runs(spark, data_dir))


def job_benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and batch interval: the highest sustained and the lowest overloading input rate, and the mean delay."""
    return RM.benchmark_report(merged_batches(spark, data_dir), _runs(spark, data_dir))


JOB_BENCHMARK_REPORT_SQL = f"""WITH {MERGED_BATCHES_CTE}, checked AS ({RUN_ARGUMENT_VALIDATION_SQL}),
r AS (SELECT s.run_id, s.job, s.batch_interval_s, count(*) AS n, sum(input_records) AS records, sum(total_delay_ms) AS delay,
             max(total_delay_ms) <= 1000 * s.batch_interval_s::BIGINT AS kept_up
      FROM stream_runs s JOIN checked USING (run_id) JOIN merged_batches b USING (app_id)
      WHERE valid AND batch_interval_s > 0 AND input_records IS NOT NULL AND total_delay_ms IS NOT NULL GROUP BY 1, 2, 3)
SELECT job, batch_interval_s, count(*) AS n_runs, count(*) FILTER (kept_up) AS n_kept_up,
       max(records / (n * batch_interval_s)) FILTER (kept_up) AS sustained_rate,
       min(records / (n * batch_interval_s)) FILTER (NOT kept_up) AS overload_rate,
       (sum(delay) FILTER (kept_up)) / (sum(n) FILTER (kept_up)) AS mean_delay_ms
FROM r GROUP BY job, batch_interval_s"""


def run_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other runs each run shared the cluster with, and the most at one moment.

    A run that was never stopped cleanly ends with its last report.
    """
    last = batch_reports(spark, data_dir).groupBy("app_id").agg(F.max("reported_at").alias("last"))
    ended = F.coalesce("stopped_at", "last").alias("ended_at")
    return _contention(stream_runs(spark, data_dir).join(last, "app_id", "left").select("run_id", "started_at", ended))


RUN_CONTENTION_SQL = """WITH l AS (SELECT app_id, max(reported_at) AS last FROM batch_reports GROUP BY app_id),
r AS (SELECT run_id, started_at AS s, coalesce(stopped_at, last) AS e FROM stream_runs LEFT JOIN l USING (app_id)
      WHERE coalesce(stopped_at, last) > started_at),
moments AS (SELECT a.s AS t, count(*) AS active FROM (SELECT DISTINCT s FROM r) a JOIN r b ON b.s <= a.s AND a.s < b.e GROUP BY a.s),
peak AS (SELECT r.run_id, max(active) AS peak_runs FROM r JOIN moments m ON m.t >= r.s AND m.t < r.e GROUP BY r.run_id)
SELECT run_id, n_overlaps, peak_runs FROM peak JOIN (
  SELECT a.run_id, count(b.run_id) AS n_overlaps FROM r a LEFT JOIN r b ON b.run_id <> a.run_id AND b.s < a.e AND b.e > a.s GROUP BY a.run_id) USING (run_id)"""
