"""Writers: hourly counts partitioned by topic and hour, and the quarantine tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from wordstream.plans import kafka_audit, kafka_jobs, message_jobs, run_metrics


def test_hourly_counts_table(spark, sf_dir, scratch):
    counts = kafka_jobs.hourly_word_counts_by_topic(spark, sf_dir)
    path = os.path.join(scratch, "hourly")
    kafka_jobs.write_hourly_word_counts(counts, path)
    topics = [d for d in os.listdir(path) if d.startswith("topic=")]
    assert topics and all(any(h.startswith("batch_ms=") for h in os.listdir(os.path.join(path, t))) for t in topics)
    back = spark.read.parquet(path).select("topic", F.col("batch_ms").cast("long"), "word", "cnt")
    assert_same_rows(rows_of_spark(back), rows_of_spark(counts), "hourly")
    # writing one hour again replaces only that hour
    one = counts.agg(F.min("batch_ms")).first()[0]
    kafka_jobs.write_hourly_word_counts(counts.where(F.col("batch_ms") == one), path)
    back = spark.read.parquet(path).select("topic", F.col("batch_ms").cast("long"), "word", "cnt")
    assert_same_rows(rows_of_spark(back), rows_of_spark(counts), "hourly replay")


def test_quarantine_tables(spark, sf_dir, scratch):
    bad = kafka_audit.kafka_invalid_utf8_quarantine(spark, sf_dir)
    path = os.path.join(scratch, "quarantine-kafka")
    kafka_audit.write_quarantine(bad, path)
    assert spark.read.parquet(path).count() == bad.count() > 0

    runs_path = os.path.join(scratch, "quarantine-runs")
    run_metrics.write_invalid_runs(spark, sf_dir, runs_path)
    invalid = run_metrics.run_argument_validation(spark, sf_dir).where(~F.col("valid")).count()
    assert spark.read.parquet(runs_path).count() == invalid

    odd = message_jobs.nonconforming_messages(spark, sf_dir)
    checks = message_jobs.message_pool_check(spark, sf_dir)
    assert odd.count() == checks.agg(F.sum("n_bad")).first()[0]
