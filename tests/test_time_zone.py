"""Results do not depend on the session time zone: batches and hours are epoch arithmetic."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.plans import file_jobs, kafka_audit, kafka_jobs, message_jobs, run_metrics

CASES = [
    (kafka_jobs.hourly_word_counts_by_topic, kafka_jobs.HOURLY_WORD_COUNTS_BY_TOPIC_SQL),
    (kafka_audit.kafka_topic_volume, kafka_audit.KAFKA_TOPIC_VOLUME_SQL),
    (message_jobs.feeder_rate_check, message_jobs.FEEDER_RATE_CHECK_SQL),
    (file_jobs.replicate_corpus, file_jobs.REPLICATE_CORPUS_SQL),
    (run_metrics.missing_batches, run_metrics.MISSING_BATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_session_zone(spark, small_dir, query, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of_spark(query(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, rows_of_duck(duck(small_dir), sql), query.__name__)
