"""Kafka plans against their DuckDB statements over the stored tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.plans import kafka_jobs as K

CASES = [
    ("kafka_message_values", K.kafka_message_values, K.KAFKA_MESSAGE_VALUES_SQL),
    ("tokenize_space", K.tokenize_space, K.TOKENIZE_SPACE_SQL),
    ("count_words_by_topic", K.count_words_by_topic, K.COUNT_WORDS_BY_TOPIC_SQL),
    ("word_length_distribution", K.word_length_distribution, K.WORD_LENGTH_DISTRIBUTION_SQL),
    ("top_k_overall", K.top_k_overall, K.TOP_K_OVERALL_SQL),
    ("top_k_by_topic", K.top_k_by_topic, K.TOP_K_BY_TOPIC_SQL),
    ("kafka_word_count", K.kafka_word_count, K.KAFKA_WORD_COUNT_SQL),
    ("kafka_windowed_word_count", K.kafka_windowed_word_count, K.KAFKA_WINDOWED_WORD_COUNT_SQL),
    ("kafka_incremental_window_count", K.kafka_incremental_window_count, K.KAFKA_INCREMENTAL_WINDOW_COUNT_SQL),
    ("kafka_late_window_count", K.kafka_late_window_count, K.KAFKA_LATE_WINDOW_COUNT_SQL),
    ("kafka_top_k", K.kafka_top_k, K.KAFKA_TOP_K_SQL),
    ("kafka_window_top_k", K.kafka_window_top_k, K.KAFKA_WINDOW_TOP_K_SQL),
    ("hourly_word_counts_by_topic", K.hourly_word_counts_by_topic, K.HOURLY_WORD_COUNTS_BY_TOPIC_SQL),
    ("first_seen_words", K.first_seen_words, K.FIRST_SEEN_WORDS_SQL),
    ("cumulative_word_counts", K.cumulative_word_counts, K.CUMULATIVE_WORD_COUNTS_SQL),
    ("trending_words", K.trending_words, K.TRENDING_WORDS_SQL),
    ("batch_volume_stats", K.batch_volume_stats, K.BATCH_VOLUME_STATS_SQL),
    ("digit_distribution", K.digit_distribution, K.DIGIT_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, query, sql):
    got = rows_of_spark(query(spark, sf_dir))
    want = rows_of_duck(duck(sf_dir), sql)
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, query, sql):
    got = rows_of_spark(query(spark, odd_dir))
    want = rows_of_duck(duck(odd_dir), sql)
    assert_same_rows(got, want, name)


def test_topic_batch_counts(spark, sf_dir):
    got = rows_of_spark(K.kafka_topic_batch_counts(spark, sf_dir))
    assert_same_rows(got, rows_of_duck(duck(sf_dir), K.KAFKA_TOPIC_BATCH_COUNTS_SQL), "topic batches")
    from pyspark.sql import functions as F

    summed = K.kafka_topic_batch_counts(spark, sf_dir).groupBy("batch_ms", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    assert_same_rows(rows_of_spark(summed), rows_of_spark(K.kafka_word_count(spark, sf_dir)), "sum over topics")


WORDS_STAY = [K.kafka_windowed_word_count, K.kafka_incremental_window_count, K.trending_words, K.kafka_window_top_k, K.kafka_topic_batch_counts]


@pytest.mark.parametrize("query", WORDS_STAY, ids=[q.__name__ for q in WORDS_STAY])
def test_text_is_shuffled_once_and_its_words_are_not(spark, sf_dir, capsys, query):
    query(spark, sf_dir).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


@pytest.mark.parametrize("query, most", [(K.cumulative_word_counts, "Exchange hashpartitioning(batch_ms"), (K.kafka_late_window_count, "Exchange hashpartitioning(pane")])
def test_batches_are_counted_where_their_text_is(spark, sf_dir, capsys, query, most):
    query(spark, sf_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(span" in plan and most not in plan
