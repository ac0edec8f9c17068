"""Physical-plan checks: pushdown, pruning, partial aggregation, group limits, no Python per row."""

from __future__ import annotations

import pytest

from wordstream.plans import file_jobs, kafka_analytics, kafka_audit, kafka_jobs, message_jobs, run_metrics

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, sf_dir):
    # a repeated topic counts once
    plan = _plan(kafka_jobs.kafka_word_count(spark, sf_dir, topics="chat.lines,news.headlines,chat.lines"))
    pushed = plan[plan.index("PushedFilters:"):].split("]")[0:2]
    assert "In(topic, [chat.lines,news.headlines" in "]".join(pushed)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(kafka_jobs.top_k_overall(spark, sf_dir))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "value" in schema and "key" not in schema and "timestampType" not in schema


def test_counts_aggregate_before_the_shuffle(spark, sf_dir):
    plan = _plan(kafka_jobs.kafka_word_count(spark, sf_dir))
    assert "partial_count" in plan
    assert "SortAggregate" not in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf_dir):
    plan = _plan(kafka_jobs.kafka_top_k(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 2
    assert "TakeOrderedAndProject" in _plan(kafka_jobs.top_k_overall(spark, sf_dir))


@pytest.mark.parametrize(
    "query",
    [
        kafka_jobs.kafka_word_count,
        kafka_jobs.kafka_incremental_window_count,
        kafka_jobs.trending_words,
        kafka_audit.kafka_late_records,
        kafka_analytics.replay_kafka_runs,
        file_jobs.file_word_count,
        file_jobs.file_arrival_audit,
        message_jobs.message_word_count,
        message_jobs.message_pool_check,
        message_jobs.pooled_load_word_count,
        run_metrics.backlog_episodes,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_hot_path(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_small_settings_table_is_broadcast(spark, sf_dir):
    assert "BroadcastHashJoin" in _plan(message_jobs.message_pool_check(spark, sf_dir))
