"""Consumer lag, watermark delays, file versions and run contention: against DuckDB, and small rows with ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.operators.contention import run_contention
from wordstream.plans import consumer, file_versions, message_jobs, run_metrics

CASES = [
    (consumer.kafka_consumer_lag, consumer.KAFKA_CONSUMER_LAG_SQL),
    (consumer.kafka_watermark_sizing, consumer.KAFKA_WATERMARK_SIZING_SQL),
    (consumer.closed_window_top_k, consumer.CLOSED_WINDOW_TOP_K_SQL),
    (file_versions.file_version_word_count, file_versions.FILE_VERSION_WORD_COUNT_SQL),
    (run_metrics.job_benchmark_report, run_metrics.JOB_BENCHMARK_REPORT_SQL),
    (run_metrics.run_contention, run_metrics.RUN_CONTENTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_matches_sql(spark, small_dir, odd_dir, query, sql):
    for folder in (small_dir, odd_dir):
        got, con = query(spark, folder), duck(folder)
        assert got.columns == [c[0] for c in con.execute(sql).description]
        assert_same_rows(rows_of_spark(got), rows_of_duck(con, sql), query.__name__)


def test_contention_of_runs_with_ties(spark):
    pick = random.Random(2)
    time = lambda minute: dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    # made-up runs on few distinct minutes over several days, so that many start or end together
    spans = [(i, start, start + pick.choice([-5, 0, 7, 60, 600, 4000])) for i, start in enumerate(pick.randrange(0, 8000, 50) for _ in range(150))]
    rows = [(i, time(a), time(b)) for i, a, b in spans] + [(999, time(0), None)]
    active = [s for s in spans if s[2] > s[1]]
    want = []
    for i, a, b in active:
        others = [o for o in active if o[0] != i and o[1] < b and o[2] > a]
        peak = max(sum(o[1] <= t < o[2] for o in active) for t in {a} | {o[1] for o in others if o[1] >= a})
        want.append((i, len(others), peak))
    got = run_contention(spark.createDataFrame(rows, "run_id long, started_at timestamp, ended_at timestamp"))
    assert sorted(map(tuple, got.collect())) == want


def test_feeders_without_room_for_a_word_send_empty_words(spark, small_dir):
    counts = message_jobs.pooled_load_word_count(spark, small_dir).where("word = ''").groupBy("feeder").sum("cnt")
    rates = {r.feeder: r.messages_per_sec * 60 for r in spark.read.parquet(f"{small_dir}/feeder_configs.parquet").collect() if r.message_bytes < 5 and r.messages_per_sec > 0}
    assert rates and {r.feeder: r[1] for r in counts.collect()} == rates
