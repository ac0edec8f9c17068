"""Metrics plans against DuckDB; order-free merging; quantile and regression checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.plans import run_metrics as R
from wordstream.plans.sql_common import MERGED_BATCHES_CTE

CASES = [
    ("batch_metrics_upsert", R.batch_metrics_upsert, R.BATCH_METRICS_UPSERT_SQL),
    ("run_throughput", R.run_throughput, R.RUN_THROUGHPUT_SQL),
    ("unstable_runs", R.unstable_runs, R.UNSTABLE_RUNS_SQL),
    ("backlog_episodes", R.backlog_episodes, R.BACKLOG_EPISODES_SQL),
    ("missing_batches", R.missing_batches, R.MISSING_BATCHES_SQL),
    ("run_argument_validation", R.run_argument_validation, R.RUN_ARGUMENT_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(rows_of_spark(query(spark, d)), rows_of_duck(duck(d), sql), name)


def test_delay_percentile_ranks(spark, sf_dir):
    got = {(r.job, r.batch_interval_s): r for r in R.batch_delay_percentiles(spark, sf_dir).collect()}
    sql = f"""WITH {MERGED_BATCHES_CTE}
    SELECT r.job, r.batch_interval_s, b.total_delay_ms FROM merged_batches b JOIN stream_runs r USING (app_id)
    WHERE b.total_delay_ms IS NOT NULL"""
    groups: dict = {}
    for job, iv, v in duck(sf_dir).execute(sql).fetchall():
        groups.setdefault((job, iv), []).append(v)
    assert got.keys() == groups.keys()
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        tol = max(1, math.floor(0.01 * n))
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == got[key][name]]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= tol


def test_processing_model_matches_least_squares(spark, sf_dir):
    got = {r.job: r for r in R.processing_delay_model(spark, sf_dir).collect()}
    sql = f"""WITH {MERGED_BATCHES_CTE}
    SELECT r.job, b.input_records, b.processing_delay_ms FROM merged_batches b JOIN stream_runs r USING (app_id)
    WHERE b.input_records IS NOT NULL AND b.processing_delay_ms IS NOT NULL"""
    data: dict = {}
    for job, x, y in duck(sf_dir).execute(sql).fetchall():
        data.setdefault(job, []).append((x, y))
    assert got.keys() == data.keys()
    for job, pts in data.items():
        x = np.array([p[0] for p in pts], float)
        y = np.array([p[1] for p in pts], float)
        assert got[job].n == len(pts)
        if len(set(x)) < 2:
            assert got[job].slope is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[job].slope == pytest.approx(slope, rel=1e-6)
        assert got[job].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
        assert got[job].r2 == pytest.approx(r2, rel=1e-6)
