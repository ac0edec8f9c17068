"""Message-job plans against DuckDB, and the laws of the generated pooled load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.operators.generate import pooled_messages
from wordstream.plans import message_jobs as MJ
from wordstream.sources.tables import feeder_configs

CASES = [
    ("message_stream_lines", MJ.message_stream_lines, MJ.MESSAGE_STREAM_LINES_SQL),
    ("tokenize_whitespace", MJ.tokenize_whitespace, MJ.TOKENIZE_WHITESPACE_SQL),
    ("count_words_by_feeder", MJ.count_words_by_feeder, MJ.COUNT_WORDS_BY_FEEDER_SQL),
    ("message_word_count", MJ.message_word_count, MJ.MESSAGE_WORD_COUNT_SQL),
    ("message_batch_stats", MJ.message_batch_stats, MJ.MESSAGE_BATCH_STATS_SQL),
    ("feeder_top_k", MJ.feeder_top_k, MJ.FEEDER_TOP_K_SQL),
    ("message_pool_check", MJ.message_pool_check, MJ.MESSAGE_POOL_CHECK_SQL),
    ("feeder_rate_check", MJ.feeder_rate_check, MJ.FEEDER_RATE_CHECK_SQL),
    ("pooled_messages", MJ.pooled_messages, MJ.POOLED_MESSAGES_SQL),
    ("pooled_load_word_count", MJ.pooled_load_word_count, MJ.POOLED_LOAD_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(rows_of_spark(query(spark, d)), rows_of_duck(duck(d), sql), name)


def test_pool_laws(spark, sf_dir):
    configs = feeder_configs(spark, sf_dir)
    rows = pooled_messages(configs, seconds=3, seed=7)
    cfg = {r.feeder: r for r in configs.collect()}
    per_feeder = rows.groupBy("feeder").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("line").alias("d"), F.collect_set("line").alias("lines")
    ).collect()
    assert {r.feeder for r in per_feeder} == {f for f, c in cfg.items() if c.messages_per_sec > 0}
    for r in per_feeder:
        c = cfg[r.feeder]
        m = c.message_bytes // 5
        assert r.n == c.messages_per_sec * 3 and r.d <= 20
        for line in r.lines:
            words = line.split(" ")
            assert len(words) == m + 1 and words[-1] == ""
            assert all(w in c.vocabulary for w in words[:-1])
    # the same seed gives the same rows, however the job is partitioned
    again = pooled_messages(configs.repartition(5), seconds=3, seed=7)
    assert_same_rows(rows_of_spark(rows), rows_of_spark(again), "seeded")
    other = pooled_messages(configs, seconds=3, seed=8)
    assert rows_of_spark(other) != rows_of_spark(rows)


def test_rejected_feeders_reported(spark, sf_dir):
    bad = {r.feeder for r in MJ.pooled_rejections(spark, sf_dir).collect()}
    want = {r.feeder for r in feeder_configs(spark, sf_dir).where("messages_per_sec <= 0").collect()}
    assert bad == want


def test_pooled_load_equals_splitting_every_row(spark, sf_dir):
    from wordstream.operators.counts import batch_counts
    from wordstream.operators.tokenize import tokenize

    rows = MJ.pooled_messages(spark, sf_dir, seconds=5)
    brute = batch_counts(tokenize(rows, "whitespace", keep=["feeder", "ts"]), 2000, by=["feeder"])
    fast = MJ.pooled_load_word_count(spark, sf_dir, seconds=5)
    assert_same_rows(rows_of_spark(fast), rows_of_spark(brute.select("feeder", "batch_ms", "word", "cnt")), "pooled")


def test_digit_messages(spark):
    import duckdb

    from wordstream.operators.generate import digit_messages

    rows = digit_messages(spark, 50, words_per_message=10, rate=1000.0, seed=42).orderBy("id").collect()
    assert len(rows) == 50
    for r in rows:
        words = r.line.split(" ")
        assert len(words) == 10 and all(w in "0123456789" and len(w) == 1 for w in words)
    # the same draw, stated in DuckDB, gives the same digits
    want = duckdb.sql(
        "SELECT string_agg((('0x' || substr(md5(concat_ws(':', 42, 0, p)), 1, 8))::BIGINT % 10)::VARCHAR, ' ' ORDER BY p)"
        " FROM range(1, 11) t(p)"
    ).fetchall()[0][0]
    assert rows[0].line == want
    again = digit_messages(spark.range(1).sparkSession, 50, seed=42)
    assert sorted(tuple(r) for r in again.repartition(7).collect()) == sorted(tuple(r) for r in rows)


def test_feeder_word_share(spark, sf_dir):
    rows = MJ.feeder_word_share(spark, sf_dir).collect()
    counts = {(r.feeder, r.word): r.cnt for r in MJ.count_words_by_feeder(spark, sf_dir).collect()}
    totals: dict = {}
    for (f, _), c in counts.items():
        totals[f] = totals.get(f, 0) + c
    vocab = {r.feeder: set(r.vocabulary) for r in feeder_configs(spark, sf_dir).collect()}
    assert {(r.feeder, r.word) for r in rows} == {(f, w) for f in totals if f in vocab for w in vocab[f]}
    by_feeder: dict = {}
    for r in rows:
        assert r.cnt == counts.get((r.feeder, r.word), 0)
        assert r.share == pytest.approx(r.cnt / totals[r.feeder])
        by_feeder.setdefault(r.feeder, []).append(r)
    for f, rs in by_feeder.items():
        n = sum(r.cnt for r in rs)
        if n == 0:
            assert all(r.chi2 is None for r in rs)
            continue
        e = n / len(rs)
        chi = sum((r.cnt - e) ** 2 / e for r in rs)
        assert all(r.chi2 == pytest.approx(chi) for r in rs)
