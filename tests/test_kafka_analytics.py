"""Sketches, Zipf fit and run replay: exact SQL where exact, error bounds where approximate."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.operators.replay import Cells, words_as_bits
from wordstream.operators.zipf import solve_exponent, zipf_fit
from wordstream.plans import kafka_analytics as KA
from wordstream.plans.sql_common import KAFKA_LINES_CTE, KAFKA_WORDS_CTE


def test_heavy_hitters_exact(spark, sf_dir):
    got = rows_of_spark(KA.approx_heavy_hitters(spark, sf_dir))
    assert_same_rows(got, rows_of_duck(duck(sf_dir), KA.APPROX_HEAVY_HITTERS_SQL), "heavy hitters")


def test_replay_runs(spark, sf_dir, odd_dir):
    for d in (sf_dir, odd_dir):
        got = rows_of_spark(KA.replay_kafka_runs(spark, d))
        assert_same_rows(got, rows_of_duck(duck(d), KA.REPLAY_KAFKA_RUNS_SQL), "replay")


def test_runs_that_overlap_share_their_counts(spark):
    # made-up spans with common starts and ends, an empty one and one that comes twice; made-up words
    pick = random.Random(5)
    minute = 60_000_000
    spans = [(i, t, a, a + pick.randrange(0, 90) * minute // 2) for i in range(150) for a in [pick.randrange(200) * minute] for t in pick.sample("abc", 1 + i % 3)]
    spans += [spans[0], (900, "a", 5, 5), (901, "b", 0, 400 * minute)]
    records = [(pick.choice("abcd"), pick.choice([pick.randrange(300 * minute), pick.randrange(300) * minute]), f"w{int(pick.paretovariate(0.6)) % 500}") for _ in range(3000)]
    cells = Cells.of(spark.createDataFrame(spans, "run_id long, topic string, start_us long, end_us long"))
    stored = spark.createDataFrame(records, "topic string, us long, word string").withColumn("ts", F.timestamp_micros("us"))
    placed = cells.place(stored, "ts")
    covered = [r for r in records if any(t == r[0] and a <= r[1] < b for _, t, a, b in spans)]
    assert sorted((r.topic, r.us, r.word) for r in placed.collect()) == sorted(covered)  # once, however many spans hold it

    words = placed.groupBy("topic", "cell", "word").agg(F.count(F.lit(1)).alias("n"))
    held = cells.add_up(words_as_bits(words, 4), ["set", "part"], ["run_id"])
    got = {r[0]: (r[1], r[2]) for r in held.groupBy("run_id").agg(F.sum("n"), F.sum(F.bit_count("bits"))).collect()}
    want: dict[int, list[str]] = {}
    for i, t, a, b in spans:
        want.setdefault(i, []).extend(w for topic, us, w in records if topic == t and a <= us < b)
    assert got == {i: (len(w), len(set(w))) for i, w in want.items() if w}


def test_distinct_per_minute_within_bound(spark, sf_dir):
    got = {(r.topic, r.batch_ms): (r.n_words, r.approx_distinct) for r in KA.approx_distinct_words_per_window(spark, sf_dir).collect()}
    sql = f"""WITH {KAFKA_WORDS_CTE}
    SELECT topic, (epoch_ms(ts) // 60000 + 1) * 60000, count(*), count(DISTINCT word) FROM kafka_words GROUP BY 1, 2"""
    want = {(t, b): (n, d) for t, b, n, d in duck(sf_dir).execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for k, (n, d) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d


def test_quantile_ranks_within_bound(spark, sf_dir):
    got = {r.topic: r for r in KA.approx_message_length_quantiles(spark, sf_dir).collect()}
    sql = f"""WITH {KAFKA_LINES_CTE}
    SELECT topic, len(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END) FROM kafka_lines WHERE line IS NOT NULL"""
    per_topic: dict[str, list[int]] = {}
    for t, n in duck(sf_dir).execute(sql).fetchall():
        per_topic.setdefault(t, []).append(n)
    assert got.keys() == per_topic.keys()
    for t, vals in per_topic.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        tol = max(1, math.floor(0.01 * n))
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = got[t][name]
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (t, name, v)
            assert min(abs(r - exact) for r in ranks) <= tol, (t, name)


def _loglik(s, counts):
    counts = sorted(counts, reverse=True)
    r = np.arange(1, len(counts) + 1, dtype=float)
    c = np.array(counts, dtype=float)
    return float(-s * (c * np.log(r)).sum() - c.sum() * math.log((r ** -s).sum()))


def test_zipf_fit_maximises_likelihood(spark):
    # made-up word counts with ties and a long tail
    rows = [("a", f"w{i}", int(1000 / (i + 1) ** 1.1) + (i % 3)) for i in range(400)]
    rows += [("b", "x", 5), ("b", "y", 5), ("b", "z", 1)]
    rows += [("c", "only", 7)]
    counts = spark.createDataFrame(rows, "topic string, word string, cnt long")
    fits = {r.topic: r for r in zipf_fit(counts, ["topic"]).collect()}
    assert set(fits) == {"a", "b"}
    for t in ("a", "b"):
        cs = [c for tt, _, c in rows if tt == t]
        s = fits[t].s
        assert fits[t].n_words == sum(cs) and fits[t].n_distinct == len(cs)
        best = _loglik(s, cs)
        for ds in (1e-4, -1e-4):
            if s + ds >= 0:
                assert _loglik(s + ds, cs) <= best + 1e-9


def test_zipf_boundary_at_zero():
    # equal counts: the likelihood falls as s grows, so the maximum is s = 0
    v = 50
    a_sum = sum(math.log(r) for r in range(1, v + 1)) * 3
    assert solve_exponent(a_sum, 3 * v, v) == 0.0


def test_rank_sums_equal_the_plain_sums():
    import numpy as np

    from wordstream.operators.zipf import rank_sums

    for v in (1, 7, 1000, 1001, 300_000):
        log_r = np.log(np.arange(1, v + 1))
        for s in (0.0, 0.4, 1.0, 1.7, 6.0):
            want = [(np.exp(-s * log_r) * log_r**j).sum() for j in range(3)]
            assert np.allclose(rank_sums(s, v), want, rtol=1e-11, atol=1e-12)
