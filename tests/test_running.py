"""Running totals in two levels: odd rows by brute force, and one shuffle for both uses of the rows."""

from __future__ import annotations

import random

from wordstream.operators.running import running_total
from wordstream.plans import kafka_jobs


def test_totals_over_buckets_with_null_keys_and_times(spark):
    pick = random.Random(5)
    times = {word: pick.sample(range(-50, 300), 40) for word in ("a", "b", None)}
    rows = [(word, t, pick.choice([1, 2, 7])) for word, ts in times.items() for t in ts] + [("a", None, 100), ("c", None, 5)]
    got = running_total(spark.createDataFrame(rows, "word string, t long, n long"), ["word"], "t", "n", "total", bucket=60)
    assert got.columns == ["word", "t", "n", "total"]
    # rows without a key or time give none, but what came at no known time counts from the start
    upto = lambda word, t: sum(n for w, at, n in rows if w == word and (at is None or at <= t))
    want = [(word, t, n, upto(word, t)) for word, t, n in rows if word is not None and t is not None]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_total_without_keys(spark):
    rows = [(t, 1) for t in range(0, 500, 7)]
    got = running_total(spark.createDataFrame(rows, "t long, n long"), [], "t", "n", "total", bucket=60)
    assert sorted(r.total for r in got.collect()) == list(range(1, len(rows) + 1))


def test_no_rows_give_no_totals(spark):
    assert running_total(spark.createDataFrame([], "word string, t long, n long"), ["word"], "t", "n", "total").collect() == []


def test_text_and_counts_are_shuffled_once(spark, small_dir, capsys):
    counts = kafka_jobs.cumulative_word_counts(spark, small_dir)
    assert counts.collect()
    counts.explain()
    ran = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1 and ran.count("ReusedExchange") == 1
