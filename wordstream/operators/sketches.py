"""Bounded-memory summaries of word streams: distinct counts, heavy hitters, quantiles.

All three are Spark aggregates that merge partial states across tasks:
distinct words per window (exact two-level count, or HyperLogLog++), a plain
mergeable count for heavy hitters
(a hash aggregate spills to disk, so its memory stays bounded), and the
Greenwald-Khanna style sketch of ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.functions.timing import batch_end_ms


def approx_distinct_per_window(
    words: DataFrame,
    interval_ms: int = 60_000,
    by: Sequence[str] = ("topic",),
    rsd: float | None = None,
) -> DataFrame:
    """``(*by, batch_ms, n_words, approx_distinct)`` per tumbling window.

    By default the distinct count is exact: words are first reduced to
    distinct (group, window, word) rows with a partial aggregate, so only
    distinct triples cross the shuffle and memory stays bounded.  A small
    window can hold few words, where HyperLogLog++ may miss by one (more than
    5% of nine).  Passing ``rsd`` switches to HyperLogLog++ with that relative
    standard deviation, for vocabularies too wide to count exactly.
    """
    timed = words.select(*by, batch_end_ms("ts", interval_ms).alias("batch_ms"), "word")
    if rsd is not None:
        return timed.groupBy(*by, "batch_ms").agg(
            F.count(F.lit(1)).alias("n_words"),
            F.approx_count_distinct("word", rsd).alias("approx_distinct"),
        )
    per_word = timed.groupBy(*by, "batch_ms", "word").agg(F.count(F.lit(1)).alias("c"))
    return per_word.groupBy(*by, "batch_ms").agg(
        F.sum("c").cast("long").alias("n_words"),
        F.count(F.lit(1)).alias("approx_distinct"),
    )


def heavy_hitters(words: DataFrame, phi: float = 0.001) -> DataFrame:
    """``word, est_cnt`` for every word making up at least ``phi`` of all occurrences.

    Counts are exact (so every estimate is exact); the total is a scalar
    subquery over the same per-word aggregate.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_cnt"))
    total = counts.agg(F.sum("est_cnt")).scalar()
    return counts.where(F.col("est_cnt") >= F.lit(phi) * total)


def approx_quantiles(
    values: DataFrame,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """``(*by, n, *names)``: exact count and approximate quantiles of ``value_col``.

    Each quantile is an actual value whose rank is within ``n / accuracy`` of
    the exact rank.
    """
    q = F.percentile_approx(value_col, list(probs), accuracy)
    agg = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(*by, "n", *[F.col("q")[i].cast("long").alias(nm) for i, nm in enumerate(names)])
