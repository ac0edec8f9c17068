"""Ranking: the k most frequent words per group, and the first n words of a batch.

Ranking by ``row_number() <= k`` inside a group lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each task sends at most k rows per
group.  Without groups a global ``orderBy().limit(k)`` becomes a
``TakeOrderedAndProject``: per-task top k, merged once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(
    counts: DataFrame,
    k: int,
    group: Sequence[str] = ("batch_ms",),
    count_col: str = "cnt",
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep the ``k`` rows of each group with the greatest count, ties by word ascending.

    Ranks are gapless ``1..k`` (``BIGINT``); a group with fewer rows keeps all.
    Words compare as binary strings (code point order, case-sensitive).
    """
    if k <= 0:
        raise ValueError("k must be positive")
    order = [F.col(count_col).desc(), F.col("word").asc()]
    if not group:
        best = counts.orderBy(*order).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("long"))


def preview(counts: DataFrame, n: int = 10, group: Sequence[str] = ("batch_ms",), pos_col: str = "pos") -> DataFrame:
    """The ``n`` rows of each batch whose words sort first, with their 1-based position.

    This is what printing a batch shows: its first pairs in word order.
    """
    w = Window.partitionBy(*group).orderBy(F.col("word").asc())
    ranked = counts.withColumn(pos_col, F.row_number().over(w))
    return ranked.where(F.col(pos_col) <= n).withColumn(pos_col, F.col(pos_col).cast("long"))


def show_batches(counts: DataFrame, n: int = 10, out=print, by_rank: bool = False) -> None:
    """Print each batch's first ``n`` pairs under a header with its time, as a console sink does.

    Pairs are in word order, or with ``by_rank`` in the order of the column ``rnk``.
    """
    ordered = counts.orderBy("batch_ms", "rnk") if by_rank else preview(counts, n).orderBy("batch_ms", "pos")
    current = None
    for row in ordered.toLocalIterator():
        if row["batch_ms"] != current:
            current = row["batch_ms"]
            out("-------------------------------------------")
            out(f"Time: {current} ms")
            out("-------------------------------------------")
        out(f"({row['word']},{row['cnt']})")
