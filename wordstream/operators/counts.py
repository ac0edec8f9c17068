"""Word counts: overall, per group, and per tumbling batch.

Every count is a ``groupBy(...).count()``: Spark adds a partial aggregate
before the shuffle (the map-side combine the original ``reduceByKey`` did), so
a word that dominates the text costs one row per task, not one per
occurrence, on the wire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.functions.timing import batch_end_ms


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, word, cnt)``: occurrences of each word within each group."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def with_batch(df: DataFrame, interval_ms: int, ts_col: str = "ts", name: str = "batch_ms") -> DataFrame:
    """Add the batch end (epoch ms) of each row's time."""
    return df.withColumn(name, batch_end_ms(F.col(ts_col), interval_ms))


def batch_counts(
    words: DataFrame, interval_ms: int, ts_col: str = "ts", by: Sequence[str] = ()
) -> DataFrame:
    """Tumbling counts ``(*by, batch_ms, word, cnt)``: each batch counted alone.

    ``batch_ms`` is the end of the batch, ``(floor(ms / I) + 1) * I``.  There
    is no running total: a word's count in one batch ignores every other.
    """
    timed = words.select(*by, batch_end_ms(F.col(ts_col), interval_ms).alias("batch_ms"), "word")
    return timed.groupBy(*by, "batch_ms", "word").agg(F.count(F.lit(1)).alias("cnt"))
