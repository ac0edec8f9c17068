"""Input volume per batch: lines, words, bytes and rate.

Per-batch figures come straight from the data rather than from a metrics
sink: one aggregate keyed by batch end, partial before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstream.functions.text import SPACE, word_count
from wordstream.functions.timing import batch_end_ms


def batch_stats(
    lines: DataFrame,
    interval_ms: int,
    mode: str = SPACE,
    ts_col: str = "ts",
    line_col: str = "line",
    bytes_col: Column | None = None,
) -> DataFrame:
    """``batch_ms, n_lines, n_words, n_bytes, lines_per_sec`` for every batch with a line.

    ``n_lines`` counts null lines too; they have no words and no bytes.  Bytes
    are the UTF-8 length of the line unless ``bytes_col`` gives the raw size.
    """
    nbytes = bytes_col if bytes_col is not None else F.octet_length(F.col(line_col))
    per_line = lines.select(
        batch_end_ms(F.col(ts_col), interval_ms).alias("batch_ms"),
        word_count(F.col(line_col), mode).alias("w"),
        F.coalesce(nbytes, F.lit(0)).cast("long").alias("b"),
    )
    return per_line.groupBy("batch_ms").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("w").cast("long").alias("n_words"),
        F.sum("b").cast("long").alias("n_bytes"),
        (F.count(F.lit(1)) / F.lit(interval_ms / 1000.0)).cast("double").alias("lines_per_sec"),
    )
