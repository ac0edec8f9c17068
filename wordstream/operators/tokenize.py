"""Lines to words.

``explode`` runs inside the scan's codegen stage, so splitting and the
map-side half of the following count share one pipeline with no row copies
through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.functions.text import SPACE, split_words


def spread_narrow(lines: DataFrame) -> DataFrame:
    """Spread a table read in fewer partitions than the cluster has cores.

    A file stored as one row group is scanned by one task; splitting its text
    there would put every word of it on that task.  Lines are far smaller than
    the words they explode into, so they are re-partitioned first.  Wide
    inputs and streams are returned as they are.  Use it where a scan feeds
    the split directly; after a shuffle the input is already spread.
    """
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def tokenize(
    lines: DataFrame,
    mode: str = SPACE,
    line_col: str = "line",
    keep: Sequence[str] | None = None,
    with_pos: bool = False,
) -> DataFrame:
    """One row per word occurrence: the kept columns, optional ``pos`` (1-based), ``word``.

    ``mode`` is ``"space"`` (split on every single space) or ``"whitespace"``
    (split on runs of ASCII whitespace).  Null lines give no rows.  By default
    every column but the line is kept.
    """
    kept = [c for c in lines.columns if c != line_col] if keep is None else list(keep)
    words = split_words(F.col(line_col), mode)
    if with_pos:
        return lines.select(*kept, F.posexplode(words).alias("pos0", "word")).select(
            *kept, (F.col("pos0") + 1).cast("int").alias("pos"), "word"
        )
    return lines.select(*kept, F.explode(words).alias("word"))
