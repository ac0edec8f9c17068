"""Running totals per key in two levels, so no task sorts one key's whole history.

A running sum over a key ordered by time is normally one window partitioned
by the key: a key holding a third of all rows would be sorted by one task.
Here rows are cut into time buckets; each (key, bucket) gets its own running
sum, and the totals of earlier buckets (one row per key and bucket) are added
from a small second window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY_MS = 86_400_000


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    name: str,
    bucket: int = DAY_MS,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows of the same ``by`` with ``order`` up to this row.

    ``order`` must be unique within each ``by`` key and numeric (e.g. epoch ms).
    ``bucket_col`` names a column already holding ``floor(order / bucket)``;
    when the rows are already hash-partitioned by ``by`` and that column, the
    first window needs no new shuffle.
    """
    keys = list(by)
    if bucket_col is None:
        # rows without an order belong to a bucket before all others
        at = F.coalesce(F.floor(F.col(order) / F.lit(bucket)).cast("long"), F.lit(-(2**63)))
        rows = df.repartition(*keys, at).withColumn("_bucket", at)
    else:
        rows = df.withColumnRenamed(bucket_col, "_bucket")
    # buckets follow each other by their last row: rows of only keys, order and value are then shuffled once for both levels
    totals = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"), F.max(order).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_last").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("_within", F.sum(value).over(within)).join(carried, [*keys, "_bucket"])
    out = out.where(F.col(order).isNotNull())
    return out.withColumn(name, (F.col("_within") + F.col("_carried")).cast("long")).drop(
        "_bucket", "_within", "_carried"
    )
