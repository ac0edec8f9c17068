"""When records reached the consumer: what waits, how late it is, and how long to wait for it.

Arrivals are taken in batches of a fixed length.  What a job knows at the start of
a batch is the latest record time of all earlier ones; its watermark follows from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.operators.running import running_total
from wordstream.sources.kafka import RECORD_KEY

HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def first_arrivals(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``records`` that arrived, with ``arrived_at``, the time of their first arrival."""
    return records.join(arrivals.groupBy(*RECORD_KEY).agg(F.min("arrived_at").alias("arrived_at")), RECORD_KEY)


def latest_before(rows: DataFrame, batch_ms: int, ts_col: str = "ts") -> DataFrame:
    """``batch, seen``: the latest record time (ms) in all batches before each one; null for the first.

    It is found within the batch's hour and over the hours before, so that no task
    sorts all batches.
    """
    latest = rows.groupBy("batch").agg(F.max(F.unix_millis(ts_col)).alias("high"))
    latest = latest.withColumn("hour", F.floor(F.col("batch") * batch_ms / HOUR_MS))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    hours = latest.groupBy("hour").agg(F.max("high").alias("high"))
    hours = hours.select("hour", F.max("high").over(earlier.orderBy("hour")).alias("before"))
    within = F.max("high").over(Window.partitionBy("hour").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1))
    return latest.withColumn("within", within).join(hours, "hour").select("batch", F.greatest("within", "before").alias("seen"))


def waiting_by_minute(arrived: DataFrame) -> DataFrame:
    """``topic, partition, minute, n_waiting, oldest_wait_ms`` for minutes at which records wait.

    A record waits at a minute that is not before its ``timestamp`` and before its
    ``arrived_at``.  Records that wait over the same minutes are counted first, so
    only those few counts are copied to each of their minutes.
    """
    minute = 60_000_000
    first = F.ceil(F.unix_micros("timestamp") / F.lit(minute)).cast("long")
    last = (F.ceil(F.unix_micros("arrived_at") / F.lit(minute)) - 1).cast("long")
    spans = arrived.select("topic", "partition", first.alias("first"), last.alias("last"), F.unix_micros("timestamp").alias("t"))
    spans = spans.where("first <= last").groupBy("topic", "partition", "first", "last").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("t"))
    each = spans.select("topic", "partition", F.explode(F.sequence("first", "last")).alias("m"), "n", "t")
    waiting = each.groupBy("topic", "partition", "m").agg(F.sum("n").alias("n_waiting"), F.min("t").alias("t"))
    return waiting.select(
        "topic",
        "partition",
        F.timestamp_micros(F.col("m") * minute).alias("minute"),
        "n_waiting",
        F.expr(f"(m * {minute} - t) div 1000").alias("oldest_wait_ms"),
    )


def watermark_delays(arrived: DataFrame, batch_ms: int) -> DataFrame:
    """Per topic how far records lag behind the latest record time known on their arrival, and the delays that keep them.

    ``topic, n_records, n_late, delay_99_ms, delay_999_ms, delay_all_ms``.  Exact
    ranks come from the number of records with each lag, not from sorted records.
    """
    rows = arrived.select("topic", F.col("timestamp").alias("ts"), F.floor(F.unix_millis("arrived_at") / batch_ms).alias("batch"))
    behind = F.coalesce(F.greatest(F.col("seen") - F.unix_millis("ts"), F.lit(0)), F.lit(0)).cast("long")
    lags = rows.join(latest_before(rows, batch_ms), "batch").groupBy("topic", behind.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    upto = running_total(lags, ["topic"], "lag", "n", "upto", bucket=MINUTE_MS)
    sizes = lags.groupBy("topic").agg(F.sum("n").alias("n_records"), F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("n_late"))
    keeps = lambda per_mille: F.min(F.when(F.col("upto") * 1000 >= F.col("n_records") * per_mille, F.col("lag")))
    return (
        upto.join(sizes, "topic")
        .groupBy("topic", "n_records", "n_late")
        .agg(keeps(990).alias("delay_99_ms"), keeps(999).alias("delay_999_ms"), keeps(1000).alias("delay_all_ms"))
    )
