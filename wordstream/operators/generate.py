"""Seeded generators of word-count load, as distributed Spark jobs.

Random choices are hashes, not ``rand()``: a draw is the first eight hex digits
of ``md5("seed:part:part...")`` modulo the range.  The same seed therefore
gives the same rows however the job is partitioned, and any row can be
recomputed on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows generated per task-sized chunk before the second expansion.
CHUNK_ROWS = 100_000

# Messages in each feeder's pool.
POOL_SIZE = 20


def draw(n, *parts) -> Column:
    """Deterministic draw in ``[0, n)`` from the md5 of the ``:``-joined parts."""
    key = F.concat_ws(":", *[p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def expand_ids(df: DataFrame, n: Column, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Each row of ``df`` repeated ``n`` times with ``id`` 0..n-1, spread over tasks.

    Ids are made in two steps: first one row per chunk (re-partitioned so the
    chunks land on different tasks), then the ids of each chunk.  No task
    holds more than ``chunk`` ids of one row at a time.
    """
    n_chunks = F.ceil(n / F.lit(chunk)).cast("long")
    chunks = df.withColumn("_n", n.cast("long")).where(F.col("_n") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1))
    )
    chunks = chunks.repartition("_chunk", *[c for c in df.columns if c in ("feeder",)])
    lo = F.col("_chunk") * chunk
    hi = F.least(F.col("_n"), lo + chunk) - 1
    return chunks.withColumn("id", F.explode(F.sequence(lo, hi))).drop("_n", "_chunk")


def pool_messages(vocabulary: Column, m: Column, seed: int, feeder: Column) -> Column:
    """The feeder's 20 pooled messages: ``m`` vocabulary words, each followed by one space."""
    size = F.size(vocabulary)

    def message(j):
        def word(p):
            pick = (draw(size, seed, feeder, "pool", j, p) + 1).cast("int")
            return F.concat(F.element_at(vocabulary, pick), F.lit(" "))

        return F.when(m <= 0, F.lit("")).otherwise(
            F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), word), "")
        )

    return F.transform(F.sequence(F.lit(0), F.lit(POOL_SIZE - 1)), message)


def rejected_feeders(configs: DataFrame) -> DataFrame:
    """Feeders that cannot generate load: a rate that is not positive."""
    return configs.where(~(F.col("messages_per_sec") > 0)).select("feeder", "messages_per_sec")


def _feeders_with_pool(configs: DataFrame, seed: int) -> DataFrame:
    """Valid feeders with their rate, start and pool of 20 messages (one row each)."""
    ok = configs.where(F.col("messages_per_sec") > 0)
    m = F.floor(F.col("message_bytes") / 5).cast("int")
    return ok.select(
        "feeder",
        F.col("messages_per_sec").cast("long").alias("rate"),
        F.unix_micros("started_at").alias("start_us"),
        pool_messages(F.col("vocabulary"), m, seed, F.col("feeder")).alias("pool"),
    )


def pooled_draws(configs: DataFrame, seconds: int = 60, seed: int = 42) -> DataFrame:
    """``feeder, id, ts, pool_id``: which pool message (0-19) each generated row carries."""
    feeders = _feeders_with_pool(configs, seed).drop("pool")
    rows = expand_ids(feeders, F.col("rate") * seconds)
    return rows.select(
        "feeder",
        "id",
        F.timestamp_micros(F.col("start_us") + F.expr("(id * 1000000) div rate")).alias("ts"),
        draw(POOL_SIZE, seed, F.col("feeder"), F.col("id")).cast("int").alias("pool_id"),
    )


def pool_table(configs: DataFrame, seed: int = 42) -> DataFrame:
    """``feeder, pool_id, line``: the 20 pooled messages of every valid feeder."""
    pools = _feeders_with_pool(configs, seed)
    return pools.select("feeder", F.posexplode("pool").alias("pool_id", "line"))


def pooled_messages(configs: DataFrame, seconds: int = 60, seed: int = 42) -> DataFrame:
    """``feeder, id, ts, line``: each feeder's records drawn from its pool of 20 messages.

    A feeder with rate ``R`` gives ``R * seconds`` rows timed
    ``started_at + id / R`` seconds (microseconds truncated).  Each message is
    ``floor(message_bytes / 5)`` words of the feeder's vocabulary, each
    followed by a space; zero words give the empty string.  Feeders with a
    rate that is not positive give no rows (see :func:`rejected_feeders`).
    """
    with_pool = _feeders_with_pool(configs, seed)
    rows = expand_ids(with_pool, F.col("rate") * seconds)
    return rows.select(
        "feeder",
        "id",
        F.timestamp_micros(F.col("start_us") + F.expr("(id * 1000000) div rate")).alias("ts"),
        F.element_at("pool", (draw(POOL_SIZE, seed, F.col("feeder"), F.col("id")) + 1).cast("int")).alias("line"),
    )


def digit_messages(
    spark: SparkSession,
    n: int,
    words_per_message: int = 10,
    rate: float = 1000.0,
    seed: int = 42,
    start_us: int = 0,
    topic: str = "bench.digits",
) -> DataFrame:
    """``topic, id, ts, line``: ``n`` messages of random digits 0-9 joined by single spaces.

    Message ``id`` is timed ``start + id / rate`` seconds and its digit at
    position ``p`` is ``draw(10, seed, id, p)``, so the rows do not depend on
    partitioning.  ``spark.range`` spreads the ids over tasks.
    """
    if rate <= 0:
        raise ValueError("rate must be positive")
    if words_per_message < 0:
        raise ValueError("words_per_message must not be negative")
    ids = spark.range(n)
    digits = F.transform(
        F.sequence(F.lit(1), F.lit(max(words_per_message, 1))),
        lambda p: draw(10, seed, F.col("id"), p).cast("string"),
    )
    line = F.array_join(digits, " ") if words_per_message > 0 else F.lit("")
    return ids.select(
        F.lit(topic).alias("topic"),
        "id",
        F.timestamp_micros(F.lit(start_us) + F.floor(F.col("id") * F.lit(1_000_000 / rate)).cast("long")).alias("ts"),
        line.alias("line"),
    )
