"""Analytics over stored Kafka text: sketches, a Zipf fit and replays of recorded runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.text import SPACE, word_count
from wordstream.operators.replay import Cells, seconds_as_bits, words_as_bits
from wordstream.operators.sketches import approx_distinct_per_window, approx_quantiles, heavy_hitters
from wordstream.operators.tokenize import tokenize
from wordstream.operators.zipf import zipf_fit
from wordstream.plans.kafka_jobs import count_words_by_topic, kafka_lines, kafka_words
from wordstream.plans.sql_common import KAFKA_WORDS_CTE
from wordstream.sources.kafka import message_values
from wordstream.sources.tables import kafka_records, stream_runs


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and approximate distinct words per topic and UTC minute."""
    words = kafka_words(spark, data_dir).select("topic", "ts", "word")
    return approx_distinct_per_window(words, 60_000, by=["topic"])


APPROX_DISTINCT_WORDS_PER_WINDOW_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT topic, ((epoch_us(ts) // 1000) // 60000 + 1) * 60000 AS batch_ms, count(*) AS n_words,
       count(DISTINCT word) AS approx_distinct
FROM kafka_words GROUP BY 1, 2"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all Kafka text."""
    return heavy_hitters(kafka_words(spark, data_dir).select("word"), phi)


APPROX_HEAVY_HITTERS_SQL = f"""WITH {KAFKA_WORDS_CTE},
c AS (SELECT word, count(*) AS est_cnt FROM kafka_words GROUP BY word)
SELECT word, est_cnt FROM c WHERE est_cnt >= 0.001 * (SELECT sum(est_cnt) FROM c)"""


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of words per message, per topic (null values left out)."""
    lines = kafka_lines(spark, data_dir).where(F.col("line").isNotNull())
    per_msg = lines.select("topic", word_count("line", SPACE).alias("n_words"))
    return approx_quantiles(per_msg, "n_words", [0.25, 0.5, 0.75, 0.99], ["q25", "q50", "q75", "q99"], ["topic"])


def zipf_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Zipf exponent of each topic's word frequencies."""
    return zipf_fit(count_words_by_topic(spark, data_dir), by=["topic"])


#: text is dealt out by spans of this length
SPAN_US = 600_000_000


def replay_kafka_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every recorded Kafka run: words, distinct words and batches it would have counted.

    A run covers its topics from ``started_at`` (inclusive) to ``stopped_at``
    (exclusive, open if null).  Text is counted once, between the starts and ends of
    runs, however many runs cover it; see :mod:`wordstream.operators.replay`.
    """
    runs = stream_runs(spark, data_dir).where(F.col("job") == "kafka_word_count")
    table = kafka_records(spark, data_dir)
    us = F.unix_micros("timestamp")
    first_us, after_us = table.agg(F.min(us)).scalar(), table.agg(F.max(us) + 1).scalar()
    spans = runs.where(F.col("started_at").isNotNull()).select(
        "run_id",
        (F.col("batch_interval_s").cast("long") * 1000).alias("interval_ms"),
        F.explode(F.array_distinct(F.split("source", ",", -1))).alias("topic"),
        F.greatest(F.unix_micros("started_at"), first_us).alias("start_us"),
        F.least(F.unix_micros("stopped_at"), after_us).alias("end_us"),
    )
    cells = Cells.of(spans)

    # counts per span of time, cell and word need no further shuffle of the text
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * table.rdd.getNumPartitions())
    lines = cells.place(message_values(table, dedup=False), "ts").withColumn("span", F.floor(F.unix_micros("ts") / SPAN_US))
    lines = lines.repartition(tasks, "span").distinct().select("span", "topic", "cell", "line")
    words = tokenize(lines, SPACE).groupBy("span", "topic", "cell", "word").agg(F.count(F.lit(1)).alias("n"))
    word_stats = (
        cells.add_up(words_as_bits(words, tasks), ["set", "part"], ["run_id"])
        .groupBy("run_id")
        .agg(F.sum("n").alias("n_words"), F.sum(F.bit_count("bits")).alias("n_distinct_words"))
    )

    # intervals are whole seconds, so the seconds that hold records tell the batches
    seconds = seconds_as_bits(cells.place(table.select("topic", "timestamp"), "timestamp"), "timestamp")
    held = cells.add_up(seconds, ["part"], ["run_id", "interval_ms"]).withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    ms = (F.col("part") * 64 + F.col("bit")) * 1000
    batches = (
        held.where("shiftright(bits, bit) & 1 = 1")
        .select("run_id", (F.floor(ms / F.col("interval_ms")) + 1).alias("b"))
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_batches"))
    )
    out = runs.select("run_id").join(word_stats, "run_id", "left").join(batches, "run_id", "left")
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_words", "n_distinct_words", "n_batches")])


REPLAY_KAFKA_RUNS_SQL = f"""WITH {KAFKA_WORDS_CTE},
runs AS (SELECT run_id, batch_interval_s, started_at, stopped_at,
                list_distinct(string_split(source, ',')) AS topics
         FROM stream_runs WHERE job = 'kafka_word_count'),
recs AS (SELECT r.run_id, l.ts, l.line, r.batch_interval_s
         FROM runs r JOIN kafka_lines l
           ON list_contains(r.topics, l.topic) AND l.ts >= r.started_at
          AND (r.stopped_at IS NULL OR l.ts < r.stopped_at)),
w AS (SELECT run_id, unnest(CASE WHEN line IS NULL THEN NULL
                                 WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                 ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM recs),
ws AS (SELECT run_id, count(*) AS n_words, count(DISTINCT word) AS n_distinct_words FROM w GROUP BY 1),
bs AS (SELECT run_id, count(DISTINCT (epoch_us(ts) // 1000) // (batch_interval_s * 1000) + 1) AS n_batches
       FROM recs GROUP BY 1)
SELECT r.run_id, coalesce(n_words, 0)::BIGINT AS n_words,
       coalesce(n_distinct_words, 0)::BIGINT AS n_distinct_words, coalesce(n_batches, 0)::BIGINT AS n_batches
FROM runs r LEFT JOIN ws USING (run_id) LEFT JOIN bs USING (run_id)"""
