"""Batch plans of the Kafka word-count jobs over stored records.

Every plan reads the stored ``kafka_records`` table from ``data_dir``, takes each
(topic, partition, offset) once, decodes values leniently and splits on single
spaces.  The same operators run unchanged on a live stream in
``wordstream.streaming``; these plans are the backfill and audit forms.

Each ``*_SQL`` constant is DuckDB SQL over the stored tables stating the same
result independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.text import SPACE, word_count
from wordstream.functions.timing import batch_end_ms, to_ms
from wordstream.operators.arrivals import first_arrivals, latest_before
from wordstream.operators.counts import batch_counts, count_words
from wordstream.operators.stats import batch_stats
from wordstream.operators.tokenize import tokenize
from wordstream.operators.running import running_total
from wordstream.operators.topk import top_k
from wordstream.operators.windows import (
    dense_incremental_counts as _dense,
    incremental_counts,
    sliding_counts,
    window_rises,
)
from wordstream.plans.sql_common import KAFKA_LINES_CTE, KAFKA_WORDS_CTE
from wordstream.sources.kafka import RECORD_KEY, dedup_records, message_values
from wordstream.sources.tables import kafka_arrivals, kafka_records

BATCH_MS = 2_000
WINDOW_MS = 6_000


def window_span(window_ms: int, slide_ms: int) -> int:
    """A span of time so much longer than a window that few records count in two spans."""
    return max(60_000, 8 * (window_ms + slide_ms))


def kafka_lines(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Each record of the subscribed topics once, as ``topic, partition, offset, ts, line``."""
    return message_values(kafka_records(spark, data_dir), topics)


def kafka_words(spark: SparkSession, data_dir: str, topics=None, with_pos: bool = False) -> DataFrame:
    return tokenize(kafka_lines(spark, data_dir, topics), SPACE, with_pos=with_pos)


def _deal_by_time(lines: DataFrame, span_ms: int, reach_ms: int = 0) -> DataFrame:
    """``lines`` with their ``span`` of time, all rows of a span in one task.

    What follows per span, batch and word needs no further shuffle, so the text moves
    once and its many words do not.  A row that counts up to ``reach_ms`` after its
    time also goes to the spans it reaches; see :func:`_own_rows`.
    """
    ms = to_ms("ts")
    first, last = (F.floor((ms + ahead) / span_ms) for ahead in (0, reach_ms))
    # a task gets a small part of what a task of the scan reads, as its text becomes many counted words
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16 * lines.rdd.getNumPartitions())
    return lines.withColumn("span", F.explode(F.sequence(first, last)) if reach_ms else first).repartition(tasks, "span")


def _timed_words(spark: SparkSession, data_dir: str, span_ms: int, reach_ms: int = 0, topics=None) -> DataFrame:
    """``span, topic, ts, word`` of each record once, dealt out by time."""
    lines = _deal_by_time(message_values(kafka_records(spark, data_dir), topics, dedup=False), span_ms, reach_ms)
    return tokenize(lines.distinct().select("span", "topic", "ts", "line"), SPACE)


def _own_rows(counts: DataFrame, span_ms: int) -> DataFrame:
    """Batches counted in the span that holds their last moment, where all their words are."""
    return counts.where(F.floor((F.col("batch_ms") - 1) / span_ms) == F.col("span"))


# --- record handling -------------------------------------------------------


def kafka_message_values(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    """Text values of the selected topics, keys dropped, each record once."""
    return kafka_lines(spark, data_dir, topics)


KAFKA_MESSAGE_VALUES_SQL = f"""WITH {KAFKA_LINES_CTE}
SELECT topic, partition, "offset", ts, line FROM kafka_lines"""


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of every record with its 1-based position."""
    return kafka_words(spark, data_dir, with_pos=True).select("topic", "partition", "offset", "pos", "word")


TOKENIZE_SPACE_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT topic, partition, "offset", pos::INTEGER AS pos, word FROM kafka_words"""


# --- totals ----------------------------------------------------------------


def count_words_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per topic over all stored records."""
    return count_words(kafka_words(spark, data_dir).select("topic", "word"), by=["topic"])


COUNT_WORDS_BY_TOPIC_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT topic, word, count(*) AS cnt FROM kafka_words GROUP BY topic, word"""


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct words of each length in code points.

    Words are first counted per word (partial aggregate, then shuffle), and
    only those per-word rows are grouped by length.
    """
    per_word = count_words(kafka_words(spark, data_dir).select("word"))
    return per_word.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.sum("cnt").cast("long").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


WORD_LENGTH_DISTRIBUTION_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT length(word)::INTEGER AS length, count(*) AS n_occurrences, count(DISTINCT word) AS n_distinct
FROM kafka_words GROUP BY 1"""


def top_k_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words over all topics."""
    counts = count_words(kafka_words(spark, data_dir).select("word"))
    return top_k(counts, k, group=()).select("rnk", "word", "cnt")


TOP_K_OVERALL_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rnk, word, cnt
FROM (SELECT word, count(*) AS cnt FROM kafka_words GROUP BY word)
QUALIFY rnk <= 100"""


def top_k_by_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each topic."""
    return top_k(count_words_by_topic(spark, data_dir), k, group=["topic"]).select("topic", "rnk", "word", "cnt")


TOP_K_BY_TOPIC_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, word) AS rnk, word, cnt
FROM (SELECT topic, word, count(*) AS cnt FROM kafka_words GROUP BY topic, word)
QUALIFY rnk <= 10"""


# --- per batch and per window ----------------------------------------------


def kafka_word_count(spark: SparkSession, data_dir: str, topics=None, interval_ms: int = BATCH_MS) -> DataFrame:
    """Word counts per batch of record time, each batch alone."""
    return batch_counts(kafka_words(spark, data_dir, topics).select("ts", "word"), interval_ms)


KAFKA_WORD_COUNT_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
FROM kafka_words GROUP BY 1, 2"""


def kafka_windowed_word_count(
    spark: SparkSession, data_dir: str, topics=None, window_ms: int = WINDOW_MS, slide_ms: int = BATCH_MS
) -> DataFrame:
    """Word counts over sliding windows, named by the window end."""
    return _window_counts(spark, data_dir, topics, window_ms, slide_ms).drop("span")


def _window_counts(spark: SparkSession, data_dir: str, topics, window_ms: int, slide_ms: int) -> DataFrame:
    span_ms = window_span(window_ms, slide_ms)
    words = _timed_words(spark, data_dir, span_ms, window_ms + slide_ms, topics).select("span", "ts", "word")
    return _own_rows(sliding_counts(words, window_ms, slide_ms, by=["span"]), span_ms)


KAFKA_WINDOWED_WORD_COUNT_SQL = f"""WITH {KAFKA_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
           FROM kafka_words GROUP BY 1, 2)
SELECT batch_ms + 2000 * i AS batch_ms, word, sum(cnt)::BIGINT AS cnt
FROM counts, range(3) r(i) GROUP BY 1, 2"""


def kafka_incremental_window_count(
    spark: SparkSession, data_dir: str, window_ms: int = WINDOW_MS, slide_ms: int = BATCH_MS
) -> DataFrame:
    """Every change of a word's window count, including drops to zero."""
    span_ms = window_span(window_ms, slide_ms)
    words = _timed_words(spark, data_dir, span_ms, window_ms + slide_ms).select("span", "ts", "word")
    return _own_rows(incremental_counts(words, window_ms, slide_ms, by=["span"]), span_ms).drop("span")


KAFKA_INCREMENTAL_WINDOW_COUNT_SQL = f"""WITH {KAFKA_WORDS_CTE},
moves AS (
  SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, 1 AS d FROM kafka_words
  UNION ALL
  SELECT (((epoch_us(ts) // 1000) + 6000) // 2000 + 1) * 2000, word, -1 FROM kafka_words
),
deltas AS (SELECT batch_ms, word, sum(d)::BIGINT AS delta FROM moves GROUP BY 1, 2)
SELECT batch_ms, word, delta,
       (sum(delta) OVER (PARTITION BY word ORDER BY batch_ms))::BIGINT AS cnt
FROM deltas QUALIFY delta <> 0"""


def dense_incremental_counts(
    spark: SparkSession, data_dir: str, window_ms: int = WINDOW_MS, slide_ms: int = BATCH_MS
) -> DataFrame:
    """Window counts carried forward every slide from a word's first change to the last change."""
    changes = kafka_incremental_window_count(spark, data_dir, window_ms, slide_ms)
    return _dense(changes, slide_ms)


def kafka_late_window_count(spark: SparkSession, data_dir: str, delay_ms: int = 30_000) -> DataFrame:
    """Sliding-window counts without the words that arrived after the watermark had passed their window.

    Records arrive in batches of ``BATCH_MS``.  A batch's watermark is the latest
    record time of all earlier batches less ``delay_ms``.  A late word still counts
    in those of its windows that end after the watermark.
    """
    return late_window_counts(spark, data_dir, delay_ms).drop("span")


def late_window_counts(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    """The rows of :func:`kafka_late_window_count` with their ``span``, all rows of a span in one task."""
    records = kafka_records(spark, data_dir)
    # watermarks are found without the text
    arrived = first_arrivals(records.select(*RECORD_KEY, F.col("timestamp").alias("ts")).distinct(), kafka_arrivals(spark, data_dir))
    arrived = arrived.select(*RECORD_KEY, "ts", F.floor(F.unix_millis("arrived_at") / BATCH_MS).alias("batch"))
    marks = latest_before(arrived, BATCH_MS).select("batch", (F.col("seen") - delay_ms).alias("mark"))
    marked = arrived.join(marks, "batch").select(*RECORD_KEY, "mark")
    lines = message_values(records, dedup=False).repartition(*RECORD_KEY).distinct().join(marked, RECORD_KEY)
    span_ms = window_span(WINDOW_MS, BATCH_MS)
    words = tokenize(_deal_by_time(lines.select("ts", "line", "mark"), span_ms, WINDOW_MS + BATCH_MS), SPACE)
    pane = batch_end_ms("ts", BATCH_MS)
    first_open = F.coalesce((F.floor(F.col("mark") / BATCH_MS) + 1) * BATCH_MS, pane)
    counted = words.select("span", "word", pane.alias("pane"), F.greatest(pane, first_open).alias("first")).where(F.col("first") < F.col("pane") + WINDOW_MS)
    partial = counted.groupBy("span", "pane", "first", "word").count()
    ends = F.sequence("first", F.col("pane") + WINDOW_MS - BATCH_MS, F.lit(BATCH_MS).cast("long"))
    counts = partial.select("span", F.explode(ends).alias("batch_ms"), "word", "count").groupBy("span", "batch_ms", "word")
    return _own_rows(counts.agg(F.sum("count").alias("cnt")), span_ms)


KAFKA_LATE_WINDOW_COUNT_SQL = f"""WITH {KAFKA_WORDS_CTE},
a AS (SELECT topic, partition, "offset", min(arrived_at) AS arrived_at FROM kafka_arrivals GROUP BY ALL),
l AS (SELECT topic, partition, "offset", epoch_us(ts) // 1000 AS t, epoch_us(arrived_at) // 1000 // 2000 AS b
      FROM kafka_lines JOIN a USING (topic, partition, "offset")),
m AS (SELECT b, max(max(t)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS mark FROM l GROUP BY b),
w AS (SELECT word, t, mark FROM kafka_words JOIN l USING (topic, partition, "offset") JOIN m USING (b))
SELECT (t // 2000 + 1 + i) * 2000 AS batch_ms, word, count(*) AS cnt FROM w, range(3) r(i)
WHERE mark IS NULL OR (t // 2000 + 1 + i) * 2000 > mark GROUP BY 1, 2"""


def kafka_top_k(spark: SparkSession, data_dir: str, k: int = 10, interval_ms: int = BATCH_MS) -> DataFrame:
    """The ``k`` most frequent words of each batch."""
    return top_k(kafka_word_count(spark, data_dir, interval_ms=interval_ms), k).select(
        "batch_ms", "word", "cnt", "rnk"
    )


KAFKA_TOP_K_SQL = f"""WITH {KAFKA_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
           FROM kafka_words GROUP BY 1, 2)
SELECT batch_ms, word, cnt, row_number() OVER (PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rnk
FROM counts QUALIFY rnk <= 10"""


def kafka_window_top_k(
    spark: SparkSession, data_dir: str, k: int = 10, window_ms: int = WINDOW_MS, slide_ms: int = BATCH_MS
) -> DataFrame:
    """The ``k`` most frequent words of each complete sliding window."""
    return top_k(_window_counts(spark, data_dir, None, window_ms, slide_ms), k, group=["span", "batch_ms"]).select(
        "batch_ms", "word", "cnt", "rnk"
    )


KAFKA_WINDOW_TOP_K_SQL = f"""WITH {KAFKA_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
           FROM kafka_words GROUP BY 1, 2),
sliding AS (SELECT batch_ms + 2000 * i AS batch_ms, word, sum(cnt)::BIGINT AS cnt
            FROM counts, range(3) r(i) GROUP BY 1, 2)
SELECT batch_ms, word, cnt, row_number() OVER (PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rnk
FROM sliding QUALIFY rnk <= 10"""


def hourly_word_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per topic and hour (batch_ms is the hour's end)."""
    words = kafka_words(spark, data_dir).select("topic", "ts", "word")
    return batch_counts(words, 3_600_000, by=["topic"]).select("topic", "batch_ms", "word", "cnt")


HOURLY_WORD_COUNTS_BY_TOPIC_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT topic, ((epoch_us(ts) // 1000) // 3600000 + 1) * 3600000 AS batch_ms, word, count(*) AS cnt
FROM kafka_words GROUP BY 1, 2, 3"""


def write_hourly_word_counts(counts: DataFrame, path: str) -> None:
    """Save hourly counts as Parquet partitioned by topic and hour.

    Dynamic partition overwrite replaces only the hours being written, so a
    backfill of some hours leaves the others in place.
    """
    from wordstream.streaming.sinks import folder_writers

    (
        counts.repartition(folder_writers(counts.sparkSession), "topic", "batch_ms")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_ms")
        .parquet(path)
    )


# --- state over the whole stream ------------------------------------------


def first_seen_words(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS) -> DataFrame:
    """Each word's first batch and its count there.

    Both are fixed-width, so they aggregate by hash and partly before the shuffle.
    """
    counts = kafka_word_count(spark, data_dir, interval_ms=interval_ms)
    return counts.groupBy("word").agg(F.min("batch_ms").alias("first_batch_ms"), F.min_by("cnt", "batch_ms").alias("cnt"))


FIRST_SEEN_WORDS_SQL = f"""WITH {KAFKA_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
           FROM kafka_words GROUP BY 1, 2)
SELECT word, batch_ms AS first_batch_ms, cnt FROM counts
QUALIFY row_number() OVER (PARTITION BY word ORDER BY batch_ms) = 1"""


def cumulative_word_counts(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS) -> DataFrame:
    """Per batch and word: the batch count and the running total since the start.

    Counts are made where the text of their time is.  The running sum is computed in two levels (per word and day, plus the
    carried totals of earlier days), so a dominant word is never sorted by a
    single task.
    """
    words = _timed_words(spark, data_dir, 30 * interval_ms).select("span", "ts", "word")
    counts = batch_counts(words, interval_ms, by=["span"]).drop("span")
    return running_total(counts, ["word"], "batch_ms", "cnt", "total").select("batch_ms", "word", "cnt", "total")


CUMULATIVE_WORD_COUNTS_SQL = f"""WITH {KAFKA_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
           FROM kafka_words GROUP BY 1, 2)
SELECT batch_ms, word, cnt, (sum(cnt) OVER (PARTITION BY word ORDER BY batch_ms))::BIGINT AS total
FROM counts"""


def trending_words(
    spark: SparkSession, data_dir: str, k: int = 10, window_ms: int = 60_000, slide_ms: int = 10_000
) -> DataFrame:
    """Per window end, the ``k`` words whose count rose most since the previous window."""
    span_ms = window_span(window_ms, slide_ms)
    words = _timed_words(spark, data_dir, span_ms, window_ms + slide_ms).select("span", "ts", "word")
    return _own_rows(window_rises(words, window_ms, slide_ms, k, by=["span"]), span_ms).drop("span")


TRENDING_WORDS_SQL = f"""WITH {KAFKA_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 10000 + 1) * 10000 AS batch_ms, word, count(*) AS cnt
           FROM kafka_words GROUP BY 1, 2),
sliding AS (SELECT batch_ms + 10000 * i AS batch_ms, word, sum(cnt)::BIGINT AS cnt
            FROM counts, range(6) r(i) GROUP BY 1, 2),
rises AS (SELECT s.batch_ms, s.word, s.cnt, s.cnt - coalesce(p.cnt, 0) AS rise
          FROM sliding s LEFT JOIN sliding p ON p.word = s.word AND p.batch_ms = s.batch_ms - 10000)
SELECT batch_ms, row_number() OVER (PARTITION BY batch_ms ORDER BY rise DESC, word) AS rnk, word, cnt, rise
FROM rises WHERE rise > 0 QUALIFY rnk <= 10"""


# --- volume ----------------------------------------------------------------


def batch_volume_stats(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS) -> DataFrame:
    """Records, words, raw bytes and records per second of each batch."""
    recs = dedup_records(kafka_records(spark, data_dir).select("topic", "partition", "offset", "timestamp", "value"))
    lines = recs.select(
        F.col("timestamp").alias("ts"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("line"),
        F.octet_length("value").alias("nbytes"),
    )
    return batch_stats(lines, interval_ms, SPACE, bytes_col=F.col("nbytes"))


BATCH_VOLUME_STATS_SQL = f"""WITH {KAFKA_LINES_CTE}
SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, count(*) AS n_lines,
       coalesce(sum(len(CASE WHEN line IS NULL THEN NULL
                             WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END)), 0)::BIGINT AS n_words,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
       count(*) / 2.0 AS lines_per_sec
FROM kafka_lines GROUP BY 1"""


# --- distributions and fits --------------------------------------------------


def digit_distribution(spark: SparkSession, data_dir: str, prefix: str = "bench.digits") -> DataFrame:
    """Per digit topic: digit words, their count per digit 0-9, and a chi-square statistic.

    The ten counts come from one pass of conditional counts, so the aggregate
    stays partial before the shuffle.
    """
    recs = kafka_records(spark, data_dir).where(F.col("topic").startswith(prefix))
    words = tokenize(message_values(recs), SPACE).select("topic", "word")
    digits = words.where(F.col("word").rlike("^[0-9]$"))
    counts = digits.groupBy("topic").agg(
        *[F.count_if(F.col("word") == F.lit(str(d))).alias(f"d{d}") for d in range(10)]
    )
    arr = F.array(*[F.coalesce(F.col(f"d{d}"), F.lit(0)).cast("long") for d in range(10)])
    n = F.aggregate(F.col("digit_counts"), F.lit(0).cast("long"), lambda acc, x: acc + x)
    expected = F.col("n") / F.lit(10.0)
    chi = F.aggregate(
        F.col("digit_counts"), F.lit(0.0), lambda acc, x: acc + (x - expected) * (x - expected) / expected
    )
    topics = recs.select("topic").distinct()
    out = topics.join(counts, "topic", "left").select("topic", arr.alias("digit_counts"))
    out = out.withColumn("n", n)
    return out.select("topic", "n", "digit_counts", F.when(F.col("n") > 0, chi).alias("chi2"))


_DIGIT_SUMS = ", ".join(f"coalesce(sum(CASE WHEN d.digit = {i} THEN d.c END), 0)" for i in range(10))

DIGIT_DISTRIBUTION_SQL = f"""WITH {KAFKA_WORDS_CTE},
topics AS (SELECT DISTINCT topic FROM kafka_records WHERE starts_with(topic, 'bench.digits')),
d AS (SELECT topic, word::INTEGER AS digit, count(*) AS c FROM kafka_words
      WHERE starts_with(topic, 'bench.digits') AND regexp_full_match(word, '[0-9]') GROUP BY 1, 2),
arr AS (SELECT t.topic, [{_DIGIT_SUMS}]::BIGINT[] AS digit_counts
        FROM topics t LEFT JOIN d ON d.topic = t.topic GROUP BY t.topic)
SELECT topic, list_sum(digit_counts)::BIGINT AS n, digit_counts,
       CASE WHEN list_sum(digit_counts) > 0 THEN
         list_sum(list_transform(digit_counts, lambda x: (x - list_sum(digit_counts) / 10.0) ^ 2 / (list_sum(digit_counts) / 10.0)))
       END AS chi2
FROM arr"""


def kafka_topic_batch_counts(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS) -> DataFrame:
    """Word counts per topic and 2-second batch: each topic's share of a multi-topic run's batches.

    Summed over topics this equals ``kafka_word_count``.
    """
    words = _timed_words(spark, data_dir, 30 * interval_ms)
    return batch_counts(words, interval_ms, by=["span", "topic"]).select("topic", "batch_ms", "word", "cnt")


KAFKA_TOPIC_BATCH_COUNTS_SQL = f"""WITH {KAFKA_WORDS_CTE}
SELECT topic, ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt
FROM kafka_words GROUP BY 1, 2, 3"""
