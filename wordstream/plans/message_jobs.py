"""Batch plans of the message word-count job over stored feeder messages.

Each stored row is one whole message; words are split on runs of ASCII
whitespace; time is the arrival time.  Feeder settings are a small fixed
table, joined by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.functions.text import WHITESPACE
from wordstream.functions.timing import batch_end_ms, floor_to, to_ms
from wordstream.operators.counts import batch_counts, count_words
from wordstream.operators.generate import pool_table, pooled_draws, rejected_feeders
from wordstream.operators.generate import pooled_messages as _generate
from wordstream.operators.stats import batch_stats
from wordstream.operators.tokenize import spread_narrow, tokenize
from wordstream.operators.topk import top_k
from wordstream.plans.sql_common import MESSAGE_WORDS_CTE, split_whitespace
from wordstream.sources.messages import message_stream_lines as _timed_messages
from wordstream.sources.tables import actor_messages, feeder_configs

BATCH_MS = 2_000


def message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timed_messages(actor_messages(spark, data_dir))


def message_words(spark: SparkSession, data_dir: str, with_pos: bool = False) -> DataFrame:
    return tokenize(spread_narrow(message_lines(spark, data_dir)), WHITESPACE, with_pos=with_pos)


def message_stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timed line per whole message; null payloads keep a null line."""
    return message_lines(spark, data_dir)


MESSAGE_STREAM_LINES_SQL = """SELECT msg_id, feeder, received_at AS ts, payload AS line FROM actor_messages"""


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace-separated word of every message with its 1-based position."""
    return message_words(spark, data_dir, with_pos=True).select("msg_id", "pos", "word")


TOKENIZE_WHITESPACE_SQL = f"""WITH {MESSAGE_WORDS_CTE}
SELECT msg_id, pos::INTEGER AS pos, word FROM message_words"""


def count_words_by_feeder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word per feeder over all messages."""
    return count_words(message_words(spark, data_dir).select("feeder", "word"), by=["feeder"])


COUNT_WORDS_BY_FEEDER_SQL = f"""WITH {MESSAGE_WORDS_CTE}
SELECT feeder, word, count(*) AS cnt FROM message_words GROUP BY 1, 2"""


def message_word_count(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS) -> DataFrame:
    """Word counts per batch of arrival time."""
    return batch_counts(message_words(spark, data_dir).select("ts", "word"), interval_ms)


MESSAGE_WORD_COUNT_SQL = f"""WITH {MESSAGE_WORDS_CTE}
SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM message_words GROUP BY 1, 2"""


def message_batch_stats(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS) -> DataFrame:
    """Messages, words, bytes and messages per second of each batch."""
    return batch_stats(message_lines(spark, data_dir), interval_ms, WHITESPACE)


MESSAGE_BATCH_STATS_SQL = f"""SELECT ((epoch_us(received_at) // 1000) // 2000 + 1) * 2000 AS batch_ms, count(*) AS n_lines,
       coalesce(sum(len({split_whitespace('payload')})), 0)::BIGINT AS n_words,
       coalesce(sum(octet_length(encode(payload))), 0)::BIGINT AS n_bytes,
       count(*) / 2.0 AS lines_per_sec
FROM actor_messages GROUP BY 1"""


def feeder_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each batch of messages."""
    return top_k(message_word_count(spark, data_dir), k).select("batch_ms", "rnk", "word", "cnt")


FEEDER_TOP_K_SQL = f"""WITH {MESSAGE_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM message_words GROUP BY 1, 2)
SELECT batch_ms, row_number() OVER (PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rnk, word, cnt
FROM counts QUALIFY rnk <= 10"""


# --- validation against feeder settings --------------------------------------


def _with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = feeder_configs(spark, data_dir).select("feeder", "message_bytes", "vocabulary", "messages_per_sec")
    return actor_messages(spark, data_dir).join(configs, "feeder", "left")


def _conforms() -> F.Column:
    """A payload is exactly ``m`` vocabulary words, each followed by one space."""
    m = F.floor(F.col("message_bytes") / 5).cast("int")
    parts = F.split(F.col("payload"), " ", -1)
    words_ok = F.forall(F.slice(parts, 1, F.greatest(m, F.lit(1))), lambda w: F.array_contains(F.col("vocabulary"), w))
    shaped = (F.size(parts) == m + 1) & (F.element_at(parts, -1) == F.lit("")) & words_ok
    ok = F.when(m <= 0, F.col("payload") == F.lit("")).otherwise(shaped)
    return F.coalesce(F.col("vocabulary").isNotNull() & F.col("payload").isNotNull() & ok, F.lit(False))


def message_pool_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feeder: messages, distinct conforming payloads, non-conforming messages, pool law."""
    checked = _with_settings(spark, data_dir).withColumn("conforms", _conforms())
    per_feeder = checked.groupBy("feeder").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct(F.when(F.col("conforms"), F.col("payload"))).alias("n_distinct"),
        F.count_if(~F.col("conforms")).alias("n_bad"),
        F.max(F.col("vocabulary").isNotNull()).alias("known"),
    )
    return per_feeder.select(
        "feeder", "n_messages", "n_distinct", "n_bad", (F.col("known") & (F.col("n_distinct") <= 20)).alias("ok")
    )


def nonconforming_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that do not fit their feeder's settings, for the quarantine table."""
    checked = _with_settings(spark, data_dir).withColumn("conforms", _conforms())
    return checked.where(~F.col("conforms")).select("msg_id", "feeder", "received_at", "payload")


MESSAGE_POOL_CHECK_SQL = """WITH j AS (
  SELECT a.feeder, a.payload, c.vocabulary, (c.message_bytes // 5)::INTEGER AS m,
         string_split(a.payload, ' ') AS parts
  FROM actor_messages a LEFT JOIN feeder_configs c USING (feeder)),
k AS (SELECT feeder, payload, vocabulary,
             coalesce(vocabulary IS NOT NULL AND payload IS NOT NULL AND
               CASE WHEN m <= 0 THEN payload = ''
                    ELSE len(parts) = m + 1 AND parts[-1] = ''
                         AND list_bool_and(list_transform(parts[1:m], lambda w: list_contains(vocabulary, w))) END,
               false) AS conforms
      FROM j)
SELECT feeder, count(*) AS n_messages, count(DISTINCT CASE WHEN conforms THEN payload END) AS n_distinct,
       count(*) FILTER (WHERE NOT conforms) AS n_bad,
       bool_or(vocabulary IS NOT NULL) AND count(DISTINCT CASE WHEN conforms THEN payload END) <= 20 AS ok
FROM k GROUP BY feeder"""


def feeder_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered against configured message rate, per feeder with messages and settings."""
    per_sec = actor_messages(spark, data_dir).select("feeder", floor_to(to_ms("received_at"), 1000).alias("sec"))
    per_sec = per_sec.groupBy("feeder", "sec").agg(F.count(F.lit(1)).alias("c"))
    per_feeder = per_sec.groupBy("feeder").agg(
        F.sum("c").cast("long").alias("n_messages"),
        F.count(F.lit(1)).alias("active_seconds"),
        F.max("c").cast("long").alias("peak_rate"),
    )
    configs = feeder_configs(spark, data_dir).select("feeder", F.col("messages_per_sec").alias("configured"))
    joined = per_feeder.join(configs, "feeder")
    return joined.select(
        "feeder",
        "n_messages",
        "active_seconds",
        (F.col("n_messages") / F.col("active_seconds")).cast("double").alias("mean_rate"),
        "peak_rate",
        "configured",
    )


FEEDER_RATE_CHECK_SQL = """WITH s AS (SELECT feeder, (epoch_us(received_at) // 1000) // 1000 AS sec, count(*) AS c
           FROM actor_messages GROUP BY 1, 2)
SELECT s.feeder, sum(c)::BIGINT AS n_messages, count(*) AS active_seconds, sum(c) / count(*) AS mean_rate,
       max(c)::BIGINT AS peak_rate, any_value(f.messages_per_sec) AS configured
FROM s JOIN feeder_configs f USING (feeder) GROUP BY s.feeder"""


# --- generated load -----------------------------------------------------------

POOL_SEED = 42


def pooled_messages(spark: SparkSession, data_dir: str, seconds: int = 60, seed: int = POOL_SEED) -> DataFrame:
    """Each valid feeder's generated load, drawn from its pool of 20 messages."""
    return _generate(feeder_configs(spark, data_dir), seconds, seed)


def pooled_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeders left out of the generated load for a rate that is not positive."""
    return rejected_feeders(feeder_configs(spark, data_dir))


def _draw_sql(n: str, *parts: str) -> str:
    return f"(('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 8))::BIGINT % {n})"


POOLED_MESSAGES_SQL = f"""WITH f AS (
  SELECT feeder, messages_per_sec::BIGINT AS rate, epoch_us(started_at) AS start_us,
         (message_bytes // 5)::INTEGER AS m, vocabulary
  FROM feeder_configs WHERE messages_per_sec > 0),
pool AS (
  SELECT feeder, j,
         CASE WHEN m <= 0 THEN '' ELSE
           array_to_string(list_transform(range(1, m + 1),
             lambda p: vocabulary[{_draw_sql('len(vocabulary)', '42', 'feeder', "'pool'", 'j', 'p')} + 1] || ' '), '')
         END AS line
  FROM f, range(20) t(j)),
rows AS (SELECT feeder, rate, start_us, unnest(range(rate * 60)) AS id FROM f)
SELECT r.feeder, r.id, make_timestamptz(r.start_us + (r.id * 1000000) // r.rate) AS ts, p.line
FROM rows r JOIN pool p ON p.feeder = r.feeder AND p.j = {_draw_sql('20', '42', 'r.feeder', 'r.id')}"""


def pooled_load_word_count(
    spark: SparkSession, data_dir: str, seconds: int = 60, seed: int = POOL_SEED, interval_ms: int = BATCH_MS
) -> DataFrame:
    """The message job run on each feeder's generated load: counts per feeder and batch.

    Every generated row carries one of its feeder's 20 pool messages, so rows
    are first counted per (feeder, batch, pool message) and only the pool
    messages are split into words; each word's count is the sum of
    ``messages x occurrences in the message``.  This equals splitting every
    row.  A feeder too small for a word sends empty messages, each of which
    counts as one empty word.
    """
    configs = feeder_configs(spark, data_dir)
    draws = pooled_draws(configs, seconds, seed)
    per_pool = draws.groupBy("feeder", batch_end_ms("ts", interval_ms).alias("batch_ms"), "pool_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    pool = pool_table(configs, seed)
    pool_words = count_words(tokenize(pool, WHITESPACE, keep=["feeder", "pool_id"]), by=["feeder", "pool_id"])
    joined = per_pool.join(pool_words, ["feeder", "pool_id"])
    return joined.groupBy("feeder", "batch_ms", "word").agg(
        F.sum(F.col("n") * F.col("cnt")).cast("long").alias("cnt")
    )


POOLED_LOAD_WORD_COUNT_SQL = f"""WITH load AS ({POOLED_MESSAGES_SQL}),
w AS (SELECT feeder, ts, unnest({split_whitespace('line')}) AS word FROM load)
SELECT feeder, ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM w GROUP BY 1, 2, 3"""


def feeder_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feeder's vocabulary words with their count and share of its received words.

    Pool messages draw words uniformly, so shares near 1/10 are expected; a
    vocabulary word never received has count 0.  ``chi2`` (same on every row of
    a feeder) measures the departure from uniform over the vocabulary.
    Words outside the vocabulary are left out of the rows but counted in the
    total.
    """
    counts = count_words_by_feeder(spark, data_dir)
    configs = feeder_configs(spark, data_dir).select("feeder", F.explode(F.array_distinct("vocabulary")).alias("word"))
    totals = counts.groupBy("feeder").agg(F.sum("cnt").alias("total"))
    vocab = configs.join(totals, "feeder")
    rows = vocab.join(counts, ["feeder", "word"], "left").select(
        "feeder", "word", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"), "total"
    )
    from pyspark.sql.window import Window

    per_feeder = Window.partitionBy("feeder")
    in_vocab = F.sum("cnt").over(per_feeder)
    expected = in_vocab / F.count(F.lit(1)).over(per_feeder)
    chi = F.sum(F.try_divide((F.col("cnt") - expected) * (F.col("cnt") - expected), expected)).over(per_feeder)
    return rows.select(
        "feeder",
        "word",
        "cnt",
        F.try_divide(F.col("cnt"), F.col("total")).cast("double").alias("share"),
        F.when(in_vocab > 0, chi).cast("double").alias("chi2"),
    )
