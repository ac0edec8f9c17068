"""Batch plans of the file word-count job and its producer, over stored landed lines.

``file_lines`` holds the lines of text files as a watched-folder reader sees
them.  Each file version (path, modification time) counts once; a line's time
is its file's modification time.  The live job in
``wordstream.streaming.jobs`` applies the same operators to a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.functions.text import SPACE, format_pair, pair_count, pair_word
from wordstream.functions.timing import batch_end_ms
from wordstream.operators.counts import batch_counts, count_words
from wordstream.operators.tokenize import tokenize
from wordstream.operators.topk import preview, top_k
from wordstream.plans.sql_common import FILE_LINES_CTE, FILE_WORDS_CTE, split_space
from wordstream.sources.files import LINE_KEY, corpus_lines, text_stream_lines as _timed_lines
from wordstream.sources.kafka import to_kafka_records
from wordstream.sources.tables import corpus_files, file_lines

BATCH_MS = 2_000


def file_words(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """``file_path, ts, word`` for every word of every file version, once."""
    lines = _timed_lines(file_lines(spark, data_dir), since)
    return tokenize(lines.select("file_path", "ts", "line"), SPACE)


def text_stream_lines(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Timed lines of landed files, each version once."""
    return _timed_lines(file_lines(spark, data_dir), since)


TEXT_STREAM_LINES_SQL = f"""WITH {FILE_LINES_CTE}
SELECT file_path, line_no, file_modified AS ts, line FROM file_lines_once"""


def file_word_count(spark: SparkSession, data_dir: str, interval_ms: int = BATCH_MS, since=None) -> DataFrame:
    """Word counts per batch of arrival (file modification) time."""
    return batch_counts(file_words(spark, data_dir, since).select("ts", "word"), interval_ms)


FILE_WORD_COUNT_SQL = f"""WITH {FILE_WORDS_CTE}
SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM file_words GROUP BY 1, 2"""


def file_word_count_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` pairs of each batch in word order, as printing shows them."""
    return preview(file_word_count(spark, data_dir), n).select("batch_ms", "word", "cnt", "pos")


FILE_WORD_COUNT_PREVIEW_SQL = f"""WITH {FILE_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM file_words GROUP BY 1, 2)
SELECT batch_ms, word, cnt, row_number() OVER (PARTITION BY batch_ms ORDER BY word) AS pos
FROM counts QUALIFY pos <= 10"""


def file_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each batch of landed files."""
    return top_k(file_word_count(spark, data_dir), k).select("batch_ms", "word", "cnt", "rnk")


FILE_TOP_K_SQL = f"""WITH {FILE_WORDS_CTE},
counts AS (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM file_words GROUP BY 1, 2)
SELECT batch_ms, word, cnt, row_number() OVER (PARTITION BY batch_ms ORDER BY cnt DESC, word) AS rnk
FROM counts QUALIFY rnk <= 10"""


def count_words_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all landed lines, without batches."""
    return count_words(file_words(spark, data_dir).select("word"))


COUNT_WORDS_TOTAL_SQL = f"""WITH {FILE_WORDS_CTE}
SELECT word, count(*) AS cnt FROM file_words GROUP BY word"""


def save_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts rendered as ``(word,cnt)`` text, the saved form of the file job."""
    counts = file_word_count(spark, data_dir)
    return counts.select("batch_ms", "word", format_pair("word", "cnt").alias("value"))


SAVE_PAIR_TEXT_SQL = f"""WITH {FILE_WORDS_CTE}
SELECT batch_ms, word, '(' || word || ',' || cnt || ')' AS value
FROM (SELECT ((epoch_us(ts) // 1000) // 2000 + 1) * 2000 AS batch_ms, word, count(*) AS cnt FROM file_words GROUP BY 1, 2)"""


def write_pair_text(pairs: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write ``batch_ms, value`` rows as one folder of text lines per batch.

    Lines end with ``line_sep`` (LF by default).  Words keep CR and tabs, so
    the reader must split on the same separator only.

    Dynamic partition overwrite replaces exactly the batches being written, so
    writing a batch again (a replay) leaves no partial or doubled folder.
    """
    from wordstream.streaming.sinks import folder_writers

    writer = (
        pairs.select("batch_ms", "value")
        .repartition(folder_writers(pairs.sparkSession), "batch_ms")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_ms")
    )
    writer.option("lineSep", line_sep).text(path)


def read_pair_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read saved pair text back to ``batch_ms, word, cnt`` (the word ends at the last comma)."""
    raw = spark.read.format("text").option("lineSep", line_sep).load(path)
    return raw.select(
        F.col("batch_ms").cast("long").alias("batch_ms"),
        pair_word("value").alias("word"),
        pair_count("value").alias("cnt"),
    )


def kafka_records_from_files(spark: SparkSession, data_dir: str, topic: str = "wordcount.in") -> DataFrame:
    """Keyless Kafka records of one topic, one per landed line, ready for the Kafka sink."""
    lines = file_lines(spark, data_dir).select(*LINE_KEY, "line").distinct()
    return to_kafka_records(lines, topic)


KAFKA_RECORDS_FROM_FILES_SQL = f"""WITH {FILE_LINES_CTE}
SELECT file_path, file_modified, line_no, 'wordcount.in' AS topic, NULL::BLOB AS key, encode(line) AS value
FROM file_lines_once"""


# --- the corpus and its copies ---------------------------------------------


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the source corpus, all files together."""
    return count_words(tokenize(corpus_lines(corpus_files(spark, data_dir)), SPACE).select("word"))


_CORPUS_LINES = """corpus_lines AS (
  SELECT name, unnest(CASE WHEN body = '' THEN []::VARCHAR[]
                           ELSE string_split(CASE WHEN suffix(body, chr(10)) THEN substr(body, 1, length(body) - 1) ELSE body END, chr(10)) END) AS line,
         unnest(generate_series(0, len(CASE WHEN body = '' THEN []::VARCHAR[]
                           ELSE string_split(CASE WHEN suffix(body, chr(10)) THEN substr(body, 1, length(body) - 1) ELSE body END, chr(10)) END) - 1)) AS line_no
  FROM corpus_files
)"""

CORPUS_WORD_COUNT_SQL = f"""WITH {_CORPUS_LINES}
SELECT word, count(*) AS cnt FROM (SELECT unnest({split_space('line')}) AS word FROM corpus_lines) GROUP BY word"""

REPLICATION_START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def replicate(
    corpus: DataFrame, rounds: int = 1000, step_s: float = 1.0, start: dt.datetime = REPLICATION_START
) -> DataFrame:
    """The whole corpus copied once per round: ``file_name, round, ts, line_no, line``.

    Copy ``r`` of file ``name`` is ``name-r`` timed ``start + r * step``.  Each
    line is expanded by a generator (no join), so the work spreads with the
    lines.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    start_us = int(start.timestamp() * 1_000_000)
    step_us = int(round(step_s * 1_000_000))
    # a corpus is a few large files: spread their lines before each is copied `rounds` times
    spread = max(8, corpus.sparkSession.sparkContext.defaultParallelism * 4)
    lines = corpus_lines(corpus).repartition(spread, "name", "line_no")
    copies = lines.select("name", "line_no", "line", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    return copies.select(
        F.concat_ws("-", "name", F.col("round").cast("string")).alias("file_name"),
        F.col("round").cast("int").alias("round"),
        F.timestamp_micros(F.lit(start_us) + F.col("round").cast("long") * F.lit(step_us)).alias("ts"),
        "line_no",
        "line",
    )


def replicate_corpus(spark: SparkSession, data_dir: str, rounds: int = 1000) -> DataFrame:
    """The folder load: every corpus file copied once per round, timed by round."""
    return replicate(corpus_files(spark, data_dir), rounds)


REPLICATE_CORPUS_SQL = f"""WITH {_CORPUS_LINES}
SELECT name || '-' || r AS file_name, r::INTEGER AS round,
       make_timestamptz(1709510400000000 + r * 1000000) AS ts, line_no, line
FROM corpus_lines, range(1, 1001) t(r)"""


def write_replicated_corpus(copies: DataFrame, path: str) -> None:
    """Write one text file per copy name, lines in order, as the producer lands them."""
    (
        copies.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(path)
    )


def replicated_corpus_word_count(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 1000,
    step_s: float = 1.0,
    start: dt.datetime = REPLICATION_START,
    interval_ms: int = BATCH_MS,
) -> DataFrame:
    """Word counts per batch of the replicated corpus landing one round per step.

    Copies are identical, so words are counted once per corpus (partial
    aggregate) and only those per-word counts are expanded over the rounds and
    summed per batch.  The result equals counting every copied line.
    """
    start_us = int(start.timestamp() * 1_000_000)
    step_us = int(round(step_s * 1_000_000))
    once = corpus_word_count(spark, data_dir)
    per_round = once.select("word", "cnt", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    ts = F.timestamp_micros(F.lit(start_us) + F.col("round").cast("long") * F.lit(step_us))
    timed = per_round.select(batch_end_ms(ts, interval_ms).alias("batch_ms"), "word", "cnt")
    return timed.groupBy("batch_ms", "word").agg(F.sum("cnt").cast("long").alias("cnt"))


REPLICATED_CORPUS_WORD_COUNT_SQL = f"""WITH {_CORPUS_LINES},
once AS (SELECT word, count(*) AS cnt FROM (SELECT unnest({split_space('line')}) AS word FROM corpus_lines) GROUP BY word),
batches AS (SELECT ((1709510400000 + r * 1000) // 2000 + 1) * 2000 AS batch_ms, count(*) AS n
            FROM range(1, 1001) t(r) GROUP BY 1)
SELECT batch_ms, word, (cnt * n)::BIGINT AS cnt FROM once, batches"""


# --- audit -------------------------------------------------------------------


def file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file version: size, repeated listings, rewrite number and late arrival.

    ``version`` numbers a path's modification times.  A path splits at its
    last ``-`` into base and round; a version is ``out_of_order`` when a copy
    of the same base with a higher round was modified earlier.  That check is
    a suffix minimum over one row per (base, round), so it never compares
    versions pairwise.
    """
    raw = file_lines(spark, data_dir)
    per_line = raw.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.length("line")).alias("chars")
    )
    versions = per_line.groupBy("file_path", "file_modified").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("chars").cast("long").alias("n_chars"),
        (F.max("copies") > 1).alias("listed_twice"),
    )
    by_path = Window.partitionBy("file_path").orderBy("file_modified")
    versions = versions.withColumn("version", F.rank().over(by_path).cast("int"))
    versions = versions.withColumn("base", F.regexp_extract("file_path", "^(.*)-[^-]*$", 1)).withColumn(
        "round", F.expr("try_cast(regexp_extract(file_path, '-([^-]*)$', 1) AS INT)")
    )
    rounds = versions.where(F.col("round").isNotNull()).groupBy("base", "round").agg(
        F.min("file_modified").alias("first_modified")
    )
    later = Window.partitionBy("base").orderBy(F.col("round").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rounds = rounds.select("base", "round", F.min("first_modified").over(later).alias("later_min"))
    out = versions.join(rounds, on=["base", "round"], how="left")
    return out.select(
        "file_path",
        "file_modified",
        "n_lines",
        "n_chars",
        "listed_twice",
        "version",
        F.coalesce(F.col("later_min") < F.col("file_modified"), F.lit(False)).alias("out_of_order"),
    )


FILE_ARRIVAL_AUDIT_SQL = """WITH per_line AS (
  SELECT file_path, file_modified, line_no, count(*) AS copies, any_value(line) AS line
  FROM file_lines GROUP BY 1, 2, 3),
v AS (SELECT file_path, file_modified, count(*) AS n_lines, sum(length(line))::BIGINT AS n_chars,
             max(copies) > 1 AS listed_twice,
             regexp_extract(file_path, '^(.*)-[^-]*$', 1) AS base,
             try_cast(regexp_extract(file_path, '-([^-]*)$', 1) AS INTEGER) AS round
      FROM per_line GROUP BY 1, 2)
SELECT a.file_path, a.file_modified, a.n_lines, a.n_chars, a.listed_twice,
       (SELECT count(DISTINCT b.file_modified) FROM v b
         WHERE b.file_path = a.file_path AND b.file_modified < a.file_modified)::INTEGER + 1 AS version,
       coalesce(EXISTS (SELECT 1 FROM v c WHERE c.base = a.base AND c.round > a.round
                        AND c.file_modified < a.file_modified), false) AS out_of_order
FROM v a"""
