"""Plans over the versions of landed files: those that landed first and their later rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.functions.text import SPACE
from wordstream.operators.counts import count_words
from wordstream.operators.tokenize import tokenize
from wordstream.plans.sql_common import split_space
from wordstream.sources.tables import file_lines, file_rewrites

VERSION = ["file_path", "file_modified"]


def version_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all versions of all landed files, repeated listings included."""
    return file_lines(spark, data_dir).unionByName(file_rewrites(spark, data_dir))


def version_word_changes(lines: DataFrame) -> DataFrame:
    """Words of each version beside those of the version before: file_path, file_modified, word, cnt, prev_cnt.

    A word that a rewrite removed has ``cnt`` 0, one that it added ``prev_cnt`` 0; the
    first version of a path has none.  A version's counts are sent to itself and to
    the next version, and one aggregation brings both together.
    """
    lines = lines.select(*VERSION, "line_no", "line").distinct()
    path = Window.partitionBy("file_path").orderBy("file_modified")
    versions = lines.select(*VERSION).distinct().select(*VERSION, F.lag("file_modified").over(path).alias("before"), F.lead("file_modified").over(path).alias("after"))
    counts = count_words(tokenize(lines, SPACE).select(*VERSION, "word"), by=VERSION).join(versions, VERSION)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    own = F.struct(F.col("file_modified").alias("at"), F.col("cnt").alias("now"), F.when(F.col("before").isNotNull(), zero).otherwise(none).alias("prev"))
    following = F.struct(F.col("after").alias("at"), zero.alias("now"), F.col("cnt").alias("prev"))
    sent = counts.select("file_path", "word", F.explode(F.array(own, following)).alias("v")).where("v.at is not null")
    return (
        sent.groupBy("file_path", F.col("v.at").alias("file_modified"), "word")
        .agg(F.sum("v.now").alias("cnt"), F.sum("v.prev").alias("prev_cnt"))
        .select(*VERSION, "word", "cnt", "prev_cnt")
    )


def file_version_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every landed file version beside those of its previous version."""
    return version_word_changes(version_lines(spark, data_dir))


VERSION_WORDS_CTE = f"""lines AS (
  SELECT DISTINCT ON (file_path, file_modified, line_no) * FROM (SELECT * FROM file_lines UNION ALL SELECT * FROM file_rewrites)),
words AS (SELECT file_path, file_modified, unnest({split_space('line')}) AS word FROM lines)"""

FILE_VERSION_WORD_COUNT_SQL = f"""WITH {VERSION_WORDS_CTE},
v AS (SELECT file_path, file_modified, lag(file_modified) OVER (PARTITION BY file_path ORDER BY file_modified) AS before
      FROM (SELECT DISTINCT file_path, file_modified FROM lines)),
c AS (SELECT file_path, file_modified, word, count(*) AS cnt FROM words GROUP BY ALL),
old AS (SELECT v.file_path, v.file_modified, word, cnt FROM v JOIN c ON c.file_path = v.file_path AND c.file_modified = v.before)
SELECT file_path, file_modified, word, coalesce(c.cnt, 0) AS cnt, CASE WHEN v.before IS NOT NULL THEN coalesce(old.cnt, 0) END AS prev_cnt
FROM c FULL JOIN old USING (file_path, file_modified, word) JOIN v USING (file_path, file_modified)"""
