"""Stages of the corpus pipeline: each applies one operator and acts on its result.

Every stage works on all documents it is given.  Rows with nulls stay valid input:
a null text is an empty one, a null source a source of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm import line_quality, mixing, packing, private_data, queries, shingle_join
from wordstream.llm.staging import stage
from wordstream.llm.words import word_count


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines the quality model finds bad."""
    model = queries.quality_model(docs, queries.read(spark, data_dir, "labels"))
    return docs.where(line_quality.quality_score(model, F.col("text")) >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, null ids last.

    Texts alone decide, so different texts under one id all stay, and so does every
    document without words.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    # written with their numbers, as a second reading might number rows differently
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = shingle_join.near_duplicate_groups(numbered.select(row, "text"), id_col=row)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row)
    first = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return numbered.join(first, row, "left_semi").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace private spans by their kind and bring ``n_chars`` up to date."""
    masked = private_data.mask_private(private_data.fit_corpus(docs), F.col("text"))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    # documents travel as one column, so that no result column can replace one of theirs
    whole = docs.select("doc_id", "source", F.struct(*[docs[name] for name in docs.columns]).alias("document"))
    text = F.col("document.text")
    mixed = mixing.mix_sources(whole, (3, 1, 2), share=1.5, max_epochs=2.0, size=word_count(text), quality=mixing.text_quality(text))
    return mixed.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs)
