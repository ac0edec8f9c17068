"""The training-data operators applied to the stored tables.

Each function takes ``(spark, data_dir)`` and reads the tables it names from
that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm import (
    collocations,
    context_mixing,
    hard_negatives,
    line_quality,
    mixing,
    neighbours,
    packing,
    private_data,
    repetition,
    sharding,
    shingle_join,
    toxicity,
    url_filter,
)
from wordstream.llm.staging import stage
from wordstream.llm.training import labelled_sample
from wordstream.llm.words import fold, word_count


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 3, 1, 2 in turn and repeated at most twice."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing.text_quality(F.col("text")).alias("quality"))
    mixed = mixing.mix_sources(
        sized, (3, 1, 2), share=1.5, max_epochs=2.0, size=F.col("size"), quality=F.col("quality")
    )
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens; each piece with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    measured = read(spark, data_dir, "documents").select("doc_id", repetition.repetition_measures("text").alias("m"))
    failed = repetition.fails_base_rule(F.col("m"))
    return measured.select(
        "doc_id",
        *[F.col(f"m.{name}") for name in repetition.COUNTS],
        failed.alias("base_failed"),
        (~failed & ~repetition.repeats_too_much(F.col("m"))).alias("kept"),
        *[F.col(f"m.{name}") for name in repetition.SHARES],
    )


QUALITY_SAMPLE = 4_000
QUALITY_THRESHOLD = 0.3
TOXICITY_SAMPLE = 12_000
TOXICITY_THRESHOLD = 0.7


def quality_model(docs: DataFrame, labels: DataFrame) -> line_quality.LineModel:
    """Line model fitted on at most ``QUALITY_SAMPLE`` labelled documents outside the held-out fifth."""
    return line_quality.fit_sample(labelled_sample(docs, labels, "quality", fold(F.col("doc_id"), 5) != 0, QUALITY_SAMPLE))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its lines; a fifth of the labels is held out of the fitting."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, read(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), line_quality.quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by its terms and their pairs; a third of the labels is held out of the fitting."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read(spark, data_dir, "labels"), "toxic", fold(F.col("doc_id"), 3) != 1, TOXICITY_SAMPLE)
    model = toxicity.fit_sample(sample)
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host rules, else by the words of its URL."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "words", "odds")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 80% alike."""
    return shingle_join.near_duplicate_groups(read(spark, data_dir, "documents"), n=5, percent=80)


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private spans of every document: counts by pattern, a checksum of the pattern spans, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = private_data.fit_corpus(docs)
    found = docs.select("doc_id", private_data.private_spans(model, F.col("text")).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*private_data.PATTERN_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, private_data.PATTERN_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the nine tenths that are not held out."""
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    model = context_mixing.fit(docs.where(fold(F.col("id"), 10) != 0))
    return context_mixing.score_texts(docs, model).select(
        F.col("id").alias("doc_id"),
        (fold(F.col("id"), 10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, data_dir, "documents").select("lang", "text"), max_words=3, least=10, top=2000)


SHARDS = 24


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards with the same mixture of sources and as many rows."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long").alias("size")
    # texts are read once; only their sizes and checksums are dealt
    docs = read(spark, data_dir, "documents").select("doc_id", "source", size, F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = sharding.interleave_sources(stage(docs, "shard-sizes"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh label is moved on by one, as if mislabelled."""
    vectors = read(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = vectors.select("vec_id", label.alias("label"), whole.alias("embedding"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 50 == 0, positives=5, negatives=3, low_percent=50, high_percent=95)
