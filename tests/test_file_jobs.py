"""File-job plans against DuckDB, the pair-text round trip and the replication law."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from wordstream.plans import file_jobs as FJ
from wordstream.sources.tables import corpus_files

CASES = [
    ("text_stream_lines", FJ.text_stream_lines, FJ.TEXT_STREAM_LINES_SQL),
    ("file_word_count", FJ.file_word_count, FJ.FILE_WORD_COUNT_SQL),
    ("file_word_count_preview", FJ.file_word_count_preview, FJ.FILE_WORD_COUNT_PREVIEW_SQL),
    ("file_top_k", FJ.file_top_k, FJ.FILE_TOP_K_SQL),
    ("count_words_total", FJ.count_words_total, FJ.COUNT_WORDS_TOTAL_SQL),
    ("save_pair_text", FJ.save_pair_text, FJ.SAVE_PAIR_TEXT_SQL),
    ("kafka_records_from_files", FJ.kafka_records_from_files, FJ.KAFKA_RECORDS_FROM_FILES_SQL),
    ("corpus_word_count", FJ.corpus_word_count, FJ.CORPUS_WORD_COUNT_SQL),
    ("replicate_corpus", FJ.replicate_corpus, FJ.REPLICATE_CORPUS_SQL),
    ("replicated_corpus_word_count", FJ.replicated_corpus_word_count, FJ.REPLICATED_CORPUS_WORD_COUNT_SQL),
    ("file_arrival_audit", FJ.file_arrival_audit, FJ.FILE_ARRIVAL_AUDIT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, which, name, query, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(rows_of_spark(query(spark, d)), rows_of_duck(duck(d), sql), name)


def test_pair_text_round_trip(spark, sf_dir, scratch):
    pairs = FJ.save_pair_text(spark, sf_dir)
    out = os.path.join(scratch, "pairs")
    # words here never hold LF, so the default line separator is safe
    FJ.write_pair_text(pairs, out)
    back = FJ.read_pair_text(spark, out)
    want = FJ.file_word_count(spark, sf_dir)
    assert_same_rows(rows_of_spark(back), rows_of_spark(want), "round trip")
    # writing one batch again replaces only that batch's folder
    one = pairs.agg(F.min("batch_ms")).first()[0]
    FJ.write_pair_text(pairs.where(F.col("batch_ms") == one), out)
    assert_same_rows(rows_of_spark(FJ.read_pair_text(spark, out)), rows_of_spark(want), "replay")


def test_pairs_with_commas_and_brackets(spark, scratch):
    # made-up words that hold the pair syntax itself
    rows = [(2000, "a,b", 3), (2000, "(x)", 1), (4000, "", 2), (4000, "c\rd\t", 5)]
    counts = spark.createDataFrame(rows, "batch_ms long, word string, cnt long")
    from wordstream.functions.text import format_pair

    out = os.path.join(scratch, "pairs-odd")
    FJ.write_pair_text(counts.select("batch_ms", format_pair("word", "cnt").alias("value")), out)
    back = sorted(tuple(r) for r in FJ.read_pair_text(spark, out).collect())
    assert back == sorted(rows)


def test_replication_equals_counting_every_copy(spark, sf_dir):
    from wordstream.operators.counts import batch_counts
    from wordstream.operators.tokenize import tokenize

    copies = FJ.replicate(corpus_files(spark, sf_dir), rounds=7)
    brute = batch_counts(tokenize(copies.select("ts", "line"), "space"), 2000)
    fast = FJ.replicated_corpus_word_count(spark, sf_dir, rounds=7)
    assert_same_rows(rows_of_spark(fast), rows_of_spark(brute), "replication")


def test_write_one_file_per_copy(spark, sf_dir, scratch):
    copies = FJ.replicate(corpus_files(spark, sf_dir), rounds=2)
    out = os.path.join(scratch, "landing")
    FJ.write_replicated_corpus(copies, out)
    names = sorted(os.listdir(out))
    folders = [n for n in names if n.startswith("file_name=")]
    assert len(folders) == copies.select("file_name").distinct().count()
    for f in folders:
        parts = [p for p in os.listdir(os.path.join(out, f)) if p.startswith("part-")]
        assert len(parts) == 1
