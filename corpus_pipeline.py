"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet and reads it back as the next stage's
documents, so a lost executor never sets the pipeline back by more than a stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordstream.llm import stages
from wordstream.llm.staging import stage

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("private_data", stages.mask_private_data),
    ("mix", stages.mix_to_target_weights),
    ("pack", stages.pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order on the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name)
    return docs
