"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, limit: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Text and label of at most ``limit`` labelled documents, chosen by a hash of their id.

    Rows without a label and rows for which ``usable`` is false are never read.
    The chosen ids are few by ``limit``, so they are sent to every executor.
    """
    chosen = (
        labels.where(usable & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(limit)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
