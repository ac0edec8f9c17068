"""Intermediate tables in the folder that all executors share.

A staged table cuts the lineage: work before it is not repeated when it is read
twice, and an executor lost later costs only the tasks that read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wordstream.sources.folders import shared_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the table read back.

    The files stay until the checkpoint folder is cleared, since the returned
    DataFrame reads them lazily.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
