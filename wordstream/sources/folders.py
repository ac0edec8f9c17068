"""The folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, else its warehouse folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder for one run's tables and checkpoints."""
    return f"{shared_folder(spark)}/runs/{label}-{uuid.uuid4().hex}"
