"""Feeder messages pushed to a receiver, stored as an append-only table.

Each row is one whole message, even when it holds newlines: a message is
never split into lines on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def message_stream_lines(messages: DataFrame) -> DataFrame:
    """``msg_id, feeder, ts, line``: one row per message, null payloads kept."""
    return messages.select("msg_id", "feeder", F.col("received_at").alias("ts"), F.col("payload").alias("line"))


def read_message_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    text_col: str = "payload",
    ts_col: str | None = "received_at",
    glob: str | None = None,
) -> DataFrame:
    """Stream an appended message table (Parquet) as ``ts, line`` plus its other columns.

    The schema is fixed by the caller.  Without ``ts_col`` the arrival time is
    the trigger's processing time.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.parquet(path)
    ts = F.col(ts_col) if ts_col else F.current_timestamp()
    others = [c for c in raw.columns if c not in (text_col, ts_col)]
    return raw.select(*others, ts.alias("ts"), F.col(text_col).alias("line"))
