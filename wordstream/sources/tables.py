"""Fixed schemas and readers for the stored inputs of the word-count jobs.

Schemas are declared, never inferred: a reader that guesses types would turn
a malformed file into silently different data.  Every reader takes the folder
that holds the tables as an argument and returns a lazy DataFrame, so Catalyst
can push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KAFKA_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

KAFKA_ARRIVALS = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)

FILE_LINES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("file_modified", TimestampType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

CORPUS_FILES = StructType([StructField("name", StringType()), StructField("body", StringType())])

ACTOR_MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("feeder", StringType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

FEEDER_CONFIGS = StructType(
    [
        StructField("feeder", StringType()),
        StructField("message_bytes", IntegerType()),
        StructField("messages_per_sec", IntegerType()),
        StructField("vocabulary", ArrayType(StringType())),
        StructField("started_at", TimestampType()),
    ]
)

STREAM_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("app_id", StringType()),
        StructField("job", StringType()),
        StructField("args", StringType()),
        StructField("batch_interval_s", IntegerType()),
        StructField("window_s", IntegerType()),
        StructField("output_flag", IntegerType()),
        StructField("source", StringType()),
        StructField("started_at", TimestampType()),
        StructField("stopped_at", TimestampType()),
    ]
)

BATCH_REPORTS = StructType(
    [
        StructField("app_id", StringType()),
        StructField("reported_at", TimestampType()),
        StructField("batch_time", TimestampType()),
        StructField("input_records", LongType()),
        StructField("scheduling_delay_ms", LongType()),
        StructField("processing_delay_ms", LongType()),
        StructField("total_delay_ms", LongType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "kafka_records": KAFKA_RECORDS,
    "kafka_arrivals": KAFKA_ARRIVALS,
    "file_lines": FILE_LINES,
    "file_rewrites": FILE_LINES,
    "corpus_files": CORPUS_FILES,
    "actor_messages": ACTOR_MESSAGES,
    "feeder_configs": FEEDER_CONFIGS,
    "stream_runs": STREAM_RUNS,
    "batch_reports": BATCH_REPORTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table as an append-only stream of its files.

    The table may be a single Parquet file beside others in ``data_dir``; the
    stream watches the folder and takes only files of that table.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kafka_records")


def kafka_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kafka_arrivals")


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_lines")


def file_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_rewrites")


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def actor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actor_messages")


def feeder_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feeder_configs")


def stream_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_runs")


def batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_reports")
