"""Command line for the live word-count jobs.

    python -m wordstream.streaming.cli file-word-count --folder /landing --interval 2 --flag 1 \\
        --checkpoint /ckpt/files --output /out/files
    python -m wordstream.streaming.cli kafka-word-count --servers b1:9092 --topics a,b --interval 2 \\
        --flag 1 --checkpoint /ckpt/kafka --output /out/kafka
    python -m wordstream.streaming.cli message-word-count --table /messages --interval 2 --flag 0 \\
        --checkpoint /ckpt/messages

``--flag`` 0 prints the first ten pairs of every batch, 1 saves every batch;
any other value is rejected before the query starts.  Every job needs a
checkpoint folder, so a restarted job resumes after its last committed batch.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordstream.functions.timing import seconds_to_ms
from wordstream.sources.files import read_text_stream
from wordstream.sources.kafka import read_kafka_stream
from wordstream.sources.messages import read_message_stream
from wordstream.sources.tables import ACTOR_MESSAGES
from wordstream.streaming import jobs
from wordstream.streaming.sinks import check_flag


def _positive_int(text: str) -> int:
    value = int(text)
    if value <= 0:
        raise argparse.ArgumentTypeError("must be a positive integer")
    return value


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wordstream.streaming.cli", description="Live word counts per batch.")
    sub = p.add_subparsers(dest="job", required=True)

    def common(q):
        q.add_argument("--interval", type=_positive_int, default=2, help="batch interval in seconds")
        q.add_argument("--flag", type=int, required=True, help="0 print each batch, 1 save each batch")
        q.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        q.add_argument("--output", help="folder of saved batches (needed to save)")

    f = sub.add_parser("file-word-count", help="words of files landing in a folder")
    f.add_argument("--folder", required=True)
    f.add_argument("--since", help="skip files modified before this ISO time")
    f.add_argument("--top", type=_positive_int, help="only the most frequent words of each batch")
    common(f)

    k = sub.add_parser("kafka-word-count", help="words of Kafka message values")
    k.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    k.add_argument("--topics", required=True, help="comma-separated topics; a repeated name counts once")
    k.add_argument("--group-prefix")
    k.add_argument("--min-partitions", type=_positive_int)
    k.add_argument("--window", type=_positive_int, help="count over windows of this many seconds, sliding by the interval")
    k.add_argument("--top", type=_positive_int, help="only the most frequent words of each batch")
    common(k)

    m = sub.add_parser("message-word-count", help="whitespace-separated words of an appended message table")
    m.add_argument("--table", required=True, help="folder of the appended Parquet message table")
    common(m)
    return p


def start(spark: SparkSession, args: argparse.Namespace):
    """Start the job the parsed arguments describe and return its streaming query."""
    flag = check_flag(args.flag)
    interval_ms = seconds_to_ms(args.interval)
    trigger = {"processingTime": f"{args.interval} seconds"}
    if args.job == "file-word-count":
        lines = read_text_stream(spark, args.folder, since=args.since)
        return jobs.file_word_count(lines, flag, args.checkpoint, args.output, interval_ms, trigger, top=args.top)
    if args.job == "kafka-word-count":
        records = read_kafka_stream(spark, args.servers, args.topics, args.group_prefix, args.min_partitions)
        window_ms = seconds_to_ms(args.window) if args.window else None
        return jobs.kafka_word_count(
            records, flag, args.checkpoint, args.output, None, interval_ms, trigger, window_ms=window_ms, top=args.top
        )
    messages = read_message_stream(spark, args.table, ACTOR_MESSAGES)
    return jobs.message_word_count(messages, flag, args.checkpoint, args.output, interval_ms, trigger)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"wordstream-{args.job}").getOrCreate()
    query = start(spark, args)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
