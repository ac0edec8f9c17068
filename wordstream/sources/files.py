"""Text files landing in a watched folder, and the corpus that is copied there.

A landed file is identified by its version: path plus modification time.  The
same path written again later is a new version whose lines count again; a file
listed twice with the same time is the same version and counts once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ["file_path", "file_modified", "line_no"]


def _since_filter(df: DataFrame, ts_col: str, since) -> DataFrame:
    if since is None:
        return df
    if isinstance(since, str):
        since = _dt.datetime.fromisoformat(since)
    if isinstance(since, _dt.datetime) and since.tzinfo is None:
        since = since.replace(tzinfo=_dt.timezone.utc)
    micros = int(since.timestamp() * 1_000_000) if isinstance(since, _dt.datetime) else int(since)
    return df.where(F.unix_micros(F.col(ts_col)) >= F.lit(micros))


def text_stream_lines(file_lines: DataFrame, since=None) -> DataFrame:
    """Timed lines of landed files: ``file_path, line_no, ts, line``, each version once.

    Rows repeated with equal path, time and line number appear once; versions
    modified before ``since`` are left out.  Works on a table or a stream; a stream
    keeps the keys of all lines as state, so that late versions are never dropped.
    The live file job keeps ranges of line numbers instead.
    """
    lines = _since_filter(file_lines, "file_modified", since).select(*LINE_KEY, "line")
    if lines.isStreaming:
        lines = lines.dropDuplicates(LINE_KEY)
    else:
        # copies of a listed line are exact, so distinct rows are distinct lines (a hash aggregate)
        lines = lines.distinct()
    return lines.select(
        "file_path",
        "line_no",
        F.col("file_modified").alias("ts"),
        "line",
    )


def read_text_stream(spark: SparkSession, folder: str, since=None, with_line_no: bool = False) -> DataFrame:
    """New files of ``folder`` as a line stream: ``file_path, ts, line`` (+ ``line_no``).

    The text source has a fixed one-column schema, so nothing is inferred.  A
    line's time is its file's modification time.  The source keeps a log of the
    files it has taken in its checkpoint, so after a restart only new files are
    read.  Each file is read whole and split at LF (a final LF adds no empty
    line): Spark's line reader would drop a byte-order mark, which belongs to the
    first word.  A file of 2 GB or more stops the stream with an error.
    """
    raw = spark.readStream.format("text").option("wholetext", "true").load(folder)
    body = F.col("value")
    trimmed = F.when(body.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(body)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("ts"),
        F.posexplode(F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n", -1))),
    ).select("file_path", "ts", F.col("pos").cast("long").alias("line_no"), F.col("col").alias("line"))
    return _since_filter(lines if with_line_no else lines.drop("line_no"), "ts", since)


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """Lines of each corpus file: ``name, line_no, line``.

    A body splits at LF; one final LF ends the last line without adding an
    empty one, and a CR before an LF stays in its line.  An empty body has no
    lines.
    """
    body = F.col("body")
    trimmed = F.when(body.endswith("\n"), F.expr("substring(body, 1, length(body) - 1)")).otherwise(body)
    parts = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n", -1))
    return corpus.select("name", F.posexplode(parts)).select(
        "name", F.col("pos").cast("long").alias("line_no"), F.col("col").alias("line")
    )


def _starts_with_mark(spark: SparkSession, path: str) -> bool:
    """Whether a file begins with a UTF-8 byte-order mark; reads three bytes."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        return [stream.read() for _ in range(3)] == [0xEF, 0xBB, 0xBF]
    finally:
        stream.close()


def large_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of one text file of any size: ``line_no`` from 0, ``byte_start``, ``line``.

    Spark reads the file in byte ranges, one or more to a task.  Lines and bytes are
    first counted per range; each task then numbers its own lines and adds what lies
    in the ranges before, so the text is neither shuffled nor sorted.  Only LF ends a
    line.  A CR and a byte-order mark stay in it, and nothing follows the last LF.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    # the line reader leaves out a mark at the start of the file
    mark = b"\xef\xbb\xbf" if _starts_with_mark(spark, path) else b""
    sizes = lines.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("line") + 1).alias("size")).collect()

    # a row for each range of the file, so this is small however many lines there are
    first: dict[int, tuple[int, int]] = {}
    line_no = byte_start = 0
    for row in sorted(sizes):
        first[row["block"]] = line_no, byte_start
        line_no, byte_start = line_no + row["n"], byte_start + row["size"] + (0 if byte_start else len(mark))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[int, int]] = {}
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            for low, high in zip(edges[:-1], edges[1:]):
                block, text = int(blocks[low]), batch.column("line")[low:high]
                if mark and block == 0 and block not in seen:
                    text = pa.concat_arrays([pa.array([mark + text[0].as_py()], text.type), text[1:]])
                number, start = seen.get(block, first[block])
                ends = start + np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64) + 1)
                seen[block] = number + len(text), int(ends[-1])
                starts = np.concatenate([[start], ends[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + len(text))), pa.array(starts), text], ["line_no", "byte_start", "line"])

    return lines.mapInArrow(number, "line_no long, byte_start long, line binary").withColumn("line", F.col("line").cast("string"))
