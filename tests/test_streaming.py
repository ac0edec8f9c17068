"""Live jobs on small made-up streams: late data, restarts, replays, print mode, metrics upsert."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from wordstream.plans.file_jobs import read_pair_text

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _drop(folder, name, table, n):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    t = time.time() - 1000 + n
    os.utime(path, (t, t))


def _lines_table(rows):
    return pa.table(
        {
            "ts": pa.array([EPOCH + dt.timedelta(seconds=s) for s, _ in rows], pa.timestamp("us", tz="UTC")),
            "line": pa.array([line for _, line in rows], pa.string()),
        }
    )


def _pairs(spark, out, sep="\n"):
    got: dict = {}
    for r in read_pair_text(spark, out, sep).collect():
        got.setdefault(r.batch_ms, {})[r.word] = r.cnt
    return got


def test_both_modes_of_the_text_stream_give_the_same_lines(spark, scratch):
    from wordstream.sources.files import read_text_stream

    inbox = os.path.join(scratch, "line-ends")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "doc"), "wb") as f:  # made-up text with a byte-order mark, CR LF and a lone CR
        f.write("\ufeffa b\r\na c\rd\n\ne".encode())
    got = []
    for name, numbered in (("plain", False), ("numbered", True)):
        stream = read_text_stream(spark, inbox, with_line_no=numbered).select("line")
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        got.append(sorted(r.line for r in spark.table(name).collect()))
    assert got[0] == got[1] and "a c\rd" in got[0]


def test_command_line_runs_the_message_job(spark, scratch):
    from wordstream.streaming import cli

    run = os.path.join(scratch, "cli")
    table = os.path.join(run, "messages")
    os.makedirs(table)
    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    # made-up feeder messages, one with a newline and a leading tab
    rows = [(1, "feeder-00", t0, "Alfa beta "), (2, "feeder-00", t0 + dt.timedelta(seconds=1), "\tbeta\nbeta ")]
    schema = pa.schema([("msg_id", pa.int64()), ("feeder", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")), ("payload", pa.string())])
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), os.path.join(table, "m.parquet"))
    out = os.path.join(run, "out")
    args = cli.parser().parse_args(
        ["message-word-count", "--table", table, "--flag", "1", "--checkpoint", os.path.join(run, "ckpt"), "--output", out]
    )
    q = cli.start(spark, args)
    q.processAllAvailable()
    q.stop()
    t0_ms = int(t0.timestamp() * 1000)
    assert _pairs(spark, out) == {t0_ms + 2000: {"Alfa": 1, "beta": 3, "": 1}}
    with pytest.raises(ValueError):
        cli.start(spark, cli.parser().parse_args(["message-word-count", "--table", table, "--flag", "3", "--checkpoint", run]))
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["file-word-count", "--folder", "x", "--interval", "0", "--flag", "1", "--checkpoint", run])


def test_text_stream_lines_on_a_stream_matches_the_table(spark, small_dir):
    from wordstream.sources.files import text_stream_lines
    from wordstream.sources.tables import read_table, read_table_stream

    stream = text_stream_lines(read_table_stream(spark, small_dir, "file_lines"))
    q = stream.writeStream.format("memory").queryName("landed_lines").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT * FROM landed_lines")
    want = text_stream_lines(read_table(spark, small_dir, "file_lines"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
