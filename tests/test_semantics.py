"""Splitting, batching and window rules on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from wordstream.functions.text import split_space, split_whitespace
from wordstream.operators.counts import batch_counts
from wordstream.operators.tokenize import tokenize
from wordstream.operators.topk import preview, top_k

# line, split on single spaces, split on whitespace runs (expected values of Java's String.split)
SPLITS = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    ("a b ", ["a", "b"], ["a", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    ("", [""], [""]),
    (" ", [], []),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("a\nb", ["a\nb"], ["a", "b"]),
    ("a \n", ["a", "\n"], ["a"]),
    ("a\u000bb", ["a\u000bb"], ["a", "b"]),
    ("a b", ["a b"], ["a b"]),
    ("When when,", ["When", "when,"], ["When", "when,"]),
    ("\t\r\n", ["\t\r\n"], []),
    ("  x  ", ["", "", "x"], ["", "x"]),
]


def test_java_split_vectors(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SPLITS] + [(None,)], "line string")
    got = df.select("line", split_space("line").alias("a"), split_whitespace("line").alias("b")).collect()
    want = {s: (a, b) for s, a, b in SPLITS}
    for row in got:
        if row.line is None:
            assert row.a is None and row.b is None
        else:
            assert (row.a, row.b) == want[row.line], repr(row.line)


def test_positions_are_one_based(spark):
    df = spark.createDataFrame([(1, " a  b")], "id long, line string")
    rows = tokenize(df, "space", with_pos=True).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in rows] == [(1, ""), (2, "a"), (3, ""), (4, "b")]


def _words(spark, rows):
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(base + dt.timedelta(seconds=s), line) for s, line in rows], "ts timestamp, line string")
    return tokenize(lines, "space")


ROWS = [(0, "a b a"), (1, "b c"), (2, "a c"), (6, "d")]


def _as_map(df, value="cnt"):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r.batch_ms, {})[r.word] = r[value]
    return out


def test_tumbling_batches(spark):
    got = _as_map(batch_counts(_words(spark, ROWS), 2000))
    assert got == {2000: {"a": 2, "b": 2, "c": 1}, 4000: {"a": 1, "c": 1}, 8000: {"d": 1}}


def test_top_one_and_preview(spark):
    counts = batch_counts(_words(spark, ROWS), 2000)
    top = {r.batch_ms: (r.word, r.cnt, r.rnk) for r in top_k(counts, 1).collect()}
    assert top == {2000: ("a", 2, 1), 4000: ("a", 1, 1), 8000: ("d", 1, 1)}
    first = sorted((r.batch_ms, r.pos, r.word) for r in preview(counts, 2).collect())
    assert first == [(2000, 1, "a"), (2000, 2, "b"), (4000, 1, "a"), (4000, 2, "c"), (8000, 1, "d")]


def test_ties_break_by_binary_word_order(spark):
    # upper case sorts before lower case, and the empty word first
    counts = spark.createDataFrame(
        [(2000, "b", 3), (2000, "B", 3), (2000, "", 3), (2000, "é", 3), (2000, "z", 1)],
        "batch_ms long, word string, cnt long",
    )
    got = [r.word for r in top_k(counts, 4).orderBy("rnk").collect()]
    assert got == ["", "B", "b", "é"]


def test_batch_end_is_exclusive_and_truncated(spark):
    ts = [dt.datetime(2024, 3, 4, 0, 0, 1, 999999, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 4, 0, 0, 2, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t, "x") for t in ts], "ts timestamp, line string")
    got = sorted(r.batch_ms for r in batch_counts(tokenize(df), 2000).collect())
    start = int(dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == [start + 2000, start + 4000]


def test_invalid_utf8_decodes_per_subpart(spark):
    from wordstream.functions.text import count_replacements, decode_lenient, is_valid_utf8

    # made-up corrupted byte strings
    vals = [b"a\xffb", b"\xc3\xff\xbc", b"ok", b"", None, b"\xe2\x82"]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in vals], "v binary")
    rows = df.select(decode_lenient("v").alias("d"), is_valid_utf8("v").alias("ok"), count_replacements("v").alias("n")).collect()
    assert [r.d for r in rows] == [v.decode("utf-8", "replace") if v is not None else None for v in vals]
    assert [r.ok for r in rows] == [False, False, True, True, True, False]
    assert [r.n for r in rows][:2] == [1, 3]
    assert rows[5].n == 1


def test_genuine_replacement_characters_are_not_ill_formed(spark):
    from wordstream.functions.text import count_replacements

    rows = [(b"a\xffb\xef\xbf\xbd",), (b"\xef\xbf\xbd",), (b"\xff\xfe",), (None,)]
    df = spark.createDataFrame(rows, "value binary")
    assert [r[0] for r in df.select(count_replacements("value")).collect()] == [1, 0, 2, None]


def test_a_load_of_no_messages_has_no_rows(spark):
    from pyspark.sql import functions as F

    from wordstream.operators.generate import expand_ids

    assert expand_ids(spark.createDataFrame([("f", 0), ("g", 2)], "feeder string, n long"), F.col("n")).count() == 2
