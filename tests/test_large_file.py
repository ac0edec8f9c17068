"""One text file read by several tasks: numbered lines equal those of a plain reader."""

from __future__ import annotations

import os
import random

import pytest

from wordstream.sources.files import large_file_lines


@pytest.mark.parametrize("mark, last", [("﻿", "\n"), ("", ""), ("", "\n")])
def test_lines_and_byte_offsets_of_a_file_in_ranges(spark, scratch, mark, last):
    pick = random.Random(4)
    pieces = ["ü", "a b", "\r", "", "﻿", "日本", "\t", " "]
    # made-up lines, one of them longer than several ranges
    lines = ["".join(pick.choice(pieces) for _ in range(pick.randrange(12))) for _ in range(3000)] + ["x€" * 20_000] + ["end"]
    body = (mark + "\n".join(lines) + last).encode()
    path = os.path.join(scratch, f"large-{len(mark)}{len(last)}.txt")
    with open(path, "wb") as file:
        file.write(body)
    want, start = [], 0
    for number, line in enumerate((body[:-1] if last else body).split(b"\n")):
        want.append((number, start, line.decode()))
        start += len(line) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9973")
    try:
        got = large_file_lines(spark, path)
        assert got.rdd.getNumPartitions() > 4
        assert sorted(map(tuple, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_empty_file_has_no_lines(spark, scratch):
    path = os.path.join(scratch, "empty.txt")
    open(path, "w").close()
    assert large_file_lines(spark, path).count() == 0
