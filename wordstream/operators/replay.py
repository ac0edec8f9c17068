"""What spans of time hold, counted without comparing every record with every span.

The starts and ends of all spans on a topic cut its time into cells, so a record lies
in one cell and a span is a row of whole cells.  Records are counted per cell.  Blocks
of 1, 2, 4, ... cells then add up what their cells hold, and each span adds up the few
blocks that cover it.  Distinct things are kept as bits, 64 to a number, so that adding
up is a bitwise or.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
#: words are dealt into so many sets, each numbered by one task
WORD_SETS = 4096


@dataclass
class Cells:
    """``covering``: the blocks of each span; ``blocks``: the cells of each block; ``times``: when covered cells begin and end, by minute."""

    covering: DataFrame
    blocks: DataFrame
    times: DataFrame

    @classmethod
    def of(cls, spans: DataFrame) -> Cells:
        """Cells of ``spans``, which have ``topic, start_us, end_us`` (exclusive) and any columns that name them."""
        names = [c for c in spans.columns if c not in ("topic", "start_us", "end_us")]
        spans = spans.where("start_us < end_us")
        moves = F.array(F.struct(F.col("start_us").alias("t"), F.lit(1).alias("n")), F.struct(F.col("end_us").alias("t"), F.lit(-1).alias("n")))
        steps = spans.select("topic", F.explode(moves).alias("m")).groupBy("topic", "m.t").agg(F.sum("m.n").alias("n"))
        by_time = Window.partitionBy("topic").orderBy("t")
        steps = steps.select(
            "topic",
            "t",
            F.row_number().over(by_time).cast("long").alias("cell"),
            F.lead("t").over(by_time).alias("until"),
            F.sum("n").over(by_time).alias("active"),
        )
        minutes = F.sequence(F.floor(F.col("t") / MINUTE_US), F.floor((F.col("until") - 1) / MINUTE_US))
        times = steps.where("active > 0").select("topic", "cell", F.col("t").alias("from"), "until", F.explode(minutes).alias("minute"))

        opening = steps.select("topic", F.col("t").alias("start_us"), F.col("cell").alias("low"))
        closing = steps.select("topic", F.col("t").alias("end_us"), F.col("cell").alias("high"))
        placed = spans.join(opening, ["topic", "start_us"]).join(closing, ["topic", "end_us"])
        # blocks that cover the cells from low up to before high: at each level at most one at either side
        sides = placed.select(*names, "topic", "low", "high", F.explode(F.expr("sequence(0, length(bin(high - low)) - 1)")).alias("level")).select(
            *names, "topic", "level", F.expr("shiftright(low + shiftleft(1L, level) - 1, level)").alias("l"), F.expr("shiftright(high, level)").alias("r")
        )
        ends = F.array(F.when(F.col("l") % 2 == 1, F.col("l")), F.when(F.col("r") % 2 == 1, F.col("r") - 1))
        covering = sides.where("l < r").select(*names, "topic", "level", F.explode(ends).alias("block")).where("block is not null")
        inside = F.expr("sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")
        blocks = covering.select("topic", "level", "block").distinct().select("*", F.explode(inside).alias("cell"))
        return cls(covering, blocks, times)

    def place(self, records: DataFrame, ts_col: str) -> DataFrame:
        """``records`` with their ``cell``; those in no span are left out."""
        us = F.unix_micros(ts_col)
        timed = records.withColumn("us", us).withColumn("minute", F.floor(us / MINUTE_US))
        held = timed.join(F.broadcast(self.times), ["topic", "minute"]).where("us >= from and us < until")
        return held.select(*records.columns, "cell")

    def add_up(self, found: DataFrame, by: list[str], names: list[str]) -> DataFrame:
        """``bits`` and ``n`` of ``found`` (topic, cell, ``by``) for each span, called by ``names``, and ``by``."""
        total = [F.bit_or("bits").alias("bits"), F.sum("n").alias("n")]
        block = ["topic", "level", "block"]
        held = found.join(F.broadcast(self.blocks), ["topic", "cell"]).groupBy(*block, *by).agg(*total)
        return held.join(F.broadcast(self.covering), block).groupBy(*names, *by).agg(*total)


def words_as_bits(words: DataFrame, tasks: int) -> DataFrame:
    """``topic, cell, set, part, bits, n`` from counted words (``topic, cell, word, n``), made by ``tasks`` tasks.

    Words are numbered in order within their set; a part has 64 of them, one to a bit.
    """
    dealt = words.withColumn("set", F.pmod(F.xxhash64("word"), F.lit(WORD_SETS))).repartition(tasks, "set")
    number = F.dense_rank().over(Window.partitionBy("set").orderBy("word"))
    numbered = dealt.select("topic", "cell", "set", "n", number.alias("number"))
    one = F.expr("shiftleft(1L, number & 63)")
    return numbered.groupBy("topic", "cell", "set", F.expr("shiftright(number, 6)").alias("part")).agg(F.bit_or(one).alias("bits"), F.sum("n").alias("n"))


def seconds_as_bits(records: DataFrame, ts_col: str) -> DataFrame:
    """``topic, cell, part, bits, n``: the seconds that hold records, 64 to a part."""
    timed = records.select("topic", "cell", F.unix_seconds(ts_col).alias("s"))
    return timed.groupBy("topic", "cell", F.expr("shiftright(s, 6)").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias("bits"), F.count(F.lit(1)).alias("n")
    )
