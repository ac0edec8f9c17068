"""Which runs shared the cluster with others, by a sweep over their starts and ends.

The number of active runs changes only at starts and ends, so it is a step function
over those times.  A run's peak is the maximum of the steps inside it.  It is read
from maxima over blocks of 1, 2, 4, ... steps, of which a handful cover any stretch,
instead of comparing the run with every other one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.operators.running import running_total

DAY_US = 86_400_000_000


def run_contention(runs: DataFrame) -> DataFrame:
    """``run_id, n_overlaps, peak_runs`` of runs that are active from ``started_at`` up to before ``ended_at``.

    ``n_overlaps`` is the number of other runs active at some moment of a run,
    ``peak_runs`` the most runs at one moment, itself included.  Runs without an end
    or with none after their start are never active.
    """
    active = runs.select("run_id", F.unix_micros("started_at").alias("start"), F.unix_micros("ended_at").alias("end")).where("start < end")
    moves = active.select(F.explode(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("starts")), F.struct(F.col("end").alias("t"), F.lit(0).alias("starts")))).alias("m"))
    steps = moves.groupBy("m.t").agg(F.sum("m.starts").alias("starts"), F.sum(1 - F.col("m.starts")).alias("ends"), F.lit(1).alias("one"))
    for value, name in (("starts", "started"), ("ends", "ended"), ("one", "place")):
        steps = running_total(steps, [], "t", value, name, bucket=DAY_US)
    steps = steps.withColumn("active", F.col("started") - F.col("ended"))

    levels = max(1, steps.count().bit_length() + 1)
    level = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    blocks = steps.select(level.alias("level"), "place", "active").groupBy("level", F.expr("shiftright(place, level)").alias("block")).agg(F.max("active").alias("peak"))

    opening = steps.select(F.col("t").alias("start"), F.col("place").alias("low"), F.col("ended").alias("ended_before"))
    closing = steps.select(F.col("t").alias("end"), F.col("place").alias("high"), (F.col("started") - F.col("starts")).alias("started_before"))
    placed = active.join(opening, "start").join(closing, "end")
    placed = placed.withColumn("n_overlaps", F.col("started_before") - F.col("ended_before") - 1)
    # blocks that cover the steps from low up to before high: at each level at most one at either side
    sides = placed.select("run_id", "n_overlaps", level.alias("level"), "low", "high").select(
        "run_id", "n_overlaps", "level", F.expr("shiftright(low + shiftleft(1L, level) - 1, level)").alias("l"), F.expr("shiftright(high, level)").alias("r")
    )
    ends = F.array(F.when(F.col("l") % 2 == 1, F.col("l")), F.when(F.col("r") % 2 == 1, F.col("r") - 1))
    covering = sides.where("l < r").select("run_id", "n_overlaps", "level", F.explode(ends).alias("block"))
    return covering.join(blocks, ["level", "block"]).groupBy("run_id", "n_overlaps").agg(F.max("peak").alias("peak_runs"))
