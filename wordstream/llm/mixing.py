"""Mixing sources to target weights.

Every document gets an exponential key ``-ln(u) / weight`` (Efraimidis and
Spirakis), where ``u`` is a hash of its id and ``weight`` its quality.  Taking a
source's documents in key order is weighted sampling without replacement.  A
source whose target exceeds its size is first taken whole, once per complete
epoch; the rest of the target comes from the documents with the smallest keys.

The running total over a source is never computed in one task.  Sizes are first
summed by source and slice of the key range; only the slice in which the budget
runs out is put in order.  The result is one cut per source, a table with a row
per source, and each document is compared with its source's cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.llm.staging import stage

#: slices of the key range of each source
SLICES = 1 << 16
#: most sources whose table of cuts is sent to every executor; beyond, it is joined by shuffle
BROADCAST_SOURCES = 100_000

SYMBOLS = "#*$%&|<>!"


def text_quality(text: Column) -> Column:
    """Sampling weight between 0.1 and 1: the share of characters that are not mark-up-like symbols."""
    share = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(share, F.lit(0.1)))


def sampling_key(id_col: Column, size: Column, weight: Column, seed: int) -> Column:
    """Exponential key of a document; equal on every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, size), 11)
    return -F.log((bits.cast("double") + 0.5) / float(1 << 53)) / weight


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Targets of ``sizes`` (source, source_size): ``share`` of the total, split by weight, capped.

    Sources in code point order, null last, take ``weights`` in turn.  No target
    exceeds ``max_epochs`` times its source's size; what a capped source leaves
    is shared again by weight among the others.
    """
    everywhere = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)).cast("int") + 1)
    cap = F.col("source_size") * float(max_epochs)
    order = everywhere.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # with the sources sorted by cap per weight, those before the first one that its level leaves below the cap are capped
    level = (F.col("total") * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("total", F.sum("source_size").over(everywhere))
        .withColumn("level", level)
        .withColumn("free", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("common", F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everywhere)["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def per_source(table: DataFrame, sources: int) -> DataFrame:
    """``table``, which has a row per source, marked for broadcast if the sources are few enough."""
    return F.broadcast(table) if sources <= BROADCAST_SOURCES else table


def source_cuts(keyed: DataFrame, targets: DataFrame, sources: int) -> DataFrame:
    """Per source: complete epochs, and the last (key, id, size) that the fractional epoch takes.

    ``keyed`` has source, id, size and key.  The document in which the budget
    runs out is left; in its place comes the filler, the one behind the cut whose
    size is nearest to the words still missing.
    """
    sliced = keyed.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES))
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    same = F.col("t.source").eqNullSafe(F.col("s.source"))
    last = (
        sums.withColumn("upto", F.sum("slice_size").over(running))
        .alias("s")
        .join(budgets.alias("t"), same)
        .where(F.col("upto") > F.col("budget"))
        .groupBy(F.col("t.source").alias("source"))
        .agg(F.min_by(F.struct("slice", (F.col("upto") - F.col("slice_size")).alias("before"), "budget"), "slice").alias("at"))
        .select("source", "at.*")
    )
    order = Window.partitionBy("s.source").orderBy("key", "id", "size")
    inside = (
        sliced.alias("s")
        .join(per_source(last, sources).alias("t"), same & (F.col("s.slice") == F.col("t.slice")))
        .withColumn("upto", F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("upto") <= F.col("budget"))
        .groupBy(F.col("s.source").alias("source"))
        .agg(F.max(F.struct("key", "id", "size")).alias("inside"), F.max("upto").alias("upto"))
    )
    cuts = (
        budgets.alias("t")
        .join(last.alias("s"), same, "left")
        .select("t.*", "slice", "before")
        .alias("t")
        .join(inside.alias("s"), same, "left")
        .select("t.source", "source_size", "target", "epochs", "slice", "inside", (F.col("budget") - F.coalesce("upto", "before")).alias("gap"))
    )
    document = F.struct("s.key", "s.id", "s.size")
    off = F.abs(F.col("gap") - F.col("s.size"))
    filler = (
        sliced.alias("s")
        .join(per_source(cuts, sources).alias("t"), same)
        .where((F.col("s.slice") >= F.col("t.slice")) & (off < F.col("gap")))
        .where(F.col("inside").isNull() | (F.col("s.slice") > F.col("t.slice")) | (document > F.col("inside")))
        .groupBy(F.col("s.source").alias("source"))
        .agg(F.min(F.struct(off.alias("off"), document.alias("document")))["document"].alias("filler"))
    )
    return cuts.alias("t").join(filler.alias("s"), same, "left").select("t.*", "filler").drop("gap")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    *,
    share: float = 1.0,
    max_epochs: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column,
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each document.

    A null source is a source of its own.  Documents of size 0 add nothing and
    may be taken or left.  Repeated rows are separate documents, but copies of
    one id and size lie on the same side of the cut.  An empty table gives an
    empty result.  Result columns replace columns of ``docs`` of the same name.
    """
    quality = F.lit(1.0) if quality is None else quality
    keyed = stage(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"), quality.alias("quality"))
        .select("id", "source", "size", sampling_key(F.col("id"), F.col("size"), F.col("quality"), seed).alias("key")),
        "mix-keys",
    )
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sizes, weights, share, max_epochs), "mix-targets")
    sources = targets.count()
    cuts = per_source(stage(source_cuts(keyed, targets, sources), "mix-cuts").select(F.struct("*").alias("_cut")), sources)
    document = F.struct(F.col("_key").alias("key"), F.col(id_col).alias("id"), F.col("size"))
    taken_part = (
        F.col("_cut.slice").isNull()
        | (F.floor((1 - F.exp(-F.col("_key"))) * SLICES) < F.col("_cut.slice"))
        | F.coalesce(document <= F.col("_cut.inside"), F.lit(False))
        | F.coalesce(document == F.col("_cut.filler"), F.lit(False))
    )
    fraction = F.col("_cut.target") > F.col("_cut.epochs") * F.col("_cut.source_size")
    return (
        docs.withColumn("_quality", quality)
        .withColumn("size", size.cast("long"))
        .withColumn("_key", sampling_key(F.col(id_col), F.col("size"), F.col("_quality"), seed))
        .join(cuts, F.col(source_col).eqNullSafe(F.col("_cut.source")))
        .withColumn("source_size", F.col("_cut.source_size"))
        .withColumn("target", F.col("_cut.target"))
        .withColumn("copies", F.col("_cut.epochs") + F.when(fraction & taken_part, 1).otherwise(0))
        .drop("_quality", "_key", "_cut")
    )
