"""Training shards that each hold the mixture of the whole corpus.

The rows of every source are shuffled by a seeded hash and ranked.  A row's
fractional rank is its rank over the size of its source, so that rows of a small
source spread over the range from 0 to 1 as evenly as those of a large one.  In
the order of the fractional rank any stretch of rows has the corpus's mixture;
cutting the order into stretches of equal length gives the shards.

No source and no shard is ever sorted by one task.  The range is cut into slices,
rows are numbered within their slice, and the sizes of the slices before are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.llm.staging import stage

#: least slices of the range, and rows beyond which a slice is made smaller
SLICES = 1024
SLICE_ROWS = 1_000_000


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / float(1 << 53)


def numbered(rows: DataFrame, point: str, order: Sequence[str], slices: int, by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``_at``, their place from 0 in the order of ``point`` and ``order``, and ``_of``, the rows counted.

    ``point`` lies in [0, 1).  With ``by``, each group is numbered alone; its columns must not be null.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(point) * slices))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select(*by, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("_of"))
    within = F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(point, *order)) - 1
    placed = sliced.withColumn("_within", within).join(before, [*by, "_slice"])
    return placed.withColumn("_at", F.col("_before") + F.col("_within")).drop("_slice", "_within", "_before")


def interleave_sources(rows: DataFrame, shards: int, *, source_col: str = "source", seed: int = 23) -> DataFrame:
    """``rows`` with ``shard`` from 0 and ``slot``, the gapless place in the shard.

    Shards differ by at most one row, and each holds its share of every source to
    within as many rows as there are sources.  A null source is a source of its own.  Repeated rows are
    separate rows.  With fewer rows than shards some shards stay empty.  Result
    columns replace columns of the same name; the columns of ``rows`` may not be maps.
    """
    if shards <= 0:
        raise ValueError("shards must be positive")
    source = F.col(source_col).cast("string")
    keyed = rows.withColumn("_source", F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source)))
    keyed = keyed.withColumn("_point", unit_hash(F.lit(seed), *[F.col(c) for c in rows.columns]))
    slices = max(SLICES, rows.count() // SLICE_ROWS)
    ranked = numbered(keyed, "_point", rows.columns, slices, by=["_source"])
    # the shift by source keeps the only rows of many small sources from meeting at one point
    fraction = (F.col("_at") + unit_hash(F.lit(seed), F.col("_source"))) / F.col("_of")
    ranked = stage(ranked.withColumn("_fraction", fraction).withColumnRenamed("_at", "_rank").drop("_of", "_point"), "shard-ranks")
    mixed = numbered(ranked, "_fraction", ["_source", "_rank"], slices)
    return (
        mixed.withColumn("shard", F.expr(f"int(_at * {shards} div _of)"))
        .withColumn("slot", F.expr(f"_at - (shard * _of + {shards - 1}) div {shards}"))
        .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")
    )


def write_shards(rows: DataFrame, folder: str, shards: int, *, files: int = 1, source_col: str = "source", seed: int = 23) -> None:
    """Write ``rows`` to ``folder`` as Parquet, a folder ``shard=N`` for each shard in about ``files`` files.

    Rows stand in the order of ``slot``, within a file and from file to file.
    """
    placed = interleave_sources(rows, shards, source_col=source_col, seed=seed)
    dealt = placed.repartitionByRange(shards * files, "shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(folder)
