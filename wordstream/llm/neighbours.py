"""Nearest vectors by collision counting over single random projections.

In every block of rows each projection's values are kept as a sorted array.  A
query opens a window around its own value in each of them.  Rows that lie in at
least a given share of the windows collide with the query often enough to be
verified by their exact cosine.  While too few do, the windows are widened, which
merges neighbouring hash buckets without hashing anything again.

Rows and queries are cut into blocks by a hash of their id, and each task gets
one block of either, so that neither table has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from pyspark.sql.window import Window

PROJECTIONS = 96
#: share of the windows in which a row must lie
THRESHOLD = 0.8
#: first half-width of the windows in standard deviations of the projected values, and its growth
WIDTH, GROWTH = 0.9, 1.15
#: rows to verify for each neighbour wanted, and the least share of a block
VERIFIED, VERIFIED_SHARE = 60, 0.1

FOUND = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("score", DoubleType())])


def usable(vector: Column) -> Column:
    """Vectors without null, infinite or undefined components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, ascending, and their vectors at length 1 in double precision."""
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(table.num_rows, -1)[first]
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return ids, rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


class Block:
    """Sorted projections of a block of unit vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, seed: int):
        self.ids, self.rows = ids, rows
        self.directions = np.random.default_rng(seed).normal(size=(rows.shape[1], PROJECTIONS))
        values = np.ascontiguousarray((rows @ self.directions).T)
        order = np.argsort(values, axis=1)
        self.sorted = np.take_along_axis(values, order, axis=1)
        # place of each row in each sorted array, in as few bytes as hold it
        self.places = np.empty(order.shape, np.min_scalar_type(2 * len(ids)))
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None, :], axis=1)
        self.spread = values.std() or 1.0

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query the rows that collide often, at least ``wanted`` of them if the block has as many."""
        if wanted >= len(self.ids):
            yield from ((i, np.arange(len(self.ids))) for i in range(len(queries)))
            return
        centre = (queries @ self.directions).T
        active, width = np.arange(len(queries)), WIDTH * self.spread
        while len(active):
            ends = [(np.searchsorted(v, c - width), np.searchsorted(v, c + width, side="right")) for v, c in zip(self.sorted, centre[:, active])]
            low, high = np.array(ends, self.places.dtype).transpose(1, 2, 0)[..., None]
            left = []
            for query, a, b in zip(active, low, high):
                # unsigned differences wrap, so one comparison tests both ends of a window
                inside = (self.places - a) < (b - a)
                often = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= THRESHOLD * PROJECTIONS)
                if len(often) >= wanted:
                    yield query, often
                else:
                    left.append(query)
            active, width = np.array(left, int), width * GROWTH

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Query id, ids and cosines of each query's ``k`` nearest candidates other than itself, ties by id."""
        wanted = max(VERIFIED * k, int(VERIFIED_SHARE * len(self.ids))) + 1
        for query, at in self.candidates(queries, wanted):
            at = at[self.ids[at] != query_ids[query]]
            score = self.rows[at] @ queries[query]
            best = np.lexsort((self.ids[at], -score))[:k]
            yield np.full(len(best), query_ids[query]), self.ids[at][best], score[best]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 16_384,
    block_queries: int = 2_048,
    seed: int = 11,
) -> DataFrame:
    """For each query its ``k`` nearest rows: query_id, rank from 1, vec_id, score (cosine).

    A query never finds the row with its own id.  Vectors that are null, zero or
    hold null or non-finite components take no part on either side; repeated ids
    count once; equal scores rank by id.  Fewer rows than ``k`` are all
    returned.  All vectors must have one length.
    """

    def cut(table: DataFrame, rows: int) -> tuple[DataFrame, int]:
        good = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        good = good.where(usable(F.col("vector")) & F.col("id").isNotNull())
        return good, max(1, -(-good.count() // rows))

    (data, n), (asked, m) = cut(vectors, block_rows), cut(queries, block_queries)
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    data = data.select("id", "vector", place(n).alias("block"), every(m).alias("part"))
    asked = asked.select("id", "vector", place(m).alias("part"), every(n).alias("block"))

    def search(rows: pa.Table, some: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and some.num_rows:
            found = list(Block(*unit_rows(rows), seed).nearest(*unit_rows(some), k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(FOUND.names, columns)))

    found = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
