"""Groups of near-duplicate documents: an n-gram Jaccard join by blocked sparse products.

A document is the set of its distinct word n-grams.  Two documents are linked
when their sets' Jaccard similarity reaches a threshold; groups are the connected
components of the links.

1. Equal sets become one node, so that exact copies cost nothing further.
2. Nodes that share a band of min-hashes may be linked.  Candidates only say which
   documents must meet.  A pair at the threshold shares no band with a chance
   below 2e-12, and more similar pairs with less.
3. Candidate groups go to blocks.  In a block, the product of the document by
   n-gram matrix with its transpose counts overlaps exactly, one row at a time.
   A row's rarest n-grams suffice to find its partners: any partner shares so
   much of the row that it must have one of them.  Documents linked already leave
   the matrix, so a group of many near copies takes one row, not all pairs.
4. A group too large for one block is dealt to several, and each pair of them meets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wordstream.llm.components import connected_components
from wordstream.llm.staging import stage

BANDS, ROWS = 38, 3
#: n-grams of the documents in one block
BLOCK_GRAMS = 3_000_000

_random = np.random.default_rng(29)
_xor = _random.integers(0, 1 << 63, (BANDS * ROWS, 1), np.uint64)
_factors = _random.integers(0, 1 << 63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_mix = _random.integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, n: int) -> np.ndarray:
    """Hashes of the distinct ``n``-word shingles, ascending; a shorter text is one shingle, one without words none."""
    words = (text or "").encode().lower().split()
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.full(max(len(ids) - n + 1, min(len(ids), 1)), len(ids) if len(ids) < n else n, np.uint64)
    for k in range(min(n, len(ids))):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(grams ^ (grams >> np.uint64(32)))


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One key per band: a hash of its min-hashes and its number."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 2048):  # long texts in pieces, for the processor's cache
        least = np.minimum(least, ((grams[None, at : at + 2048] ^ _xor) * _factors).min(axis=1))
    keys = (least.reshape(BANDS, ROWS) * _mix).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))) + np.arange(BANDS, dtype=np.uint64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set in its group.

    Sets ``a`` and ``b`` are linked if ``100 * |a and b| >= percent * |a or b|``.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    root = np.arange(len(sets))
    if not sizes.sum():
        return root
    _, column, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(root, sizes)
    # columns of each row, rarest first; rows of each column
    by_row = column[np.lexsort((column, common[column], owner))]
    row_start = np.concatenate(([0], np.cumsum(sizes)))
    by_column = owner[np.argsort(column, kind="stable")]
    column_start = np.concatenate(([0], np.cumsum(common)))
    prefix = sizes - -(-sizes * percent // 100) + 1
    waiting = np.ones(len(sets), bool)
    mark = np.zeros(len(common), bool)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        group = [first]
        while group:
            row = group.pop()
            columns = by_row[row_start[row] : row_start[row + 1]]
            shared = columns[: prefix[row]]
            shared = shared[common[shared] > 1]
            if not len(shared):
                continue
            near = np.concatenate([by_column[column_start[c] : column_start[c + 1]] for c in shared])
            near = np.unique(near[waiting[near]])
            size = sizes[near]
            near = near[(100 * size >= percent * sizes[row]) & (100 * sizes[row] >= percent * size)]
            if not len(near):
                continue
            mark[columns] = True
            overlap = np.fromiter((np.count_nonzero(mark[by_row[row_start[o] : row_start[o + 1]]]) for o in near), np.int64, len(near))
            mark[columns] = False
            close = near[100 * overlap >= percent * (sizes[row] + sizes[near] - overlap)]
            waiting[close] = False
            root[close] = first
            group += close.tolist()
    return root


def near_duplicate_groups(
    docs: DataFrame, *, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component_id)`` per row; the component is the smallest id that links reach.

    A document without words has no links and is its own component.  Rows that
    repeat an id count as one document, linked to whatever any of them is linked
    to.  A row without an id takes the component of equal sets, else null.  An
    empty table gives an empty result.  ``percent`` below 80 weakens the
    guarantee on candidates.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(batches):
        for batch in batches:
            sets = [shingles(text.as_py(), n) for text in batch.column(1)]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array((xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets), pa.binary()),
                    pa.array((band_keys(s).view(np.int64) if len(s) else None for s in sets), pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "print", "keys"],
            )

    kinds = (("id", LongType()), ("n_shingles", LongType()), ("print", BinaryType()), ("keys", ArrayType(LongType())))
    described = stage(texts.mapInArrow(describe, StructType([StructField(*kind) for kind in kinds])), "shingle-sets")
    nodes = stage(
        described.where("print is not null and id is not null")
        .groupBy("print")
        .agg(F.min("id").alias("node"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("size")),
        "nodes",
    )
    banded = nodes.select("node", F.explode("keys").alias("key"))
    met = banded.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    candidates = connected_components(banded.join(met, "key").select(F.col("first").alias("a"), F.col("node").alias("b")))
    found = connected_components(_exact_links(texts, nodes, candidates, n, percent))
    # a repeated id ties its sets together
    ids = described.join(nodes.select("print", "node"), "print", "left").select("id", "n_shingles", "node")
    twice = ids.where("id is not null and node is not null").groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    if not twice.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(twice.select("a", "b")))
    return ids.join(found, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node", "id").alias("component_id")
    )


def _exact_links(texts: DataFrame, nodes: DataFrame, candidates: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that span the groups of exactly similar sets within each candidate component."""
    sized = candidates.join(nodes.groupBy("node").agg(F.max("size").alias("size")), "node")
    groups = sized.groupBy("component").agg(F.sum("size").alias("grams"))
    total = groups.agg(F.sum("grams")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_GRAMS))
    parts = F.ceil(F.col("grams") / BLOCK_GRAMS).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = (
        sized.join(groups.withColumn("parts", parts), "component")
        .withColumn("part", part)
        .select("node", "component", "parts", "part", other.alias("other"))
        .select(
            "node",
            # small groups share blocks; a large one has a block for each pair of its parts
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(blocks))).otherwise(F.col("component")).alias("block"),
            F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "other")).alias("low"),
            F.when(F.col("parts") == 1, -1).otherwise(F.greatest("part", "other")).alias("high"),
        )
    )

    def link(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("node").to_numpy(), kind="stable")
        ids = table.column("node").to_numpy()[order]
        column = table.column("text")
        root = linked([shingles(column[int(i)].as_py(), n) for i in order], percent)
        some = root != np.arange(len(root))
        return pa.table({"a": ids[root[some]], "b": ids[some]})

    rows = texts.join(placed, texts["id"] == placed["node"]).select("node", "block", "low", "high", "text")
    return rows.groupBy("block", "low", "high").applyInArrow(link, StructType([StructField("a", LongType()), StructField("b", LongType())]))
