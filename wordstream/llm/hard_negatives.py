"""Hard negatives for contrastive training, from cover trees over norm-augmented vectors.

A hard negative of an anchor and its positive has another label and yet scores
almost as high, so each pair opens a window of scores.  Every block of vectors is
put into a cover tree: nodes of one level cover their rows within a radius that
shrinks from level to level.  One more component brings all vectors to the same
length.  They then lie on a sphere, where a node's radius bounds the angle and with
it the inner product of a query with every row below the node.  A best-first
descent opens the node with the greatest bound, passes over nodes that lie outside
every window or can't improve a full list, and verifies the rows of leaves exactly.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordstream.llm.staging import stage

#: factor by which radii shrink from level to level, and rows that need no further level
SHRINK, LEAF_ROWS = 1.3, 64
#: a node whose rows need more than this share of them as centres is a leaf
CENTRE_SHARE = 0.25
#: greatest squared length: inner products then fit into 64 bits
LONGEST = float(1 << 62)

FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


class CoverTree:
    """Rows of whole numbers under covering balls, searched by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        squares = (rows.astype(np.float64) ** 2).sum(axis=1)
        self.length = float(np.sqrt(squares.max()))
        extra = np.sqrt(np.maximum(squares.max() - squares, 0))
        order = np.lexsort((ids, squares))
        points = np.column_stack([rows, extra])
        centres, radii, self.children, self.spans = [], [], [], []
        waiting = deque([(0, len(ids), *self.reach(points, order))])
        while waiting:
            low, high, centre, radius = waiting.popleft()
            centres.append(centre)
            radii.append(radius)
            self.spans.append((low, high))
            parts = self.split(points, order[low:high], radius / SHRINK) if high - low > LEAF_ROWS and radius else []
            first = len(centres) + len(waiting)
            self.children.append((first, first + len(parts)))
            for part in parts:
                order[low : low + len(part)] = part
                waiting.append((low, low + len(part), *self.reach(points, part)))
                low += len(part)
        self.centres = np.array(centres)[:, :-1]
        # the angle under which a ball of this radius around a point of the sphere is seen
        self.angles = 2 * np.arcsin(np.minimum(1, np.array(radii) / (2 * self.length or 1)))
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]

    @staticmethod
    def reach(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, float]:
        """The first row of ``part`` as centre and the distance to the farthest one."""
        centre = points[part[0]]
        return centre, float(np.sqrt(((points[part] - centre) ** 2).sum(axis=1).max()))

    @staticmethod
    def split(points: np.ndarray, left: np.ndarray, radius: float) -> list[np.ndarray]:
        """Cut rows into balls of ``radius``, each around its first row; none if that takes too many."""
        parts, most = [], CENTRE_SHARE * len(left)
        while len(left):
            if len(parts) >= most:
                return []
            near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= radius**2
            near[0] = True
            parts.append(left[near])
            left = left[~near]
        return parts

    def bounds(self, query: np.ndarray, length: float, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of ``query`` with any row below the nodes ``low`` to ``high``."""
        scale = length * self.length
        angle = np.arccos(np.clip(self.centres[low:high] @ query / (scale or 1), -1, 1))
        spread = self.angles[low:high]
        slack = 1e-7 * scale + 1
        return scale * np.cos(np.minimum(np.pi, angle + spread)) - slack, scale * np.cos(np.maximum(0, angle - spread)) + slack

    def search(self, anchor: int, query: np.ndarray, wanted, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best rows in each window of scores, ties by id.

        ``wanted`` tells from labels which rows count; ``anchor`` never does.
        """
        low, high = windows.T
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        worst, highest = low.copy(), high.max()
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        floor, ceiling = self.bounds(query, length, 0, 1)
        heap = [(-ceiling[0], floor[0], 0)]
        while heap:
            ceiling, floor, node = heapq.heappop(heap)
            if not ((-ceiling >= worst) & (floor <= high)).any():
                continue
            first, last = self.children[node]
            if first < last:
                floors, ceilings = self.bounds(query, length, first, last)
                for at, bounds in enumerate(zip((-ceilings).tolist(), floors.tolist())):
                    heapq.heappush(heap, (*bounds, first + at))
                continue
            span = slice(*self.spans[node])
            score = self.rows[span] @ query
            some = np.flatnonzero((score >= worst.min()) & (score <= highest))
            some = some[wanted(self.labels[span][some]) & (self.ids[span][some] != anchor)]
            if not len(some):
                continue
            near, score = self.ids[span][some], score[some].astype(np.int64)
            for at in range(len(windows)):
                inside = (score >= worst[at]) & (score <= high[at])
                if inside.any():
                    ids, scores = np.append(best[at][0], near[inside]), np.append(best[at][1], score[inside])
                    top = np.lexsort((ids, -scores))[:k]
                    best[at] = ids[top], scores[top]
                    if len(top) == k:
                        worst[at] = scores[top[-1]]
        return best


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def search_block(block: pa.Table, anchors: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best rows of one block for every window of every anchor."""
    found: list[tuple] = []
    if block.num_rows and anchors.num_rows:
        rows, queries = matrix(block.column("vector"), block.num_rows), matrix(anchors.column("vector"), anchors.num_rows)
        if np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] >= 1 << 53:
            # beyond the whole numbers that floating point holds exactly
            rows, queries = rows.astype(np.int64), queries.astype(np.int64)
        tree = CoverTree(block.column("id").to_numpy(), block.column("label").to_numpy(), rows)
        for anchor, label, query, windows in zip(
            anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), queries, anchors.column("windows").to_pylist()
        ):
            wanted = (lambda labels: labels == label) if same_label else (lambda labels: labels != label)
            limits = np.array([(w["low"], w["high"]) for w in windows], np.int64)
            for window, (ids, scores) in zip(windows, tree.search(anchor, query, wanted, limits, k)):
                found += [(anchor, window["id"], window["score"], i, s) for i, s in zip(ids.tolist(), scores.tolist())]
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
    columns = zip(*found) if found else [[]] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def usable(vector: Column) -> Column:
    """Vectors of finite components whose inner products fit into 64 bits."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x) < LONGEST), F.lit(False))


def search(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, block_rows: int, block_anchors: int) -> DataFrame:
    """The ``k`` best rows in each of the anchors' ``windows``, ranked over all blocks."""
    blocks, parts = (1 + table.count() // most for table, most in ((rows, block_rows), (anchors, block_anchors)))
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.select("*", F.size("vector").alias("width"), place(blocks).alias("block"), every(parts).alias("part"))
    # under new names, as both sides may come from one table
    right = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "vector", "windows")]).toDF("id", "label", "vector", "windows")
    right = right.select("*", F.size("vector").alias("width"), place(parts).alias("part"), every(blocks).alias("block"))
    keys = ["width", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: search_block(a, b, k, same_label), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = 16_384,
    block_anchors: int = 16_384,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of vectors of whole numbers.  An anchor's positives
    are its best other rows of the same label; for each, the best rows of another
    label are returned whose score is from ``low_percent`` to ``high_percent`` of the
    positive's.  Ties go to the smaller id.  ``is_anchor`` is a condition on
    ``id_col``.  Rows with a null id, label or vector, or with null, non-finite or
    huge components (a squared length of 2**62 or more) take no part.  Of rows that
    share an id the one with the smallest label and vector counts.  Vectors of
    different lengths never meet.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias(id_col), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col(id_col).isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable(F.col("vector")))
    rows = rows.groupBy(id_col).agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = stage(rows.select(F.col(id_col).alias("id"), "row.*", is_anchor.alias("anchor")), "labelled-vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    window = lambda of, score, low, high: F.struct(of.alias("id"), score.alias("score"), low.alias("low"), high.alias("high"))
    whole = window(F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(-(1 << 62)).cast("long"), F.lit(1 << 62).cast("long"))
    pairs = search(rows, anchors.withColumn("windows", F.array(whole)), positives, True, block_rows, block_anchors)

    # rounded to whole scores inside the window, in decimals since products may pass 64 bits
    bound = lambda percent, rounding: rounding(F.col("score").cast("decimal(20,0)") * F.lit(percent) / F.lit(100)).cast("long")
    opened = pairs.select("anchor_id", window(F.col("id"), F.col("score"), bound(low_percent, F.ceil), bound(high_percent, F.floor)).alias("window"))
    opened = opened.where("window.low <= window.high").groupBy("anchor_id").agg(F.collect_list("window").alias("windows"))
    asking = stage(anchors.join(opened, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "score-windows")
    found = search(rows, asking, negatives, False, block_rows, block_anchors)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
