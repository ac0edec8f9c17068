"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); the component is its smallest node.

    In each round every node points at its smallest neighbour, pointers are
    followed twice, and nodes with a common target become one.  What is left is a
    smaller graph; the rounds grow with the logarithm of the longest path.
    """
    edges = stage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        pointers = stage(nearest, "pointers")
        for _ in range(2):
            ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
            pointers = pointers.join(ahead, "to").select("node", F.col("next").alias("to"))
        pointers = stage(pointers, "pointers")
        source, target = (pointers.select(F.col("node").alias(side), F.col("to").alias(f"{side}_to")) for side in "ab")
        if labels is None:
            labels = pointers.select("node", F.col("to").alias("component"))
        else:
            moved = pointers.select(F.col("node").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        labels = stage(labels, "labels")
        merged = edges.join(source, "a").join(target, "b").where("a_to <> b_to")
        edges = stage(merged.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
