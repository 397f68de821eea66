"""Breadth-first label propagation along directed edges."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mailframe.functions.columns import most_frequent
from mailframe.sources.scratch import materialize

# Materialize the visited nodes at this interval so that the query plan does not grow with depth.
_WAVES_PER_MERGE = 8


def propagate_labels(
    edges: DataFrame, seeds: DataFrame, select_label: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the `label` and `wave` of each `node` reachable from `seeds` via (`src`, `dst`) edges.

    `wave` is the BFS depth, with seeds at 0. In each iteration, frontier nodes send their label to
    their unlabelled neighbours, and `select_label` reduces the candidates to one per node. Assigned
    labels never change, and propagation stops when an iteration reaches no new nodes.
    """
    edges = materialize(edges.select(col("src").alias("node"), "dst"))
    frontier = visited = materialize(
        seeds.select("node", "label", lit(0).alias("wave"))
    )
    for depth in count(1):
        candidates = edges.join(frontier, "node").select(
            col("dst").alias("node"), "label"
        )
        newly_labelled = select_label(candidates).join(visited, "node", "left_anti")
        frontier = materialize(newly_labelled.withColumn("wave", lit(depth)))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if depth % _WAVES_PER_MERGE == 0:
            visited = materialize(visited)


def smallest_label(offers: DataFrame) -> DataFrame:
    return offers.groupBy("node").agg(F.min("label").alias("label"))


def commonest_label(offers: DataFrame) -> DataFrame:
    """Return the most frequent candidate label per node, breaking ties by smallest label."""
    return (
        offers.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(most_frequent("label"))
    )
