"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

At each level, every node selects a leader by random priority, nodes with the same leader are
merged, and the resulting self-loops are dropped. The graph shrinks by a constant factor per level,
so even long chains need few levels. A leader is selected from all nodes reachable within a bounded
chunk of edges, not just direct neighbours, so the algorithm ends once the graph fits in one chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from mailframe.algorithms.joins import join_lookup
from mailframe.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `component` and `size` for each `node` in the undirected (`src`, `dst`) edges.

    A component is identified by its smallest node, and its size is its node count.
    """
    edges = materialize(edges.select("src", "dst"))
    levels = []
    while edges.count() > chunk_edges:
        levels.append(materialize(_select_leaders(edges, len(levels), chunk_edges)))
        edges = materialize(_contract_edges(edges, levels[-1]))

    leaders = _compute_leader_proposals(
        edges.coalesce(1), len(levels), chunk_edges
    ).drop("priority")
    agg_exprs = {"component": F.min("node"), "size": count("*")}
    if not levels:
        window = Window.partitionBy("leader")
        labelled = leaders.withColumns(
            {name: agg.over(window) for name, agg in agg_exprs.items()}
        )
        return materialize(labelled.drop("leader"))

    for level in reversed(levels):
        next_level = leaders.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        final_leader = coalesce("final", "leader").alias("leader")
        leaders = materialize(
            level.join(next_level, "leader", "left").select("node", final_leader)
        )

    components = leaders.groupBy("leader").agg(
        *(agg_exprs[name].alias(name) for name in agg_exprs)
    )
    return join_lookup(leaders, components, ["leader"]).drop("leader")


def build_star_edges(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Connect nodes with equal `keys`, using one star per group instead of all pairs."""
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("dst"), F.max(node_col).alias("greatest")
    )
    return (
        join_lookup(df, hubs.filter(col("dst") != col("greatest")), keys)
        .select(col(node_col).alias("src"), "dst")
        .filter(col("src") != col("dst"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def _select_leaders(edges: DataFrame, level: int, chunk_edges: int) -> DataFrame:
    # Rebalancing co-locates each node's edges but splits a high-degree node across several tasks.
    proposals = _compute_leader_proposals(
        symmetrize_edges(edges).hint("rebalance", "src"), level, chunk_edges
    )
    return proposals.groupBy("node").agg(min_by("leader", "priority").alias("leader"))


def _compute_leader_proposals(
    edges: DataFrame, level: int, chunk_edges: int
) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    priorities = {
        f"{side}_priority": xxhash64(side, lit(level)) for side in ("src", "dst")
    }
    return edges.withColumns(priorities).mapInArrow(
        partial(_propose_leaders, chunk_edges=chunk_edges),
        f"node {node_type}, leader {node_type}, priority long",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in ("src", "dst"):
        edges = (
            edges.withColumnRenamed(side, "node")
            .join(leaders, "node")
            .drop("node")
            .withColumnRenamed("leader", side)
        )
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_edges:
            yield _find_chunk_leaders(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _find_chunk_leaders(pa.Table.from_batches(chunk))


def _find_chunk_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable within the chunk, using union-find."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[indices] = np.concatenate([edges["src_priority"], edges["dst_priority"]])

    priority_order = np.argsort(priority)
    src, dst = np.argsort(priority_order)[indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]

    leader_indices = priority_order[parent]
    columns = [
        nodes.take(priority_order),
        nodes.take(leader_indices),
        priority[leader_indices],
    ]
    return pa.record_batch(columns, names=["node", "leader", "priority"])
