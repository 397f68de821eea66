"""Subtree totals of a forest by parallel tree contraction (Miller and Reif, FOCS 1985).

Each round *rakes* every leaf into its parent and then *compresses* unary chains by splicing out
non-adjacent nodes. The number of rounds is logarithmic in the node count, regardless of tree depth.
The rounds are then undone in reverse, and each spliced node derives its total from its child.

An active node has a `value`, its own weight plus everything raked into it, and a `carry`, the sum
of the values spliced out between it and its current parent. The invariant is

    total(node) = value(node) + sum(total(child) + carry(child) for each active child).

Children are combined by partial aggregation, and every join has unique keys on both sides, so nodes
with many children do not cause skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from mailframe.sources.scratch import materialize

# Maps a node and round number to a priority. Local minima in a chain are spliced out.
Priority = Callable[[Column, int], Column]

# Materialize the expansion after this many rounds to bound plan size and recomputation on failure.
_ROUNDS_PER_PLAN = 6


def random_priority(node: Column, round_number: int) -> Column:
    """Return a hash-based priority that splices out about a third of every chain per round."""
    return xxhash64(node, lit(round_number))


@dataclass(frozen=True)
class ContractionRound:
    """The nodes removed in one round, each with a `value` per weight.

    For a `raked` node this is its subtree total. For a `spliced` node it excludes the total of its
    `child`.
    """

    raked: DataFrame
    spliced: DataFrame


def compute_subtree_totals(
    forest: DataFrame, weight_cols: Sequence[str], priority: Priority = random_priority
) -> DataFrame:
    """Sum each integer column in `weight_cols` over every node's subtree, including the node.

    `forest` has one row per `node`, with its `parent` (null for a root) and `n_children`. Null
    weights count as 0. `forest` is read several times, so pass a materialized DataFrame.
    """
    rounds = list(contract(forest, weight_cols, priority))
    return expand(rounds).toDF("node", *weight_cols)


def contract(
    forest: DataFrame, weight_cols: Sequence[str], priority: Priority
) -> Iterator[ContractionRound]:
    """Rake and compress until no nodes remain. Raise ValueError if the parents form a cycle.

    Each round materializes one table and counts the remaining nodes during the write.
    """
    indices = range(len(weight_cols))
    active = internal = forest.select(
        "node",
        "parent",
        "n_children",
        *(
            coalesce(weight_cols[i], lit(0)).cast("long").alias(f"value{i}")
            for i in indices
        ),
        *(lit(0).cast("long").alias(f"carry{i}") for i in indices),
    )
    is_leaf = col("n_children") == 0
    value_cols = [f"value{i}" for i in indices]
    partial_totals = [expr(f"value{i} + child_carry{i} AS value{i}") for i in indices]
    metrics = F.count("*").alias("nodes"), count_if(is_leaf).alias("leaves")
    for round_number in count():
        # Compression leaves leaf values unchanged, so they can be read from the materialized table.
        leaves = internal.filter(is_leaf).select("node", *value_cols)
        observation = Observation()
        marked = _mark_splices(_rake(active, indices), priority, round_number)
        internal = materialize(marked.observe(observation, *metrics))
        spliced = internal.filter("is_spliced").select("node", *partial_totals, "child")
        yield ContractionRound(leaves, spliced)
        if observation.get["nodes"] == observation.get["leaves"]:
            yield ContractionRound(
                internal.select("node", *value_cols), spliced.limit(0)
            )
            return
        if not observation.get["leaves"]:
            raise ValueError(
                "The parents form a cycle, or `n_children` does not agree with them."
            )
        active = _compress(internal, indices)


def expand(rounds: Sequence[ContractionRound]) -> DataFrame:
    """Undo the rounds in reverse order, so that each spliced node is restored after its child."""
    known = rounds[-1].raked
    for batch in batched(reversed(rounds[:-1]), _ROUNDS_PER_PLAN):
        known = materialize(reduce(_restore_round, batch, known))
    return known


def _restore_round(known: DataFrame, removed: ContractionRound) -> DataFrame:
    """Restore one round's nodes. `known` is read only once, so rounds can be chained in a plan."""
    value_cols = known.columns[1:]
    spliced = removed.spliced.toDF(
        "spliced", *(f"spliced_{name}" for name in value_cols), "node"
    )
    totals = (expr(f"{name} + spliced_{name} AS {name}") for name in value_cols)
    row_pair = array(
        struct("node", *value_cols), struct(col("spliced").alias("node"), *totals)
    )
    restored = known.join(spliced, "node", "left").select(inline(row_pair))
    return restored.filter("node IS NOT NULL").union(removed.raked)


def _rake(active: DataFrame, indices: range) -> DataFrame:
    """Merge leaves into their parents. `child` is meaningful only where one child remains.

    Each node sends a message to its parent, and each internal node also sends one to itself, so a
    single shuffle is enough.
    """
    is_self = col("is_own")
    is_leaf = col("n_children") == 0
    is_internal_child = ~is_self & ~is_leaf
    messages = (
        active.withColumn("is_own", explode(lit([True, False])))
        .withColumn("to", when(~is_self, col("parent")).when(~is_leaf, col("node")))
        .filter(col("to").isNotNull())
    )

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    def sum_with_leaves(value: Column, carry: Column) -> Column:
        return F.sum(when(is_self, value).when(is_leaf, value + carry))

    aggregated = messages.groupBy("to").agg(
        bool_or(is_self).alias("is_live"),
        max_if(is_self, "parent").alias("parent"),
        count_if(is_internal_child).alias("n_children"),
        max_if(is_internal_child, "node").alias("child"),
        *(
            sum_with_leaves(col(f"value{i}"), col(f"carry{i}")).alias(f"value{i}")
            for i in indices
        ),
        *(max_if(is_self, f"carry{i}").alias(f"carry{i}") for i in indices),
        *(
            max_if(is_internal_child, f"carry{i}").alias(f"child_carry{i}")
            for i in indices
        ),
    )
    return aggregated.filter("is_live").drop("is_live").withColumnRenamed("to", "node")


def _mark_splices(
    internal: DataFrame, priority: Priority, round_number: int
) -> DataFrame:
    chain = map(col, ("parent", "node", "child"))
    parent_rank, rank, child_rank = (priority(node, round_number) for node in chain)
    is_unary = (col("n_children") == 1) & col("parent").isNotNull()
    return internal.withColumn(
        "is_spliced", is_unary & (rank < parent_rank) & (rank < child_rank)
    )


def _compress(internal: DataFrame, indices: range) -> DataFrame:
    """Remove each spliced node and reattach its child to its parent."""
    reparented = internal.filter("is_spliced").select(
        col("child").alias("node"),
        col("parent").alias("grandparent"),
        *((col(f"value{i}") + col(f"carry{i}")).alias(f"skipped{i}") for i in indices),
    )
    return (
        internal.filter("NOT is_spliced")
        .join(reparented, "node", "left")
        .select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            "n_children",
            *(f"value{i}" for i in indices),
            *(expr(f"carry{i} + coalesce(skipped{i}, 0) AS carry{i}") for i in indices),
        )
    )
