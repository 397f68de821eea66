"""Weighted PageRank with a guaranteed relative error bound for every node.

Dangling nodes distribute their score uniformly, just as teleportation does, so the scores are
proportional to the solution of `y = 1 + M y`, where M is the damped transition matrix. Iterating
on y needs no global sum. The convergence criterion is that if an iteration changes every value by
between -a and +b, then every value lies between 1 - b and 1 + a times the solution.

At each checkpoint the values are extrapolated along their latest update (Anderson acceleration of
depth one), which saves about half of the iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
)

from mailframe.sources.scratch import materialize

LINKS_PER_SLICE = 100_000
_ITERATIONS_PER_CHECKPOINT = 4


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    links_per_slice: int = LINKS_PER_SLICE,
) -> DataFrame:
    """Return the `score` of each `node` in the (`src`, `dst`, `weight`) edges, scaled to mean 1.

    To avoid join skew, the outgoing links of a high-degree node are salted into slices of about
    `links_per_slice` links.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "PageRank needs a damping from 0 to below 1 and a positive tolerance."
        )
    edges = materialize(edges.select("src", "dst", "weight"))
    nodes = materialize(_assign_node_ids(edges, links_per_slice))
    max_slices = nodes.agg(F.max("slices")).first()[0]
    if max_slices is None:
        return nodes.select("node", lit(1.0).alias("score"))
    links = materialize(_build_links(edges, nodes, damping))
    is_salted = max_slices > 1

    # Nodes with no incoming links have constant values, so sum their contributions only once.
    ones = nodes.select("id", "slices", lit(1.0).alias("value"))
    base = materialize(
        _iterate(ones, ones, links.filter(~col("has_inflow")), is_salted)
    )
    links = links.filter("has_inflow")

    state = base.withColumn("change", col("value"))
    while True:
        ranks = state
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            prev_ranks = ranks
            ranks = _iterate(ranks, base, links, is_salted)
        state, error, mean = _extrapolate(
            materialize(_track_convergence(state, prev_ranks, ranks))
        )
        if error <= tolerance:
            return nodes.join(state, "id").select(
                "node", (col("value") / mean).alias("score")
            )


def _assign_node_ids(edges: DataFrame, links_per_slice: int) -> DataFrame:
    """Assign numeric ids: cheaper to shuffle and sort than names, and stable once materialized."""
    endpoints = edges.select(col("src").alias("node"), "weight").unionByName(
        edges.select(col("dst").alias("node")), allowMissingColumns=True
    )
    num_slices = floor(count("weight") / links_per_slice).cast("int") + 1
    return (
        endpoints.groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            num_slices.alias("slices"),
            bool_or(isnull("weight")).alias("has_inflow"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _build_links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    targets = nodes.select(col("node").alias("dst"), col("id").alias("target"))
    return (
        edges.join(nodes.withColumnRenamed("node", "src"), "src")
        .join(targets, "dst")
        .select(
            "id",
            "has_inflow",
            pmod(F.hash("target"), col("slices")).alias("slice"),
            "target",
            (damping * col("weight") / col("out_weight")).alias("share"),
        )
    )


def _iterate(
    ranks: DataFrame, base: DataFrame, links: DataFrame, is_salted: bool
) -> DataFrame:
    if is_salted:
        salted_ranks = ranks.selectExpr(
            "id", "value", "explode(sequence(0, slices - 1)) AS slice"
        )
        joined = salted_ranks.join(links, ["id", "slice"])
    else:
        # Ranks are already partitioned by id, so this avoids one shuffle per iteration.
        joined = ranks.join(links, "id")
    contributions = joined.selectExpr(
        "target AS id", "0 AS slices", "value * share AS value"
    )
    return (
        base.union(contributions)
        .groupBy("id")
        .agg(F.max("slices").alias("slices"), F.sum("value").alias("value"))
    )


def _track_convergence(
    checkpoint: DataFrame, prev_ranks: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return each node's value and latest change, along with those from the last checkpoint."""
    return (
        ranks.join(prev_ranks.selectExpr("id", "value AS previous"), "id")
        .selectExpr("id", "slices", "value", "value - previous AS change")
        .join(
            checkpoint.selectExpr("id", "value AS old_value", "change AS old_change"),
            "id",
        )
    )


def _extrapolate(progress: DataFrame) -> tuple[DataFrame, float, float]:
    """Apply Anderson acceleration and return the next state, its relative error bound and mean."""
    delta = col("change") - col("old_change")
    least_squares_step = try_divide(-F.sum(col("change") * delta), F.sum(delta * delta))
    candidate_steps = (0.0, progress.agg(least_squares_step).first()[0] or 0.0)

    def apply_step(name: str, step: float) -> Column:
        return col(name) + step * (col(name) - col(f"old_{name}"))

    def summarize_step(step: float) -> Column:
        change = apply_step("change", step)
        value = apply_step("value", step)
        return struct(F.sum(F.abs(change)), F.min(change), F.max(change), avg(value))

    # Plain iterations always reduce the L1 residual. Extrapolating only when it reduces the
    # residual further preserves the convergence guarantee.
    summaries = progress.agg(*map(summarize_step, candidate_steps)).first()
    (_, min_diff, max_diff, mean), step = min(zip(summaries, candidate_steps))
    error = (
        (1 - min(min_diff, 0)) / (1 - max(max_diff, 0)) - 1
        if max_diff < 1
        else float("inf")
    )
    state = progress.withColumns(
        {name: apply_step(name, step) for name in ("value", "change")}
    )
    return state, error, mean
