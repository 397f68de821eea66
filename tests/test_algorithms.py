import math
import random
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from mailframe.algorithms import joins
from mailframe.algorithms.components import connected_components
from mailframe.algorithms.pagerank import pagerank
from mailframe.algorithms.percentiles import exact_percentiles
from mailframe.algorithms.runs import find_consecutive_runs
from mailframe.algorithms.waves import commonest_label, smallest_label, propagate_labels
from mailframe.schemas import LONG, TIME, Table
from tests.support import plain_graphs
from tests.support.rows import NOON, to_multiset

EVENTS = Table.of("moments", key=LONG, time=TIME, id=LONG)


def table(spark, rows, *names):
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], names=names)
    )


def generate_random_events(seed, count, step) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "key": rng.randrange(3),
            "time": NOON + step * rng.randrange(60),
            "id": event_id,
        }
        for event_id in range(count)
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = joins.bloom_prefilter(spark.range(200_000), spark.range(999), ["id"])
    candidate_ids = {row.id for row in filtered_df.collect()}
    assert set(range(999)) <= candidate_ids
    assert len(candidate_ids) < 1_050


def test_anti_join_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    unmatched_df = joins.anti_join_history(
        spark.range(1_000), spark.range(10, 5_000), ["id"]
    )
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(10))


def test_consecutive_runs_are_merged_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (key, n)
        for key in (5, 9, 10)
        for n in range(-40, 200)
        if rng.random() < key / 10
    ]
    expected = []
    for (key, _), run in groupby(
        enumerate(rows), lambda item: (item[1][0], item[1][1] - item[0])
    ):
        numbers = [number for _, (_, number) in run]
        expected.append((key, numbers[0], numbers[-1]))
    runs_df = find_consecutive_runs(
        table(spark, rows, "key", "n"), ["key"], "n", block_bits=3
    )
    assert to_multiset(runs_df) == to_multiset(expected)


def test_percentiles_are_exact_across_bands(spark):
    rng = random.Random(1)
    values = {
        n: sorted(rng.randrange(-50, 50) for _ in range(n)) for n in (1, 2, 19, 20, 500)
    }
    counts = Counter((key, value) for key in values for value in values[key])
    histogram_df = table(
        spark, [(*pair, n) for pair, n in counts.items()], "key", "value", "count"
    )
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    assert to_multiset(
        exact_percentiles(histogram_df, ["key"], "value", percentiles, band_bits=2)
    ) == to_multiset(
        (
            n,
            *(
                sorted_values[math.ceil(n * percent / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for n, sorted_values in values.items()
    )


@pytest.mark.parametrize("name_of", [int, str])
def test_connected_components_of_path_star_and_random_graphs_across_chunks(
    spark, name_of
):
    rng = random.Random(1)
    path_edges = pairwise(range(400))
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges = [
        (name_of(a), name_of(b))
        for a, b in (
            *path_edges,
            *star_edges,
            *random_edges,
            *star_edges[:5],
            (9999, 9999),
        )
    ]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        components_df = connected_components(
            table(spark, edges, "src", "dst"), chunk_edges=100
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = plain_graphs.components(edges)
    assert to_multiset(components_df) == to_multiset(
        (node, min(members), len(members)) for node, members in expected.items()
    )


def test_labels_propagate_to_any_depth_along_outgoing_edges_only(spark):
    edges_df = table(spark, [*pairwise(range(12)), (11, 0), (99, 0)], "src", "dst")
    labels_df = propagate_labels(
        edges_df, table(spark, [(0, "x")], "node", "label"), smallest_label
    )
    assert to_multiset(labels_df) == to_multiset(
        (node, "x", node) for node in range(12)
    )


def test_propagation_selects_most_frequent_label_and_breaks_ties_by_smallest(spark):
    edges_df = table(
        spark, [(1, 8), (2, 8), (3, 8), (1, 9), (2, 9), (8, 1)], "src", "dst"
    )
    seeds_df = table(spark, [(1, "a"), (2, "b"), (3, "b")], "node", "label")
    labels_df = propagate_labels(edges_df, seeds_df, commonest_label).filter("wave > 0")
    assert to_multiset(labels_df) == to_multiset([(8, "b", 1), (9, "a", 1)])


def test_pagerank_handles_sliced_hub_dangling_nodes_and_closed_cycles(spark):
    weights = {(0, leaf): 1 + leaf % 3 for leaf in range(1, 60)}
    weights |= {(leaf, 0): 1 for leaf in range(1, 40)}
    weights |= dict.fromkeys(
        [*pairwise([1, 70, 71, 70]), *pairwise([2, 80, 81, 82, 80])], 5
    )
    edges_df = table(
        spark, [(*edge, w) for edge, w in weights.items()], "src", "dst", "weight"
    )
    scores = dict(pagerank(edges_df, links_per_slice=10).collect())
    assert scores == pytest.approx(plain_graphs.pagerank(weights), rel=0.01)
