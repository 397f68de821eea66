"""Textbook reference implementations of the graph algorithms."""

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np


def components(edges: Iterable[tuple]) -> dict[object, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def pagerank(weights: dict[tuple, float], damping: float = 0.85) -> dict[object, float]:
    """Solve the linear system for exact PageRank scores, normalized to a mean of 1."""
    index = {
        node: i
        for i, node in enumerate({endpoint for edge in weights for endpoint in edge})
    }
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(index, np.linalg.solve(coefficients, np.full(len(index), 1 - damping)))
    )


def spread(
    edges: Iterable[tuple], seeds: dict, select_label: Callable[[list], object]
) -> dict:
    """Propagate labels breadth-first and return each reached node's label and depth.

    `select_label` picks a node's label from those of all its labelled predecessors.
    """
    visited, depth = {node: (label, 0) for node, label in seeds.items()}, 0
    while True:
        candidates, depth = defaultdict(list), depth + 1
        for source, target in edges:
            if source in visited and target not in visited:
                candidates[target].append(visited[source][0])
        if not candidates:
            return visited
        visited.update(
            {node: (select_label(labels), depth) for node, labels in candidates.items()}
        )
