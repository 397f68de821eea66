"""Common subexpression elimination for query scoring.

A query's score is a sum over its terms. When several queries contain the same set of terms, that
partial sum becomes a shared node and is computed once. Nodes are mined greedily from terms and
earlier nodes, as in Paar's algorithm, so they form a directed acyclic graph (DAG).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from mailframe.llm.words import Ragged, index_ranges, lengths_to_offsets

# Each operand is paired with this many of the next most frequent operands in its query, which keeps
# mining linear. The limit affects only how much work is shared, never the sums.
_MAX_PAIR_CANDIDATES = 8


@dataclass(frozen=True)
class SharingGraph:
    """A DAG of accumulators: the shared partial sums first, followed by one per query.

    `consumers` maps each term to the accumulators it is added to directly. `waves` are applied in
    order. Each is a (targets, sources) batch that adds completed accumulators to distinct targets.
    """

    n_shared: int
    n_queries: int
    consumers: Ragged
    waves: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def mine(cls, queries: Sequence[Iterable[int]], n_terms: int) -> "SharingGraph":
        """Build the graph from queries given as term ids below `n_terms`."""
        query_operands = [set(terms) for terms in queries]
        shared_nodes = mine_shared_sets(query_operands, n_terms)
        consumers = [[] for _ in range(n_terms)]
        waves = defaultdict(list)
        levels = []
        for target, operands in enumerate([*shared_nodes, *query_operands]):
            sources = sorted(
                operand - n_terms for operand in operands if operand >= n_terms
            )
            levels.append(1 + max((levels[source] for source in sources), default=0))
            for position, source in enumerate(sources):
                waves[levels[target], position].append((target, source))
            for term in (operand for operand in operands if operand < n_terms):
                consumers[term].append(target)
        flat_targets = np.array(
            [target for targets in consumers for target in targets], np.int64
        )
        by_term = Ragged(
            flat_targets, lengths_to_offsets([len(targets) for targets in consumers])
        )
        ordered_waves = [tuple(np.transpose(waves[key])) for key in sorted(waves)]
        return cls(len(shared_nodes), len(query_operands), by_term, ordered_waves)

    @property
    def size(self) -> int:
        return self.n_shared + self.n_queries

    @property
    def additions(self) -> int:
        """The number of additions needed to score a document that contains every term."""
        return len(self.consumers.values) + sum(
            len(targets) for targets, _ in self.waves
        )

    def totals(self, terms: Ragged, term_scores: np.ndarray) -> np.ndarray:
        """Sum `term_scores` over each document's distinct `terms` as a query-by-document matrix."""
        edges = index_ranges(
            self.consumers.offsets[terms.values], self.consumers.lengths[terms.values]
        )
        postings = edges.owners
        accumulators = np.zeros((self.size, len(terms)), np.int64)
        flat_indices = (
            self.consumers.values[edges.values] * len(terms) + terms.owners[postings]
        )
        np.add.at(accumulators.reshape(-1), flat_indices, term_scores[postings])
        for targets, sources in self.waves:
            accumulators[targets] += accumulators[sources]
        return accumulators[self.n_shared :]


def mine_shared_sets(queries: list[set[int]], n_terms: int) -> list[tuple[int, ...]]:
    """Return the operands of each shared node, rewriting `queries` in place to use those nodes.

    Node i has operand id `n_terms + i` and depends only on terms and earlier nodes.
    """
    inverted_index, nodes = defaultdict(set), []
    for query_id, operands in enumerate(queries):
        for operand in operands:
            inverted_index[operand].add(query_id)

    def try_add_node(operands: tuple[int, ...]) -> bool:
        query_ids = set.intersection(*(inverted_index[operand] for operand in operands))
        if len(query_ids) < 2:
            return False
        node_id = n_terms + len(nodes)
        nodes.append(operands)
        inverted_index[node_id] = query_ids
        for operand in operands:
            inverted_index[operand] -= query_ids
        for query_id in query_ids:
            queries[query_id].difference_update(operands)
            queries[query_id].add(node_id)
        return True

    while sum(map(try_add_node, _find_cooccurring_sets(inverted_index))) + sum(
        map(try_add_node, _most_frequent_pairs(queries, inverted_index))
    ):
        pass
    return nodes


def _find_cooccurring_sets(
    inverted_index: dict[int, set[int]],
) -> list[tuple[int, ...]]:
    """Return sets of operands used by exactly the same queries, e.g. a passage they all quote."""
    operands_by_queries = defaultdict(list)
    for operand, query_ids in inverted_index.items():
        if len(query_ids) > 1:
            operands_by_queries[frozenset(query_ids)].append(operand)
    return [
        tuple(operands)
        for operands in operands_by_queries.values()
        if len(operands) > 1
    ]


def _most_frequent_pairs(
    queries: list[set[int]], inverted_index: dict[int, set[int]]
) -> list[tuple[int, int]]:
    """Return repeated pairs with at least half the top pair's count, most frequent first."""

    def iter_candidate_pairs(operands: set[int]) -> Iterator[tuple[int, int]]:
        ranked = sorted(
            (-len(inverted_index[op]), op)
            for op in operands
            if len(inverted_index[op]) > 1
        )
        ordered = [operand for _, operand in ranked]
        for distance in range(1, _MAX_PAIR_CANDIDATES + 1):
            yield from zip(ordered, ordered[distance:])

    counts = Counter(
        pair for operands in queries for pair in iter_candidate_pairs(operands)
    )
    min_count = max(2, max(counts.values(), default=0) / 2)
    return [pair for pair, count in counts.most_common() if count >= min_count]
