"""A forest of BK-trees over 64-bit fingerprints, stored in flat arrays.

Burkhard and Keller (1973): a node has at most one child for each Hamming distance, and that child's
entire subtree lies at this distance from the node. By the triangle inequality, a search for a
query at distance ``d`` from a node need only follow the edges from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from mediaperf.llm.arrays import expand_ranges

_N_DISTANCES = 65


class Forest(NamedTuple):
    """BK-trees stored contiguously, root first, and delimited by the offsets in ``bounds``.

    ``parents`` holds each node's parent index relative to its tree's root, or -1 for a root. Each edge
    is keyed by the Hamming distance between child and parent.
    """

    nodes: np.ndarray
    parents: np.ndarray
    bounds: np.ndarray


def build_forest(nodes: np.ndarray, bounds: np.ndarray) -> Forest:
    """Build trees by inserting distinct ``uint64`` values in order, advancing all pending nodes one level at a time."""
    roots = np.repeat(bounds[:-1], np.diff(bounds))
    parents = np.full(len(nodes), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    current = roots[pending]
    while len(pending):
        edge_keys = current * _N_DISTANCES + np.bitwise_count(
            nodes[pending] ^ nodes[current]
        )
        _, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        parents[children] = current[first_indices] - roots[children]
        is_pending = pending != children[edge_indices]
        pending = pending[is_pending]
        current = children[edge_indices][is_pending]
    return Forest(nodes, parents, bounds)


def search(
    forest: Forest, tree_indices: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each query's tree and return the query and node indices of all matches within ``radius``."""
    nodes = forest.nodes
    children = np.flatnonzero(forest.parents >= 0)
    parents = (np.repeat(forest.bounds[:-1], np.diff(forest.bounds)) + forest.parents)[
        children
    ]
    edge_keys = parents * _N_DISTANCES + np.bitwise_count(
        nodes[children] ^ nodes[parents]
    )
    children = children[np.argsort(edge_keys)]
    edge_keys = np.sort(edge_keys)

    query_indices = np.arange(len(queries))
    node_indices = forest.bounds[tree_indices]
    matches = [np.zeros((2, 0), np.int64)]
    while len(query_indices):
        distance = np.bitwise_count(
            queries[query_indices] ^ nodes[node_indices]
        ).astype(np.int64)
        matches.append(np.stack([query_indices, node_indices])[:, distance <= radius])
        edge_starts = np.searchsorted(
            edge_keys, node_indices * _N_DISTANCES + np.maximum(distance - radius, 0)
        )
        n_edges = (
            np.searchsorted(
                edge_keys,
                node_indices * _N_DISTANCES + np.minimum(distance + radius, 64),
                "right",
            )
            - edge_starts
        )
        query_indices = np.repeat(query_indices, n_edges)
        node_indices = children[expand_ranges(edge_starts, n_edges)]
    matched_queries, matched_nodes = np.concatenate(matches, axis=1)
    return matched_queries, matched_nodes
