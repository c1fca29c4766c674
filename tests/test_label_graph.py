"""Tests comparing connected components, frequent itemsets and nearest neighbors with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from mediaperf.operators.components import connected_components
from mediaperf.operators.label_sets import find_frequent_itemsets
from mediaperf.session import create_local_dataframe
from tests import brute_force
from tests.compare import collect_sorted_tuples


def generate_label_sets(n_sets, n_labels, max_size, seed):
    rng = random.Random(seed)
    labels = [f"label {i}" for i in range(n_labels)]
    return {
        f"v{i}": frozenset(rng.sample(labels, rng.randint(1, max_size)))
        for i in range(n_sets)
    }


def assert_near_optimal_neighbors(neighbors_df, label_sets, k=5, threshold=0.5):
    rankings = defaultdict(list)
    for query_id, rank, neighbor_id, similarity in collect_sorted_tuples(neighbors_df):
        assert neighbor_id != query_id and similarity == brute_force.jaccard(
            label_sets[query_id], label_sets[neighbor_id]
        )
        assert rank == len(rankings[query_id]) + 1
        rankings[query_id].append((-similarity, neighbor_id))
    assert all(ranking == sorted(set(ranking)) for ranking in rankings.values())
    assert all(
        len(ranking) <= k and -ranking[-1][0] >= threshold
        for ranking in rankings.values()
    )
    total_similarity = sum(
        -neg_similarity
        for ranking in rankings.values()
        for neg_similarity, _ in ranking
    )
    assert total_similarity >= 0.9 * sum(
        map(sum, brute_force.top_k_similarities(label_sets, k, threshold).values())
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 140)),
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        brute_force.components(edges).items()
    )


def test_finds_frequent_itemsets_of_all_sizes(spark):
    baskets = [
        *generate_label_sets(80, 9, 5, seed=2).values(),
        *[frozenset("abcdef")] * 4,
        frozenset(),
    ]
    rows = [(i, sorted(basket), 2.0) for i, basket in enumerate(baskets)]
    baskets_df = create_local_dataframe(
        spark, rows, "_id int, labels array<string>, x double"
    )
    support_counts = Counter(
        frozenset(itemset)
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(basket, size)
    )
    actual = {
        frozenset(labels): (n, total)
        for labels, n, total in find_frequent_itemsets(baskets_df, "x", 4).collect()
    }
    assert actual == {
        itemset: (n, 2.0 * n) for itemset, n in support_counts.items() if n >= 4
    }
