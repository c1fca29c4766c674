import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mediaperf.llm import simhash
from mediaperf.llm.bk_tree import build_forest, search
from mediaperf.session import create_local_dataframe
from tests.compare import collect_sorted_tuples
from tests.llm.samples import documents, make_overlapping_corpus, prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    bits = [
        2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(63) if bits[bit]) - (
        1 << 63 if bits[63] else 0
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if src not in components[dst]:
            components.update(
                dict.fromkeys(
                    components[src] | components[dst], components[src] | components[dst]
                )
            )
    return components


def brute_force_hamming_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(n_values):
    """Generate fingerprints a few bit flips apart to produce oversized shards and transitive matches."""
    rng = random.Random(5)
    fingerprints = [0, -1, 0x1234567890ABCDEF]
    while len(fingerprints) < n_values:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    nodes = np.array(make_clustered_fingerprints(300)).view(np.uint64)
    bounds = np.array([0, 1, 120, len(nodes)])
    tree_ids = np.repeat(np.arange(3), np.diff(bounds))
    matches = search(build_forest(nodes, bounds), tree_ids, nodes, radius)
    expected_mask = (np.bitwise_count(nodes[:, None] ^ nodes) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(zip(*matches)) == sorted(zip(*np.nonzero(expected_mask)))


@pytest.mark.parametrize("tree_size, broadcast_bytes", [(2048, 2**20), (16, 0)])
def test_splitting_shards_preserves_connected_components(
    spark, monkeypatch, tree_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "BROADCAST_FOREST_BYTES", broadcast_bytes)
    fingerprints = make_clustered_fingerprints(500)
    edges = simhash.find_spanning_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        2,
        tree_size,
    )
    assert connected_components(fingerprints, edges.collect()) == connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 2)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_overlapping_corpus() + [
        (20_000 + n, f"{prose('base', 900).upper()} {prose(n, 4)}") for n in range(40)
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    components = connected_components(
        fingerprints.values(), brute_force_hamming_pairs(set(fingerprints.values()), 2)
    )
    expected = [
        (
            doc_id,
            value,
            min(d for d in fingerprints if fingerprints[d] in components[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    result = simhash.near_duplicate_groups(documents(spark, rows))
    assert max(map(len, components.values())) > 5
    assert collect_sorted_tuples(
        result, "doc_id", "fingerprint", "component_id"
    ) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (7, text_a.upper()),
        (4, text_b),
        (None, text_b),
        (None, text_c),
        (8, None),
        (9, " "),
    ]
    docs = documents(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (None, text_c),
        *sorted([(4, text_a), (4, text_b)]),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
