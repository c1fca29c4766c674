"""Brute-force Python reference implementations of the library's Spark algorithms, for small inputs."""

import numpy as np
import pandas as pd


def rank_correlation(x, y):
    return pd.Series(list(x)).rank().corr(pd.Series(list(y)).rank())


def jaccard(a, b):
    return len(a & b) / len(a | b)


def top_k_similarities(label_sets, k, threshold):
    """Compare all pairs and return the top ``k`` Jaccard similarities for each ID that has a neighbor."""
    top_k_by_id = {}
    for item_id, labels in label_sets.items():
        similarities = (
            jaccard(labels, other_labels)
            for other_id, other_labels in label_sets.items()
            if other_id != item_id
        )
        if top_k := sorted(
            (value for value in similarities if value >= threshold), reverse=True
        )[:k]:
            top_k_by_id[item_id] = top_k
    return top_k_by_id


def components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def fit_ridge(token_sets, labels, penalty, min_doc_freq):
    """Solve the dense normal equations and return the intercept and per-token weights."""
    counts = pd.Series(
        [token for tokens in token_sets for token in tokens]
    ).value_counts()
    vocabulary = list(counts[counts >= min_doc_freq].index)
    x = np.zeros((len(token_sets), len(vocabulary)))
    y = np.array(labels)
    token_to_index = {token: index for index, token in enumerate(vocabulary)}
    for row, tokens in enumerate(token_sets):
        x[
            row, [token_to_index[token] for token in tokens if token in token_to_index]
        ] = 1
    centered = x - x.mean(axis=0)
    gram = centered.T @ centered / len(y) + penalty * np.eye(len(vocabulary))
    weights = np.linalg.solve(gram, centered.T @ (y - y.mean()) / len(y))
    return y.mean() - x.mean(axis=0) @ weights, dict(zip(vocabulary, weights))
