"""Tests that optimized model fitting and tuning match a direct fit on all rows."""

import math
import random
import re
import tracemalloc

import numpy as np
import pytest

from mediaperf.functions.sampling import random_fold
from mediaperf.models.ridge import fit_token_weights
from mediaperf.operators.features import FEATURES, LABEL
from mediaperf.plans.insights.queries import learned_label_weights
from mediaperf.plans.training import explanation, queries
from mediaperf.session import create_local_dataframe
from mediaperf.sources.stored import StoredTable
from tests import brute_force
from tests.compare import assert_same_rows, fetch_sql_rows, collect_sorted_tuples
from tests.samples import make_document, table


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def build_design_matrix_and_labels(rows, features):
    return np.array(
        [[1.0, *(row[name] for name in features)] for row in rows]
    ), np.array([row[LABEL] for row in rows])


def test_ols_coefficients_match_numpy(spark, folder):
    x, y = build_design_matrix_and_labels(
        fetch_sql_rows(folder, "FROM features"), FEATURES
    )
    weights = np.linalg.lstsq(x, y)[0]
    scaled_weights = [y.mean(), *(weights * x.std(axis=0, ddof=1))[1:]]
    expected = list(zip(("intercept", *FEATURES), weights, scaled_weights))
    assert_same_rows(
        collect_sorted_tuples(queries.least_squares_coefficients(spark, folder)),
        expected,
        1e-7,
    )


def test_feature_ablation_matches_numpy(spark, folder):
    rows = fetch_sql_rows(
        folder,
        "SELECT *, ('0x' || md5(coalesce(id, _id))[:8])::BIGINT % 3 AS fold FROM features",
    )
    folds = np.array([row["fold"] for row in rows])
    expected = []
    for name, features in explanation.FEATURE_SETS.items():
        x, y = build_design_matrix_and_labels(rows, features)
        fold_weights = np.array(
            [
                np.linalg.lstsq(x[folds != fold], y[folds != fold])[0]
                for fold in range(3)
            ]
        )
        errors = (x * fold_weights[folds]).sum(axis=1) - y
        mse = np.mean(errors**2)
        expected.append(
            (name, len(y), math.sqrt(mse), np.abs(errors).mean(), 1 - mse / y.var())
        )
    assert_same_rows(
        collect_sorted_tuples(queries.feature_ablation(spark, folder)), expected, 1e-7
    )


def test_collinear_features_have_no_ablation_score_and_constant_features_have_zero_weight(
    spark,
):
    rows = [
        make_document(str(i), views=str(i * i + 1), likes=str(i), comments=str(2 * i))
        for i in range(30)
    ]
    documents_df = table(spark, "video_docs", rows)
    scores_df = explanation.run_feature_ablation(documents_df).dropna()
    assert collect_sorted_tuples(scores_df, "feature_set") == [("sentiment_only",)]
    assert ("sentiment_score", 0, 0) in collect_sorted_tuples(
        explanation.compute_ols_coefficients(documents_df)
    )


def test_label_weights_match_reference_ridge_fit(spark, folder, output):
    rows = fetch_sql_rows(
        folder,
        "SELECT coalesce(clean_labels, []) AS labels, ln(1 + views) AS y FROM counted",
    )
    intercept, weights = brute_force.fit_ridge(
        [set(row["labels"]) for row in rows], [row["y"] for row in rows], 0.01, 5
    )
    factors = collect_sorted_tuples(
        learned_label_weights(spark, folder, output), "label", "view_factor"
    )
    assert_same_rows(
        factors, [(label, math.exp(weight)) for label, weight in weights.items()], 1e-7
    )
    assert StoredTable(spark, output).read().filter(
        "label IS NULL"
    ).first().weight == pytest.approx(intercept)


def few_tokens():
    return [
        (
            ["always", *(f"of {k}" for k in (2, 3, 50) if i % k == 0)],
            float(i % 6 + i % 5),
        )
        for i in range(60)
    ]


def thousands_of_tokens():
    rng = random.Random(2)
    return [
        ([f"own {i % 3_100}", f"common {rng.randrange(9)}"], rng.gauss(i % 7, 1))
        for i in range(15_500)
    ]


@pytest.mark.parametrize("make_rows", [few_tokens, thousands_of_tokens])
def test_token_weights_match_reference_for_small_and_large_vocabularies(
    spark, make_rows
):
    rows = make_rows()
    model = fit_token_weights(
        create_local_dataframe(spark, rows, "tokens array<string>, label double"),
        0.01,
        5,
    )
    intercept, weights = brute_force.fit_ridge(*zip(*rows), 0.01, 5)
    assert model.intercept == pytest.approx(intercept)
    assert_same_rows(
        collect_sorted_tuples(model.weights, "token", "weight"),
        list(weights.items()),
        1e-6,
    )


def test_fit_token_weights_does_not_collect_tokens_to_driver(spark):
    n_tokens, token_bytes = 400, 50_000
    token_expr = f"rpad(string(id), {token_bytes}, 'x')"
    df = spark.range(n_tokens).selectExpr(
        f"array({token_expr}) AS tokens", "double(id % 7) AS label"
    )
    tracemalloc.start()
    try:
        assert fit_token_weights(df, 0.01, 1).weights.count() == n_tokens
        assert tracemalloc.get_traced_memory()[1] < n_tokens * token_bytes / 2
    finally:
        tracemalloc.stop()
