"""Tests for the tree model training jobs, using their full hyperparameter grids."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from mediaperf.catalog import QUERIES
from tests.compare import fetch_sql_rows

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toPandas()

    with ThreadPoolExecutor(3) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture
def result(results, name):
    return results[name].result()


@pytest.fixture(scope="module")
def labels(data_dir):
    return [row["view_count"] for row in fetch_sql_rows(data_dir, "FROM features")]


@pytest.mark.parametrize("name", ["tree_feature_importance"])
def test_tree_models_rank_all_features_by_importance(result):
    for _, importances in result.groupby("model"):
        assert sorted(importances.importance_rank) == [
            1,
            2,
            3,
            4,
            5,
        ] and importances.importance.sum() == pytest.approx(1)
