"""Tests that sketches, resampling and clustering match exact results within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from mediaperf.catalog import QUERIES
from mediaperf.plans.insights.appearance import color_themes
from mediaperf.sources.stored import StoredTable
from tests.compare import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.samples import color, make_document, table


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_collection_profile(spark, folder):
    profile = collect_rows(QUERIES["approx_collection_profile"](spark, folder))
    assert len(profile) == 10
    for row in profile:
        path = row["field_path"]
        count_exprs = f"count(*) AS n, count({path}) AS filled, count(DISTINCT {path}) AS different"
        (exact,) = fetch_sql_rows(folder, f"SELECT {count_exprs} FROM video_docs")
        assert (row["n_docs"], row["n_null"]) == (
            exact["n"],
            exact["n"] - exact["filled"],
        )
        assert row["approx_distinct"] == approx_estimate(exact["different"])


def test_view_quantiles(spark, folder):
    exact = fetch_sql_rows(
        folder,
        "SELECT category_id, list(views ORDER BY views) AS views FROM counted GROUP BY 1",
    )
    actual = {
        row["category_id"]: row
        for row in collect_rows(QUERIES["approx_view_quantiles"](spark, folder))
    }
    assert len(actual) == len(exact)
    for category in exact:
        row, n = actual[category["category_id"]], len(category["views"])
        assert row["n_docs"] == n
        for percentile in (25, 50, 90, 99):
            acceptable_values = [
                x
                for rank, x in enumerate(category["views"], 1)
                if abs(rank - percentile * n / 100) <= n / 500 + 1
            ]
            assert row[f"p{percentile}"] in acceptable_values


def test_label_reach(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """SELECT label, count(*) AS n, count(DISTINCT id) AS videos, count(DISTINCT viewer_id) AS viewers
        FROM unique_events JOIN (SELECT id, unnest(clean_labels) AS label FROM videos) ON video_id = id
        WHERE event_type = 'impression' GROUP BY label""",
    )
    actual = {
        label: counts
        for label, *counts in QUERIES["approx_label_reach"](spark, folder).collect()
    }
    assert actual == {
        row["label"]: [row["n"], row["videos"], approx_estimate(row["viewers"])]
        for row in exact
    }


def test_bootstrap_intervals(spark, folder):
    runs = fetch_sql_rows(
        folder,
        "SELECT run_id, list(abs(miss)) AS errors FROM usable_predictions GROUP BY run_id",
    )
    errors_by_run = {run["run_id"]: np.array(run["errors"]) for run in runs}
    actual = collect_rows(QUERIES["bootstrap_mae_intervals"](spark, folder))
    assert len(actual) == len(runs)
    assert_same_rows(
        actual, collect_rows(QUERIES["bootstrap_mae_intervals"](spark, folder))
    )
    for row in actual:
        errors = errors_by_run[row["run_id"]]
        assert (row["n_docs"], row["mae"]) == (
            len(errors),
            pytest.approx(errors.mean()),
        )
        assert errors.min() <= row["mae_low"] <= row["mae_high"] <= errors.max()
        if len(errors) >= 100:
            assert row["mae_low"] <= row["mae"] <= row["mae_high"]
            assert row["std_error"] == pytest.approx(
                errors.std() / math.sqrt(len(errors)), rel=0.3
            )


def test_color_themes_converge_to_local_optimum(spark, folder):
    rows = collect_sorted_tuples(QUERIES["color_theme_clusters"](spark, folder))
    assert_same_rows(
        rows, collect_sorted_tuples(QUERIES["color_theme_clusters"](spark, folder))
    )
    in_range = " AND ".join(
        f"analysis.dominant_colors[1].{channel} BETWEEN 0 AND 255"
        for channel in color(0, 0, 0)
    )
    assert len(rows) == len(
        fetch_sql_rows(folder, f"SELECT _id FROM video_docs WHERE {in_range}")
    )

    points_by_cluster = defaultdict(list)
    for row in rows:
        points_by_cluster[row[4:]].append(row[1:4])
    centers = [key[1:] for key in sorted(points_by_cluster)]
    assert centers == sorted(centers) and len(centers) == (8 if rows else 0)
    for (theme, *center), points in points_by_cluster.items():
        distances = np.linalg.norm(np.array(points)[:, np.newaxis] - centers, axis=2)
        assert np.allclose(distances[:, theme], distances.min(axis=1))
        assert np.abs(np.mean(points, axis=0) - center).max() <= 1


def test_one_theme_per_color_when_fewer_colors_than_clusters(spark, output):
    documents = [
        make_document(str(i), colors=[color(red, 0.0, 0.0)])
        for i, red in enumerate([9.0, 1.0, 9.0, 256.0])
    ]
    themes_df = color_themes(table(spark, "video_docs", documents), output)
    assert collect_sorted_tuples(themes_df, "_id", "theme") == [
        ("0", 1),
        ("1", 0),
        ("2", 1),
    ]
    assert collect_sorted_tuples(StoredTable(spark, output).read()) == [
        (0, 1, 0, 0),
        (1, 9, 0, 0),
    ]
