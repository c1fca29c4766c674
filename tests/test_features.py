"""Tests for the feature table, its reports and the random split. The malformed counts are synthetic."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from mediaperf.operators.features import extract_features
from mediaperf.plans.features.drift import compute_feature_drift
from mediaperf.plans.features.history import FeatureHistory
from mediaperf.plans.features.queries import random_holdout_split
from mediaperf.plans.features.table import (
    build_feature_table,
    find_incomplete_documents,
    standardize_features,
)
from mediaperf.schemas import SchemaError
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import read_table
from tests.compare import collect_sorted_tuples
from tests.samples import make_document, record, table, make_upload


@pytest.fixture
def documents(spark):
    rows = [
        make_document("a", labels=["Smile", "Red toy"]),
        make_document("b", labels=["Screenshot"], views="0", likes="3", comments="1"),
        make_document(
            "c",
            labels=["Interactive technology"],
            views="50",
            likes=None,
            comments=None,
        ),
        make_document(
            "d", labels=["Infrared"], views="nan", likes="None", comments="7"
        ),
        make_document("e", labels=None, views="1,000", likes="1", comments="1"),
    ]
    return table(spark, "video_docs", rows)


def test_missing_counts_are_reported_and_filled(documents, output):
    result = build_feature_table(documents, output)
    assert collect_sorted_tuples(result.table.read()) == [
        ("a", 100, 10, 5, 1, 0.1, 0.05),
        ("b", 0, 3, 1, -1, 0, 0),
        ("c", 50, 0, 0, 0, 0, 0),
        ("d", 0, 0, 7, 1, 0, 0),
        ("e", 0, 1, 1, 0, 0, 0),
    ]
    assert (
        result.n_rows,
        result.n_missing["view_count"],
        result.n_missing["like_view_ratio"],
    ) == (5, 2, 1)


def test_drop_mode_excludes_incomplete_documents(documents, output):
    build_feature_table(documents, output)
    assert collect_sorted_tuples(
        build_feature_table(documents, output, missing="drop").table.read(), "_id"
    ) == [("a",), ("b",)]
    assert collect_sorted_tuples(
        documents.sparkSession.read.parquet(f"{output}/features"), "_id"
    ) == [("a",), ("b",)]
    assert collect_sorted_tuples(find_incomplete_documents(documents)) == [
        ("c", ["like_count", "comment_count"]),
        ("d", ["view_count", "like_count"]),
        ("e", ["view_count"]),
    ]


def test_schema_validation_reports_missing_field(documents, output):
    invalid_df = documents.withColumn(
        "statistics", F.col("statistics").dropFields("likeCount")
    )
    with pytest.raises(SchemaError, match="statistics.likeCount"):
        build_feature_table(invalid_df, output)


def test_single_document_standardizes_to_zero(documents, output):
    assert collect_sorted_tuples(
        standardize_features(documents.filter("_id = 'a'"), output)
    ) == [("a", 0, 0, 0, 0, 0)]


def test_drift_is_detected_only_in_shifted_feature(spark, data_dir):
    features_df = extract_features(read_table(spark, data_dir, "video_docs"))
    drift_df = compute_feature_drift(
        features_df, features_df.withColumn("like_count", F.col("like_count") * 10)
    )
    stability_indices = dict(
        collect_sorted_tuples(drift_df, "feature", "stability_index")
    )
    assert stability_indices.pop("like_count") > 0.25 and set(
        stability_indices.values()
    ) == {0}


def test_random_split_is_balanced_complete_and_deterministic(spark, large_dir, output):
    assignments = collect_sorted_tuples(random_holdout_split(spark, large_dir, output))
    assert assignments == collect_sorted_tuples(random_holdout_split(spark, large_dir))
    assert [row[:1] for row in assignments] == collect_sorted_tuples(
        read_table(spark, large_dir, "video_docs"), "_id"
    )

    sizes = Counter(row[1:] for row in assignments)
    n = len(assignments)
    n_test = sizes.pop(("test", None))
    assert abs(n_test - 0.2 * n) <= 2 * math.sqrt(n)
    assert sizes.keys() == {("train", 0), ("train", 1), ("train", 2)}
    assert all(
        abs(size - (n - n_test) / 3) <= 2.5 * math.sqrt(n - n_test)
        for size in sizes.values()
    )

    (folder,) = StoredTable(spark, output).folders()
    assert spark.read.parquet(f"{folder}/split=test").count() == n_test


def test_history_handles_out_of_order_runs_reruns_and_removed_uploads(spark, output):
    seconds_per_day = 86_400
    history = FeatureHistory(spark, output)
    upload_rows = [
        make_upload(
            1,
            [record("v", views="5"), record("v", views="10"), record(None)],
            seconds=seconds_per_day - 0.000001,
        ),
        make_upload(2, record("v", views="40"), seconds=seconds_per_day),
        make_upload(3, record("v", views="100"), seconds=3 * seconds_per_day),
    ]
    uploads_df = table(spark, "upload_objects", upload_rows)

    def run_and_collect_growth(df, *days):
        for day in days:
            history.run(df, date(2025, 3, day), date(2025, 3, day))
        return collect_sorted_tuples(
            history.read(), F.dayofmonth("snapshot_date"), "views_per_day"
        )

    assert run_and_collect_growth(uploads_df, 4, 1) == [(1, None), (4, 30)]
    assert run_and_collect_growth(uploads_df, 2, 2) == [(1, None), (2, 30), (4, 30)]
    assert history.read().agg(F.max("previous_date")).first()[0] == date(2025, 3, 2)
    assert run_and_collect_growth(uploads_df.limit(0), 1) == [(2, None), (4, 30)]
    assert collect_sorted_tuples(history.quarantine.read(), "object_id", "reason") == [
        (1, "no_id")
    ]
