"""Feature jobs and reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediaperf.operators.features import (
    extract_features,
    thumbnail_feature_columns,
    extract_upload_features,
)
from mediaperf.plans.features import drift, quality, splits, table
from mediaperf.plans.features.history import FeatureHistory
from mediaperf.session import new_run_dir
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import (
    read_collection,
    read_table,
    read_tables,
    table_path,
)


def feature_table_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the counts, label sentiment and engagement ratios of every document.

    This is the input to the view prediction models. No document is dropped: missing or invalid counts are
    filled with 0, and the number of filled values is logged.
    """
    documents = read_collection(spark, table_path(data_dir, "video_docs"))
    return table.build_feature_table(
        documents, output or new_run_dir(spark, "features")
    ).table.read()


def flat_features_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the same features as ``feature_table_job`` for the flat collection.

    Returns one row per id present in both flat tables. Labels are used only if they parse as a strict JSON
    array of strings.
    """
    flat_tables = read_tables(spark, data_dir, "flat_metadata", "flat_vision")
    return table.build_flat_feature_table(
        *flat_tables, output or new_run_dir(spark, "flat-features")
    ).table.read()


def daily_feature_history_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return daily snapshots of each uploaded video's features and view growth.

    Uses the latest record per day. ``views_per_day`` is the daily change since the previous snapshot, or null
    if either has no valid view count. This job processes all dates; use ``FeatureHistory`` to run or rerun
    individual dates.
    """
    history = FeatureHistory(spark, output or new_run_dir(spark, "feature-history"))
    return history.run(read_table(spark, data_dir, "upload_objects")).read()


def complete_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return feature vectors for complete documents and record which counts the dropped ones are missing.

    Use this when a hidden count must not be treated as zero. The vector contains sentiment, likes, comments,
    likes per view and comments per view.
    """
    documents = read_table(spark, data_dir, "video_docs")
    StoredTable(spark, output or new_run_dir(spark, "incomplete")).replace(
        table.find_incomplete_documents(documents)
    )
    return table.build_complete_vectors(documents)


def standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize the five features to zero mean and unit variance, and save the scaling parameters.

    Counts and ratios differ by many orders of magnitude, which would distort a regularized model. A constant
    feature becomes 0.
    """
    documents = read_table(spark, data_dir, "video_docs")
    return table.standardize_features(
        documents, output or new_run_dir(spark, "scaling")
    )


def prepublication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features derived only from each document's thumbnail.

    Sentiment, label and face counts, text length, brightness and saturation are all available before the
    video is published.
    """
    features = thumbnail_feature_columns()
    return (
        read_table(spark, data_dir, "video_docs")
        .withColumns(features)
        .select("_id", *features)
    )


def missing_value_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the null matrix and count the documents with each missing-value pattern.

    Inputs that are missing together suggest a common cause, such as hidden statistics or a failed annotation.
    Returns one row per combination of missing inputs.
    """
    matrix = quality.null_matrix(read_table(spark, data_dir, "video_docs"))
    matrix_table = StoredTable(
        spark, output or new_run_dir(spark, "null-matrix")
    ).replace(matrix)
    return quality.count_missing_patterns(matrix_table.read())


def count_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how the count strings in the flat collection parse as numbers.

    Shows how many values the feature table would fill with zero. Returns one row per count column and value
    class, with an example value.
    """
    return quality.audit_count_strings(read_table(spark, data_dir, "flat_metadata"))


def feature_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per feature in the flat collection.

    The check runs before imputation, which would mask these values. Returns one row for the label and one
    for each feature.
    """
    return quality.check_flat_feature_quality(
        *read_tables(spark, data_dir, "flat_metadata", "flat_vision")
    )


def upload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label and feature drift between the collection and uploaded records.

    A saved model loses accuracy when new records differ from its training data. A population stability index
    above 0.25 is the usual threshold for retraining.
    """
    documents, uploads = read_tables(spark, data_dir, "video_docs", "upload_objects")
    return drift.compute_feature_drift(
        extract_features(documents), extract_upload_features(uploads)
    )


def random_holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a random train/test split and return each document's split and fold.

    Holds out 20% of the documents and divides the rest into three folds. The training jobs use the same
    assignment.
    """
    documents = read_table(spark, data_dir, "video_docs")
    split_table = splits.write_random_split(
        documents, output or new_run_dir(spark, "split")
    )
    return split_table.read().select("_id", "split", "fold")


def video_grouped_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic splits and folds grouped by video, so reloads never leak into the test set.

    The assignment is based on the MD5 hash of the video id, so it stays stable as the collection grows and
    other tools can reproduce it.
    """
    return splits.assign_grouped_split(read_table(spark, data_dir, "video_docs"))
