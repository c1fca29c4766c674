"""Training jobs and model reports that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from mediaperf.plans.collection.loading import CurrentVideos
from mediaperf.plans.features.table import build_flat_feature_table
from mediaperf.plans.training import explanation, prepublication, scoring
from mediaperf.plans.training.promotion import ModelRegistry
from mediaperf.session import new_run_dir
from mediaperf.sources.tables import (
    read_collection,
    read_table,
    read_tables,
    table_path,
)


def least_squares_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of an OLS regression of views on the five features.

    Raw coefficients are in views per unit of the feature. Scaled coefficients are per standard deviation,
    so they are comparable across features.
    """
    return explanation.compute_ols_coefficients(
        read_table(spark, data_dir, "video_docs")
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the thumbnail, count and ratio features contribute to accuracy.

    The ratios are derived from views, so target leakage may inflate accuracy. Returns one row per feature
    set with the cross-validated errors of a linear model.
    """
    return explanation.run_feature_ablation(read_table(spark, data_dir, "video_docs"))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by importance for each tree model.

    Both models are fitted on all documents without tuning. Each model's importances sum to 1.
    """
    return explanation.tree_feature_importance(
        read_table(spark, data_dir, "video_docs")
    )


def retrain_and_promote_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the uploads, retrain the view model, and promote it if it outperforms the serving version.

    Version 1 is fitted on the collection. Returns one row per newly uploaded holdout video, with both
    predictions and the promotion result. Rerunning with the same output trains and evaluates the next version.
    """
    output = output or new_run_dir(spark, "retraining")
    documents, uploads = read_tables(spark, data_dir, "video_docs", "upload_objects")
    registry = ModelRegistry(spark, f"{output}/registry").start_from(documents)
    return registry.retrain(
        CurrentVideos(spark, f"{output}/current").start_from(documents).upsert(uploads)
    )


def prepublication_view_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each document's views from its thumbnail alone, and log the run.

    Likes and comments are excluded because they are not available when a thumbnail is chosen. The target
    is ln(1 + views), and the train/test split is grouped by video so that all its loads are in the same split.
    """
    documents = read_table(spark, data_dir, "video_docs")
    return prepublication.train_view_model(
        documents, output or new_run_dir(spark, "tracking")
    )


def rank_thumbnail_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each video's candidate thumbnails by predicted views.

    This lets a creator choose without waiting for an A/B test. Candidates pending analysis are excluded.
    """
    return prepublication.rank_candidates(
        *read_tables(spark, data_dir, "video_docs", "thumbnail_variants")
    )
