"""Explainability for the view count models: coefficients, feature ablation and tree feature importances."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.metrics import regression_metrics
from mediaperf.functions.sampling import N_FOLDS, portable_hash, video_key
from mediaperf.models.families import Family, GradientBoosting, RandomForest
from mediaperf.models.least_squares import LinearFit
from mediaperf.models.moments import Moments, measure, measure_groups, pool
from mediaperf.models.training_data import TrainingData
from mediaperf.models.tuning import tune
from mediaperf.operators.features import FEATURES, LABEL, extract_features
from mediaperf.operators.quality import aggregate_per_column
from mediaperf.session import cached, map_concurrently, create_local_dataframe

FEATURE_SETS = {
    "all": FEATURES,
    "no_sentiment": (
        "like_count",
        "comment_count",
        "like_view_ratio",
        "comment_view_ratio",
    ),
    "no_counts": ("sentiment_score", "like_view_ratio", "comment_view_ratio"),
    "no_ratios": ("sentiment_score", "like_count", "comment_count"),
    "sentiment_only": ("sentiment_score",),
}
UNTUNED_TREES = (
    RandomForest(n_trees=(100,), max_depth=(5,)),
    GradientBoosting(max_depth=(5,), n_rounds=(100,)),
)


def compute_ols_coefficients(documents: DataFrame) -> DataFrame:
    """Fit an OLS regression of views and return the coefficients for raw and standardized features."""
    rows = []
    if moments := measure(extract_features(documents)):
        fit = LinearFit.solve(moments)
        stddevs = dict(zip(FEATURES, moments.sample_spread))
        rows = [("intercept", fit.intercept, moments.mean[-1])]
        rows += [
            (name, weight, weight * stddevs[name])
            for name, weight in fit.weights.items()
        ]
    return create_local_dataframe(
        documents.sparkSession,
        rows,
        "term string, coefficient double, scaled_coefficient double",
    )


def run_feature_ablation(
    documents: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Cross-validate a linear model on each feature set, with folds grouped by video.

    All models are fitted in one pass over the data and scored in a second.
    """
    dataset = extract_features(
        documents, keep=[(portable_hash(video_key()) % N_FOLDS).alias("fold")]
    )
    fold_moments = measure_groups(dataset, "fold")
    predictions = dataset.withColumns(
        {
            name: _predict_out_of_fold(fold_moments, features)
            for name, features in feature_sets.items()
        }
    )
    return aggregate_per_column(
        predictions,
        list(feature_sets),
        "feature_set",
        lambda prediction: [
            F.count("*").alias("n_docs"),
            *regression_metrics(F.col(LABEL), prediction),
        ],
    )


def tree_feature_importance(
    documents: DataFrame, families: Sequence[Family] = UNTUNED_TREES
) -> DataFrame:
    """Compute impurity-based feature importances for tree models fitted on all documents."""
    spark = documents.sparkSession
    models = []
    with cached(extract_features(documents).withColumn("fold", F.lit(0))) as features:
        data = TrainingData(features)
        if data.n_train:
            models = map_concurrently(
                spark, lambda family: tune(data, family), families
            )
    rows = []
    for model in models:
        importances = dict(zip(FEATURES, model.regressor.featureImportances.toArray()))
        ranked_features = sorted(FEATURES, key=lambda name: (-importances[name], name))
        rows += [
            (model.family.name, name, importances[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ]
    return create_local_dataframe(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank int",
    )


def _predict_out_of_fold(
    fold_moments: Mapping[int, Moments], features: Sequence[str]
) -> Column:
    """Return out-of-fold predictions, or null for all rows if any fold's fit has no unique solution."""
    prediction = null_prediction = F.lit(None).cast("double")
    for fold in fold_moments:
        train_moments = pool(
            moments
            for other_fold, moments in sorted(fold_moments.items())
            if other_fold != fold
        )
        if (
            train_moments is None
            or not (fit := LinearFit.solve(train_moments, features)).is_unique
        ):
            return null_prediction
        prediction = F.when(F.col("fold") == fold, fit.prediction()).otherwise(
            prediction
        )
    return prediction
