"""Save view models and use them to score raw uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mediaperf.models.families import Family, RandomForest
from mediaperf.models.least_squares import LinearFit
from mediaperf.models.moments import measure
from mediaperf.models.saved import SavedModel, save_model
from mediaperf.models.tracking import Tracker
from mediaperf.models.training_data import NothingToLearn, TrainingData
from mediaperf.models.tuning import FittedModel, tune
from mediaperf.operators.features import (
    FEATURES,
    LABEL,
    extract_features,
    extract_upload_features,
)
from mediaperf.plans.runs.log import build_leaderboard
from mediaperf.session import cached
from mediaperf.sources.stored import StoredTable

SCORING_FOREST = RandomForest(n_trees=(100,), max_depth=(5,))


class ModelNotFoundError(LookupError):
    """Raised when no model is available for scoring."""


def save_view_model(
    documents: DataFrame, model_path: str, family: Family = SCORING_FOREST
) -> FittedModel:
    """Fit a model on all documents and save it with its feature scaling, feature order and an input example."""
    with cached(extract_features(documents).withColumn("fold", F.lit(0))) as features:
        training_data = TrainingData(features)
        model = tune(training_data, family)
        save_model(model.pipeline, training_data.example(), FEATURES, model_path)
    return model


def save_linear_view_model(documents: DataFrame, model_path: str) -> LinearFit:
    """Fit ordinary least squares on all documents and save the coefficients."""
    moments = measure(extract_features(documents))
    if moments is None:
        raise NothingToLearn("A model cannot be fitted on an empty collection")
    model = LinearFit.solve(moments)
    model.save(documents.sparkSession, model_path)
    return model


def score_uploads(
    uploads: DataFrame, model_path: str, output: str, **provenance: object
) -> StoredTable:
    """Write a saved view model's prediction for every uploaded record, adding ``provenance`` as literal columns."""
    spark = uploads.sparkSession
    scored_df = SavedModel.load(spark, model_path).score(
        extract_upload_features(uploads)
    )
    provenance_columns = (
        F.lit(value).alias(name) for name, value in provenance.items()
    )
    return StoredTable(spark, output).replace(
        scored_df.select(
            "object_id",
            "record_index",
            "video_id",
            LABEL,
            "prediction",
            *provenance_columns,
        )
    )


def get_batch_leaderboard(tracker: Tracker, batch_id: int | None = None) -> list[Row]:
    """Return the leaderboard for a batch of runs, defaulting to the latest batch."""
    run_log = tracker.run_log.read()
    target_batch_id = (
        run_log.agg(F.max("batch_id")).scalar() if batch_id is None else batch_id
    )
    return build_leaderboard(
        run_log.filter(F.col("batch_id") == target_batch_id)
    ).collect()


def score_with_best_run(
    uploads: DataFrame, tracking_dir: str, output: str, batch_id: int | None = None
) -> StoredTable:
    """Score uploads with the best logged run of a batch, adding its model name and run id to each row."""
    tracker = Tracker(uploads.sparkSession, tracking_dir)
    best_run = next(
        (run for run in get_batch_leaderboard(tracker, batch_id) if run.is_best), None
    )
    if best_run is None:
        raise ModelNotFoundError(
            f"No run of the batch in {tracking_dir} has an R2, so none is the best"
        )
    return score_uploads(
        uploads,
        tracker.model_path(best_run.run_id),
        output,
        model=best_run.model,
        run_id=best_run.run_id,
    )
