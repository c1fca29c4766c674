"""Versioned registry for the view model. A new version is promoted only if it outperforms the serving version."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.functions.metrics import regression_metrics
from mediaperf.functions.sampling import grouped_fold
from mediaperf.models.saved import SavedModel
from mediaperf.models.tracking import Run, Tracker, new_batch_id
from mediaperf.operators.features import LABEL, extract_features
from mediaperf.operators.loading import VERSION_ORDER
from mediaperf.plans.collection.loading import CurrentVideos
from mediaperf.plans.training.scoring import (
    SCORING_FOREST,
    ModelNotFoundError,
    save_view_model,
    score_uploads,
)
from mediaperf.session import materialize, create_local_dataframe
from mediaperf.sources.file_system import exists
from mediaperf.sources.stored import StoredTable


class ModelRegistry:
    """Store model versions as runs in a tracking directory. ``promotions`` records the promoted versions."""

    def __init__(self, spark: SparkSession, registry_dir: str):
        self.spark = spark
        self.tracker = Tracker(spark, registry_dir)
        self.promotions = StoredTable(
            spark, f"{registry_dir}/promotions", "version int"
        )

    def model_path(self, version: int) -> str:
        return self.tracker.model_path(_run_id(version))

    def in_service(self) -> int:
        version = self.promotions.read().agg(F.max("version")).first()[0]
        if version is None:
            raise ModelNotFoundError(
                f"No version is in service in {self.tracker.folder}"
            )
        return version

    def start_from(self, documents: DataFrame) -> ModelRegistry:
        """Train an initial model on all documents and promote it, unless a serving version already exists."""
        if not self.promotions.folders():
            self._promote(self._save_version(documents))
        return self

    def score(self, uploads: DataFrame, output: str) -> StoredTable:
        """Score uploads with the serving version."""
        version = self.in_service()
        return score_uploads(uploads, self.model_path(version), output, version=version)

    def retrain(self, current_videos: CurrentVideos) -> DataFrame:
        """Train a new version, promote it if its holdout RMSE is lower, and return both versions' holdout predictions.

        The holdout set is a fixed 20% of the videos added by upload, so no version is trained on it.
        Promotion is the final write, so an earlier failure leaves the serving version unchanged.
        """
        stored_df = current_videos.videos.read(
            "id", *VERSION_ORDER, "is_original", "statistics", "analysis.labels"
        )
        # Key by video id: document ids vary between loads, which would change the row layout and the forest's sampling.
        videos = materialize(
            stored_df.select(
                F.col("id").alias("_id"),
                "is_original",
                "statistics",
                F.struct("labels").alias("analysis"),
            )
        )
        is_holdout = ~F.col("is_original") & grouped_fold("_id").isNull()
        versions = {
            "old": self.in_service(),
            "new": self._save_version(videos.filter(~is_holdout)),
        }

        scored_df = extract_features(videos.filter(is_holdout))
        for prefix, version in versions.items():
            model = SavedModel.load(self.spark, self.model_path(version))
            scored_df = model.score(scored_df).withColumnRenamed(
                "prediction", f"{prefix}_prediction"
            )
        scored_df = materialize(
            scored_df.select(
                F.col("_id").alias("video_id"),
                LABEL,
                "old_prediction",
                "new_prediction",
            )
        )

        metric_exprs = (
            F.struct(*regression_metrics(F.col(LABEL), F.col(f"{prefix}_prediction")))
            for prefix in versions
        )
        old_metrics, new_metrics = scored_df.agg(*metric_exprs).first()
        runs = [
            Run(
                _run_id(version),
                SCORING_FOREST.name,
                {"version": version},
                metrics.asDict(),
            )
            for version, metrics in zip(versions.values(), (old_metrics, new_metrics))
        ]
        self.tracker.log_batch(new_batch_id(), runs)
        if new_metrics.rmse is not None and new_metrics.rmse < old_metrics.rmse:
            self._promote(versions["new"])
        rmse_columns = {
            "old_rmse": F.lit(old_metrics.rmse).cast("double"),
            "new_rmse": F.lit(new_metrics.rmse).cast("double"),
        }
        return scored_df.withColumns(
            {**rmse_columns, "serving_version": F.lit(self.in_service())}
        )

    def _save_version(self, documents: DataFrame) -> int:
        version = next(
            number
            for number in count(1)
            if not exists(self.spark, self.model_path(number))
        )
        save_view_model(documents, self.model_path(version))
        return version

    def _promote(self, version: int) -> None:
        self.promotions.append(
            create_local_dataframe(self.spark, [(version,)], "version int")
        )


def _run_id(version: int) -> str:
    return f"version-{version}"
