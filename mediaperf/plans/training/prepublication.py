"""Predict views and click-through rates for unpublished thumbnails.

The five-feature models use likes, comments and ratios derived from the view count, so they cannot
score a thumbnail before publication. These jobs train on the thumbnail analysis only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.metrics import regression_metrics
from mediaperf.functions.sampling import grouped_fold, split_name, video_key
from mediaperf.models.thumbnail import ThumbnailModel
from mediaperf.models.tracking import Run, Tracker, new_batch_id, new_run_id
from mediaperf.models.training_data import NothingToLearn
from mediaperf.operators.documents import filter_valid_views, get_latest_videos
from mediaperf.operators.events import aggregate_variant_traffic
from mediaperf.operators.ordering import with_rank
from mediaperf.session import materialize
from mediaperf.sources.stored import StoredTable

# Prior weights: the sample size at which a label's observed effect is shrunk by half.
PRIOR_DOCUMENTS = 50
PRIOR_IMPRESSIONS = 1_000

# Soft cap on a variant's sample weight, since further impressions barely improve its CTR estimate.
SATURATING_IMPRESSIONS = 200


def train_view_model(documents: DataFrame, tracking_dir: str) -> DataFrame:
    """Train a ln(1 + views) model on 80% of the videos, log the run, and score all documents with valid views."""
    labeled_df = filter_valid_views(documents).select(
        "_id",
        "analysis",
        split_name(grouped_fold(video_key())).alias("split"),
        F.log1p("views").alias("log_views"),
    )
    train_df = labeled_df.filter(F.col("split") == "train")
    model = ThumbnailModel.fit(train_df, F.col("log_views"), PRIOR_DOCUMENTS)
    scored_df = materialize(model.score(labeled_df).drop("analysis"))

    test_df = scored_df.filter(F.col("split") == "test")
    metrics = (
        test_df.agg(*regression_metrics(F.col("log_views"), F.col("prediction")))
        .first()
        .asDict()
    )
    run = Run(
        new_run_id(), "Thumbnail Ridge", {"priorWeight": PRIOR_DOCUMENTS}, metrics
    )
    tracker = Tracker(documents.sparkSession, tracking_dir)
    model.save(train_df, tracker.model_path(run.run_id))
    tracker.log_batch(new_batch_id(), [run])
    return scored_df


def rank_candidates(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Rank each video's analysed candidates by predicted views, using a model fitted on all documents."""
    scored_df = (
        _fit_on_all_documents(documents)
        .score(_filter_analysed_variants(variants), "predicted_log_views")
        .drop("analysis")
    )
    return with_rank(
        scored_df,
        ["video_id"],
        [F.desc("predicted_log_views"), "variant_id"],
        "choice_rank",
    )


def save_thumbnail_model(documents: DataFrame, model_path: str) -> ThumbnailModel:
    """Fit and save a thumbnail model of ln(1 + views) using all documents with valid views."""
    if filter_valid_views(documents).isEmpty():
        raise NothingToLearn(
            "A thumbnail model cannot be fitted: no document has a usable view count"
        )
    model = _fit_on_all_documents(documents)
    model.save(documents, model_path)
    return model


def recommend_thumbnails(
    model_path: str, variants: DataFrame, documents: DataFrame, output: str
) -> StoredTable:
    """Score analysed candidates with a saved model and publish the ``estimates`` and per-video ``advice`` tables."""
    spark = variants.sparkSession
    model = ThumbnailModel.load(spark, model_path)
    estimates_table = StoredTable(spark, f"{output}/estimates")
    estimates_table.publish(
        model.score(_filter_analysed_variants(variants), "estimate").drop("analysis")
    )
    best_variants = (
        estimates_table.read()
        .groupBy("video_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min_by("variant_id", F.struct(-F.col("estimate"), "variant_id")).alias(
                "best_variant"
            ),
            F.max("estimate").alias("best_estimate"),
        )
    )
    videos = best_variants.join(
        get_latest_videos(documents, F.col("_id").alias("current_id"), "analysis"),
        "video_id",
        "left",
    )
    current_estimate = F.when(F.col("analysis").isNotNull(), F.col("current_estimate"))
    advice = (
        F.when(F.col("current_id").isNull(), "publish")
        .when(current_estimate.isNull(), "unknown")
        .when(F.col("best_estimate") > current_estimate, "swap")
        .otherwise("keep")
    )
    recommendations = model.score(videos, "current_estimate").withColumns(
        {"current_estimate": current_estimate, "advice": advice}
    )
    return StoredTable(spark, f"{output}/advice").publish(
        recommendations.drop("analysis")
    )


def train_click_through_model(
    variants: DataFrame, events: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a CTR model on the variants of 80% of the videos, then score all analysed variants."""
    traffic = materialize(
        _filter_analysed_variants(variants)
        .withColumn("split", split_name(grouped_fold("video_id")))
        .join(aggregate_variant_traffic(events), "variant_id", "left")
        .fillna(0, ["n_impressions", "n_clicks"])
    )
    impressions = F.col("n_impressions")
    train_df = traffic.filter((F.col("split") == "train") & (impressions > 0))
    ctr = F.least(F.col("n_clicks") / impressions, F.lit(1.0))
    model = ThumbnailModel.fit(
        train_df,
        ctr,
        PRIOR_IMPRESSIONS,
        impressions / (1 + impressions / SATURATING_IMPRESSIONS),
    )
    model.save(train_df, model_path)
    return model.score(traffic, "predicted_ctr").drop("analysis")


def _fit_on_all_documents(documents: DataFrame) -> ThumbnailModel:
    return ThumbnailModel.fit(
        filter_valid_views(documents), F.log1p("views"), PRIOR_DOCUMENTS
    )


def _filter_analysed_variants(variants: DataFrame) -> DataFrame:
    return variants.filter(F.col("analysis").isNotNull()).select(
        "variant_id", "video_id", "analysis"
    )
