"""Reports for video library owners. Each video is deduplicated to its latest document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.labels import sentiment_score
from mediaperf.functions.numbers import finite_decimal, per_view
from mediaperf.operators.documents import get_latest_videos
from mediaperf.operators.features import COUNT_FIELDS, RATIO_NUMERATORS
from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import median_summary, with_rank
from mediaperf.session import materialize


def build_channel_scorecard(documents: DataFrame) -> DataFrame:
    """Summarize each channel's total views, engagement, thumbnail sentiment and most viewed video."""
    views = F.col("view_count")
    score = F.col("sentiment_score")
    return (
        _get_latest_video_metrics(documents)
        .fillna(0.0, list(COUNT_FIELDS))
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("n_videos"),
            F.sum(views).alias("total_views"),
            *(
                per_view(F.sum(count), F.sum(views)).alias(ratio)
                for ratio, count in RATIO_NUMERATORS.items()
            ),
            F.avg((score > 0).cast("double")).alias("positive_share"),
            F.avg((score < 0).cast("double")).alias("negative_share"),
            F.min(F.struct(-views, "video_id"))["video_id"].alias("top_video_id"),
        )
    )


def find_redesign_candidates(documents: DataFrame) -> DataFrame:
    """Rank videos with negative thumbnail sentiment and views below their channel's median, fewest views first."""
    videos = materialize(
        _get_latest_video_metrics(documents)
        .filter(F.col("channel_id").isNotNull() & (F.col("view_count") >= 0))
        .select("video_id", "channel_id", "sentiment_score", "view_count")
    )
    medians = median_summary(videos, ["channel_id"], "view_count").select(
        "channel_id", F.col("median").alias("channel_median")
    )
    negative_videos = lookup_join(
        videos.filter(F.col("sentiment_score") < 0), medians, "channel_id"
    )
    candidates = negative_videos.filter(F.col("view_count") < F.col("channel_median"))
    return with_rank(
        candidates, ["channel_id"], ["view_count", "video_id"], "redesign_rank"
    )


def _get_latest_video_metrics(documents: DataFrame) -> DataFrame:
    return get_latest_videos(
        documents,
        F.col("snippet.channelId").alias("channel_id"),
        sentiment_score("analysis.labels").alias("sentiment_score"),
        *(
            finite_decimal(F.col(field)).alias(name)
            for name, field in COUNT_FIELDS.items()
        ),
    )
