"""Entry points that run the streaming jobs as backfills over a directory of input tables.

Pass the output directory of an earlier run to resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediaperf.plans.training.scoring import save_linear_view_model
from mediaperf.session import new_run_dir
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import read_table, read_tables, table_path
from mediaperf.streaming.arrivals import replay_as_stream
from mediaperf.streaming.attribution import ClickAttribution
from mediaperf.streaming.engagement import (
    HourlyEngagement,
    SentimentDashboard,
    VideoEngagement,
)
from mediaperf.streaming.ingestion import (
    CollectionUpsert,
    EnvelopeEnrichment,
    UploadScoring,
)
from mediaperf.streaming.job import StreamJob
from mediaperf.streaming.trending import TrendingVideos


def stream_hourly_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate engagement events by hour and event type.

    Late events update their event-time hour and are counted in ``n_late``. Events with a null
    ``event_time`` are quarantined.
    """
    return _backfill(
        HourlyEngagement(spark, output or new_run_dir(spark, "hourly")), data_dir
    )


def stream_video_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute views, likes, comments and engagement ratios per video.

    Unlike the collection's counts, which go stale between loads, these are updated from events. Returns
    one row per video with at least one event.
    """
    return _backfill(
        VideoEngagement(spark, output or new_run_dir(spark, "video-engagement")),
        data_dir,
    )


def stream_sentiment_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily impressions, clicks and views by thumbnail sentiment.

    Returns one row per UTC date and sentiment group of the displayed thumbnail. The group is 'unknown' if
    the thumbnail has no matching record.
    """
    thumbnail_tables = read_tables(spark, data_dir, "thumbnail_variants", "video_docs")
    return _backfill(
        SentimentDashboard(
            spark, output or new_run_dir(spark, "dashboard"), *thumbnail_tables
        ),
        data_dir,
    )


def stream_trending_videos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most viewed videos in each 24-hour sliding window.

    The window slides every six hours. ``view_share`` is the video's fraction of all views in the
    window.
    """
    return _backfill(
        TrendingVideos(spark, output or new_run_dir(spark, "trending")), data_dir
    )


def stream_click_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attribute each click to the impression that led to it.

    Uses the viewer's latest impression of the same video in the preceding ten minutes, or null if there is
    none. An impression that arrives after its click is still attributed.
    """
    return _backfill(
        ClickAttribution(spark, output or new_run_dir(spark, "attribution")), data_dir
    )


def stream_enrich_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the listing files and report item counts by outcome.

    Returns one row per file, with the number of items enriched and the number dropped for each reason.
    """
    annotation_tables = read_tables(
        spark, data_dir, "thumbnail_fetches", "annotation_responses"
    )
    return _backfill(
        EnvelopeEnrichment(
            spark, output or new_run_dir(spark, "enrich"), *annotation_tables
        ),
        data_dir,
    )


def stream_upsert_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert uploaded records and return the latest record for each video.

    Records are ordered by upload time rather than arrival time, so a late file never overwrites newer data.
    """
    return _backfill(
        CollectionUpsert(spark, output or new_run_dir(spark, "upsert")), data_dir
    )


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score uploads with a linear model trained on the collection and return daily error metrics.

    Predictions are stored as records arrive, and a resumed run reuses its saved model. Error that rises
    from day to day indicates model drift.
    """
    output = output or new_run_dir(spark, "scoring")
    model_table = StoredTable(spark, f"{output}/model")
    if not model_table.folders():
        save_linear_view_model(
            read_table(spark, data_dir, "video_docs"), model_table.path
        )
    return _backfill(UploadScoring(spark, output, model_table.path), data_dir)


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    """Run a job over its entire input table in several micro-batches."""
    return job.catch_up(
        replay_as_stream(
            job.spark,
            table_path(data_dir, job.source),
            job.source,
            f"{job.output}/arrivals",
        )
    )
