"""Enrichment jobs and reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.operators.images import PIXEL_COLORS, ImageAnnotator, annotate_images
from mediaperf.plans.collection.loading import Collection
from mediaperf.plans.enrichment import audits, jobs
from mediaperf.plans.enrichment.end_to_end import (
    EnvelopesToFeaturesPipeline,
    enrich_and_load,
)
from mediaperf.session import new_run_dir, spread
from mediaperf.sources.tables import read_table, read_tables

_INPUT_TABLES = ("api_envelopes", "thumbnail_fetches", "annotation_responses")


def enrich_videos_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich all listed videos and return the records read back from the JSON output.

    This is the first step of the analysis: it describes the content of each thumbnail. Returns one row per
    listed item whose thumbnail has a download and an annotation response. The latest response is used, even
    if it is an error. Dropped items and rejected files are stored with a reason.
    """
    tables = jobs.enrich_videos(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        output or new_run_dir(spark, "enrich"),
    )
    return tables.records.read().select(
        F.col("_file_id").alias("file_id"),
        F.col("_item_index").alias("item_index"),
        F.col("id").alias("video_id"),
        F.col("statistics.viewCount").alias("view_count"),
        "analysis.labels",
        F.col("analysis.text").alias("overlay_text"),
        "analysis.num_faces",
        "analysis.dominant_colors",
    )


def enrich_new_videos_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich videos that are not yet in the collection and return the outcome for each.

    Intended for incremental runs, where most listed videos are already loaded. Returns one row per new video,
    based on its latest listing. Videos with no URL, download or successful response go on the retry list.
    """
    inputs = read_tables(spark, data_dir, *_INPUT_TABLES, "video_docs")
    tables = jobs.enrich_new_videos(*inputs, output or new_run_dir(spark, "enrich-new"))
    enriched = tables.records.read().select(
        F.col("id").alias("video_id"),
        F.col("_file_id").alias("file_id"),
        F.col("snippet.thumbnails.high.url").alias("image_url"),
        F.lit("enriched").alias("outcome"),
        F.col("_response_id").alias("response_id"),
        "analysis.labels",
        "analysis.num_faces",
    )
    pending = tables.retry_list.read().select(
        "video_id", "file_id", "image_url", F.col("reason").alias("outcome")
    )
    return enriched.unionByName(pending, allowMissingColumns=True)


def enrich_and_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load newly listed videos into a copy of the collection and return the inserted documents.

    Enriched videos are written as JSON and read by the standard load, which accounts for every record in
    the collection's ``loads`` table. Existing documents are never updated, and a rerun inserts nothing.
    """
    output = output or new_run_dir(spark, "enrich-and-load")
    collection = Collection(spark, f"{output}/collection").start_from(
        read_table(spark, data_dir, "video_docs")
    )
    enrich_and_load(
        *read_tables(spark, data_dir, *_INPUT_TABLES), collection, f"{output}/enriched"
    )
    return collection.loaded_documents().select(
        F.col("id").alias("video_id"),
        "_id",
        "snippet.title",
        F.col("snippet.thumbnails.high.url").alias("image_url"),
        F.get_json_object("record_json", "$.contentDetails.duration").alias("duration"),
        F.col("statistics.viewCount").alias("view_count"),
        "analysis.labels",
        F.col("analysis.text").alias("overlay_text"),
        "analysis.num_faces",
        "analysis.dominant_colors",
    )


def envelopes_to_features_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the enrichment, load and feature stages, and return the features of each listed item.

    Each stage persists its result, so a rerun with the same output resumes after the last completed
    stage.
    """
    pipeline = EnvelopesToFeaturesPipeline(
        *read_tables(spark, data_dir, *_INPUT_TABLES),
        output or new_run_dir(spark, "end-to-end"),
    )
    return pipeline.run().read().drop("_id")


def annotation_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the latest successful analysis for each thumbnail.

    A service error looks like an image with no detections, and repeat requests cost money. Returns one row
    per image URL with its response and error counts; the analysis is null if every response was an error.
    """
    responses = read_table(spark, data_dir, "annotation_responses")
    return jobs.build_annotation_cache(
        responses, output or new_run_dir(spark, "annotation-cache")
    ).read()


def thumbnail_pixel_colors(
    spark: SparkSession, data_dir: str, annotator: ImageAnnotator = PIXEL_COLORS
) -> DataFrame:
    """Return the dimensions and dominant colors of every downloaded image.

    Requires no external service. Returns one row per download with content; images that cannot be decoded
    are flagged as unreadable. Pass a different annotator to produce other columns.
    """
    images = read_table(spark, data_dir, "thumbnail_fetches").filter(
        F.col("content").isNotNull()
    )
    return annotate_images(
        spread(images.select("fetch_id", "content"), "fetch_id"), annotator
    )


def envelope_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each listing file for structure, missing fields and duplicate delivery.

    Run this before enrichment to catch malformed files early. The verdict is 'ok', 'empty', 'no_items' or
    'unreadable', and a file is a duplicate if ``first_copy_id`` differs from its own id.
    """
    return audits.audit_envelope_files(read_table(spark, data_dir, "api_envelopes"))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize thumbnail download failures.

    Returns one row per host and failure type. ``n_urls_lost`` distinguishes thumbnails that were never
    downloaded from those that succeeded on retry.
    """
    return audits.summarize_fetch_failures(
        read_table(spark, data_dir, "thumbnail_fetches")
    )


def annotation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thumbnails that still need to be downloaded or annotated.

    This is the work queue for the next annotation run. For each URL it reports the pending videos, when
    they became pending, and the number of attempts at the next step.
    """
    return audits.annotation_backlog(*read_tables(spark, data_dir, *_INPUT_TABLES))
