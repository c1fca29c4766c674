"""Clicks and reach by thumbnail label.

Events are pre-aggregated to one row per thumbnail before being joined to labels, so viral videos
do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.labels import clean_labels
from mediaperf.functions.metrics import distinct_sketch
from mediaperf.operators.documents import get_latest_videos
from mediaperf.operators.events import (
    THUMBNAIL_KEY,
    count_of,
    deduplicate_events,
    thumbnail_key_columns,
    thumbnails,
)
from mediaperf.operators.joins import lookup_join, repartition_for_lookup

# Cleaned labels may contain any symbol or control character, but never an uppercase letter.
_SEPARATOR = "X"


def label_click_through(
    events: DataFrame, variants: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute each label's click-through rate (CTR) on the thumbnails actually shown, and its lift over overall CTR."""
    traffic = (
        deduplicate_events(events, ["impression", "click"], *thumbnail_key_columns())
        .groupBy(*THUMBNAIL_KEY)
        .agg(count_of("impression"), count_of("click"))
    )
    # Repartition so the overall CTR reads one row per thumbnail instead of merging the partial aggregates again.
    traffic = repartition_for_lookup(traffic, THUMBNAIL_KEY)
    ctr = F.try_divide(F.sum("n_clicks"), F.sum("n_impressions"))
    # Shuffle labels as a delimited string: array offsets and padding would roughly double their size.
    labels = F.array_join(clean_labels("analysis.labels"), _SEPARATOR).alias("labels")
    thumbnail_labels = thumbnails(variants, documents, labels).filter(
        F.col("labels") != ""
    )
    return (
        lookup_join(traffic, thumbnail_labels, THUMBNAIL_KEY)
        .select(
            F.explode(F.split("labels", _SEPARATOR)).alias("label"),
            "n_impressions",
            "n_clicks",
        )
        .groupBy("label")
        .agg(
            F.sum("n_impressions").alias("n_impressions"),
            F.sum("n_clicks").alias("n_clicks"),
            ctr.alias("ctr"),
        )
        .filter(F.col("n_impressions") > 0)
        .withColumn("lift", F.try_divide("ctr", traffic.agg(ctr).scalar()))
    )


def estimate_label_reach(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Estimate the number of distinct viewers with an impression per label by merging per-video HLL sketches."""
    video_reach = (
        deduplicate_events(
            events.filter(F.col("video_id").isNotNull()),
            ["impression"],
            "video_id",
            "viewer_id",
        )
        .groupBy("video_id")
        .agg(
            count_of("impression"), distinct_sketch(F.col("viewer_id")).alias("viewers")
        )
    )
    return (
        video_reach.join(get_latest_videos(documents, "analysis.labels"), "video_id")
        .select(
            F.explode(clean_labels("labels")).alias("label"), "n_impressions", "viewers"
        )
        .groupBy("label")
        .agg(
            F.sum("n_impressions").alias("n_impressions"),
            F.count("*").alias("n_videos"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"),
        )
    )
