"""Deduplicate and aggregate engagement events, and attribute them to thumbnails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.operators.documents import get_latest_videos

# A thumbnail is either a test variant or a video's default thumbnail; the unused key column is null.
THUMBNAIL_KEY = ("variant_id", "video_id")


def deduplicate_events(
    events: DataFrame, event_types: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Deduplicate events of the given types, returning their ID, type and the given columns.

    Redelivered events are exact duplicates, so only the required columns need to be shuffled.
    """
    return (
        events.filter(F.col("event_type").isin(*event_types))
        .select("event_id", "event_type", *columns)
        .distinct()
    )


def count_of(event_type: str) -> Column:
    """Return an aggregate that counts events of the given type as ``n_<type>s``, such as ``n_clicks``."""
    return F.count_if(F.col("event_type") == event_type).alias(f"n_{event_type}s")


def thumbnail_key_columns() -> list[Column]:
    """Return the key columns that identify an event's thumbnail."""
    return [
        F.col("variant_id"),
        F.when(F.col("variant_id").isNull(), F.col("video_id")).alias("video_id"),
    ]


def thumbnails(variants: DataFrame, documents: DataFrame, feature: Column) -> DataFrame:
    """Return each thumbnail's key and ``feature``, a named column derived from its ``analysis``."""
    default_thumbnails = get_latest_videos(documents, feature)
    return variants.select("variant_id", feature).unionByName(
        default_thumbnails, allowMissingColumns=True
    )


def aggregate_variant_traffic(events: DataFrame) -> DataFrame:
    """Return ``n_impressions`` and ``n_clicks`` for each variant with at least one impression or click."""
    variant_events = events.filter(F.col("variant_id").isNotNull())
    return (
        deduplicate_events(variant_events, ["impression", "click"], "variant_id")
        .groupBy("variant_id")
        .agg(count_of("impression"), count_of("click"))
    )
