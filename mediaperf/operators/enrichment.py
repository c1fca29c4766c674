"""Enrich listed videos with their thumbnail analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf import schemas
from mediaperf.functions.analysis import analysis_from_annotations
from mediaperf.functions.json_text import with_json_fields
from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import first_per_group

# Enrichment parses only these fields of a listing record; the rest pass through as raw JSON.
ITEM_KEYS_SCHEMA = (
    "id string, snippet struct<thumbnails: struct<high: struct<url: string>>>"
)
ENRICHED_LINE_SCHEMA = f"{schemas.ENRICHED_RECORD_SCHEMA}, _file_id bigint, _item_index int, _response_id bigint"


def image_url(record: Column) -> Column:
    """Return the URL of a record's high-resolution thumbnail."""
    return record["snippet"]["thumbnails"]["high"]["url"]


def get_downloaded_thumbnails(
    fetches: DataFrame, responses: DataFrame, skip_errors: bool = False
) -> DataFrame:
    """Return one row per downloaded ``image_url``, with the ID and analysis of its latest response, if any.

    A response with a service error is treated as an image with no detections, unless ``skip_errors`` is set.
    """
    if skip_errors:
        responses = responses.filter(F.col("service_error").isNull())
    analyses = responses.select(
        "image_url", "response_id", analysis_from_annotations().alias("analysis")
    )
    downloaded_urls = (
        fetches.filter(F.col("content").isNotNull()).select("image_url").distinct()
    )
    return downloaded_urls.join(
        first_per_group(analyses, ["image_url"], [F.desc("response_id")]),
        "image_url",
        "left",
    )


def join_analyses(items: DataFrame, thumbnails: DataFrame) -> DataFrame:
    """Add ``image_url``, ``response_id``, ``analysis`` and ``outcome`` to listing items.

    The outcome is 'no_url', 'not_fetched', 'not_annotated' or 'enriched', or null for the row representing
    a file with no items. Uses ``lookup_join`` because a shared placeholder image can skew the join key.
    """
    items_with_url = items.withColumn("image_url", image_url(F.col("record")))
    outcome = (
        F.when(F.col("item_index").isNull(), None)
        .when(F.col("image_url").isNull(), "no_url")
        .when(F.col("is_fetched").isNull(), "not_fetched")
        .when(F.col("response_id").isNull(), "not_annotated")
        .otherwise("enriched")
    )
    joined_df = lookup_join(
        items_with_url,
        thumbnails.withColumn("is_fetched", F.lit(True)),
        "image_url",
        "left",
    )
    return joined_df.withColumn("outcome", outcome).drop("is_fetched")


def serialize_enriched_items(items: DataFrame) -> DataFrame:
    """Serialize each enriched item to JSON with its analysis and lineage fields, replacing any existing analysis."""
    lineage_fields = {
        f"_{name}": F.col(name) for name in ("file_id", "item_index", "response_id")
    }
    line = with_json_fields(
        F.col("record_json"), {"analysis": F.col("analysis"), **lineage_fields}
    )
    return items.filter(F.col("outcome") == "enriched").select(line.alias("line"))


def dropped_items(items: DataFrame) -> DataFrame:
    """Return the items that could not be enriched, with the reason."""
    return items.filter(F.col("outcome") != "enriched").select(
        "file_id",
        "item_index",
        F.col("record.id").alias("video_id"),
        "image_url",
        F.col("outcome").alias("reason"),
    )


def rejected_files(items: DataFrame) -> DataFrame:
    """Return the files without a readable items array, with the rejection reason and file body."""
    return items.filter(F.col("rejection").isNotNull()).select(
        "file_id", "file_name", F.col("rejection").alias("reason"), "body"
    )


def outcome_counts(items: DataFrame) -> DataFrame:
    """Count items by outcome and rejected files by reason."""
    outcomes = items.select(
        F.coalesce("outcome", "rejection").alias("outcome")
    ).dropna()
    return outcomes.groupBy("outcome").agg(F.count("*").alias("n_rows"))
