"""Jobs that enrich listed videos from stored downloads and annotation responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.functions.analysis import analysis_from_annotations
from mediaperf.operators import enrichment
from mediaperf.operators.images import OnnxSentimentScorer, annotate_images
from mediaperf.operators.ordering import first_per_group
from mediaperf.session import cached, run_concurrently
from mediaperf.sources.json_files import JsonLinesTable, explode_envelope_items
from mediaperf.sources.stored import StoredTable

log = logging.getLogger(__name__)


class EnrichmentOutput:
    """The tables that an enrichment job writes under its output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.records = JsonLinesTable(
            spark, f"{output_dir}/records", enrichment.ENRICHED_LINE_SCHEMA
        )
        self.dropped_items = StoredTable(spark, f"{output_dir}/dropped_items")
        self.rejected_files = StoredTable(spark, f"{output_dir}/rejected_files")
        self.outcome_counts = StoredTable(spark, f"{output_dir}/outcome_counts")
        self.items_without_id = StoredTable(spark, f"{output_dir}/items_without_id")
        self.retry_list = StoredTable(spark, f"{output_dir}/retry_list")


def enrich_videos(
    envelopes: DataFrame, fetches: DataFrame, responses: DataFrame, output: str
) -> EnrichmentOutput:
    """Write each listed record with its thumbnail analysis as JSON, overwriting previous output.

    Videos are not deduplicated. Items with no thumbnail URL, download or annotation are written to
    ``dropped_items``, and files without an items array to ``rejected_files``.
    """
    spark = envelopes.sparkSession
    tables = EnrichmentOutput(spark, output)
    listings = explode_envelope_items(envelopes, enrichment.ITEM_KEYS_SCHEMA)
    with cached(
        enrichment.join_analyses(
            listings, enrichment.get_downloaded_thumbnails(fetches, responses)
        )
    ) as items:
        tables.records.publish(enrichment.serialize_enriched_items(items))
        run_concurrently(
            spark,
            lambda: tables.dropped_items.publish(enrichment.dropped_items(items)),
            lambda: tables.rejected_files.publish(enrichment.rejected_files(items)),
            lambda: tables.outcome_counts.publish(enrichment.outcome_counts(items)),
        )
    log.info("Wrote enriched records to %s", tables.records.path)
    return tables


def enrich_new_videos(
    envelopes: DataFrame,
    fetches: DataFrame,
    responses: DataFrame,
    documents: DataFrame,
    output: str,
) -> EnrichmentOutput:
    """Enrich and append the latest listing of each video not yet in the collection or the output.

    Responses with a service error are ignored. Videos that cannot be enriched yet are written to
    ``retry_list``. The output doubles as the record of processed videos, so a restart writes no duplicates.
    """
    spark = envelopes.sparkSession
    tables = EnrichmentOutput(spark, output)
    existing_ids = (
        documents.select("id").union(tables.records.read().select("id")).distinct()
    )
    with cached(
        explode_envelope_items(envelopes, enrichment.ITEM_KEYS_SCHEMA).withColumn(
            "id", F.col("record.id")
        )
    ) as listings:
        items_without_id = listings.filter(
            F.col("item_index").isNotNull() & F.col("id").isNull()
        )
        latest_first = [F.desc("fetched_at"), F.desc("file_id"), F.desc("item_index")]
        new_listings = first_per_group(
            listings.filter(F.col("id").isNotNull()), ["id"], latest_first
        ).join(existing_ids, "id", "left_anti")
        thumbnails = enrichment.get_downloaded_thumbnails(
            fetches, responses, skip_errors=True
        )
        with cached(enrichment.join_analyses(new_listings, thumbnails)) as items:
            tables.records.append(enrichment.serialize_enriched_items(items))
            run_concurrently(
                spark,
                lambda: tables.retry_list.publish(enrichment.dropped_items(items)),
                lambda: tables.rejected_files.publish(
                    enrichment.rejected_files(listings)
                ),
                lambda: tables.items_without_id.publish(
                    items_without_id.select("file_id", "item_index", "record_json")
                ),
            )
    return tables


def build_annotation_cache(responses: DataFrame, output: str) -> StoredTable:
    """Publish each thumbnail's latest successful analysis to ``annotations``; a later error never replaces it."""
    successful_response_id = F.when(
        F.col("service_error").isNull(), F.col("response_id")
    )
    cache = (
        responses.groupBy("image_url")
        .agg(
            F.count("*").alias("n_responses"),
            F.count("service_error").alias("n_errors"),
            F.max(successful_response_id).alias("response_id"),
            F.max_by(analysis_from_annotations(), successful_response_id).alias(
                "analysis"
            ),
        )
        .select("*", "analysis.*")
        .drop("analysis")
        .withColumnRenamed("text", "overlay_text")
    )
    return StoredTable(responses.sparkSession, f"{output}/annotations").publish(cache)


def score_thumbnail_pixels(
    fetches: DataFrame, onnx_model: bytes, output: str
) -> StoredTable:
    """Write each downloaded image's sentiment, scored by a pretrained vision model without shuffling images."""
    images = fetches.filter(F.col("content").isNotNull()).select(
        "fetch_id", "image_url", "content"
    )
    scored = annotate_images(images, OnnxSentimentScorer(onnx_model).annotator())
    return StoredTable(fetches.sparkSession, output).replace(scored)
