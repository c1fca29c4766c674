"""Audit reports for enrichment inputs: listing files, downloads and the annotation backlog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.functions.analysis import array_size_or_zero
from mediaperf.functions.json_text import restore_numbers
from mediaperf.operators.enrichment import ITEM_KEYS_SCHEMA, image_url
from mediaperf.operators.joins import lookup_join
from mediaperf.session import materialize
from mediaperf.sources.json_files import (
    explode_envelope_items,
    parse_record,
    parse_envelopes,
)


def audit_envelope_files(envelopes: DataFrame) -> DataFrame:
    """Report each listing file's validation result, missing-field counts, and the first file with the same body.

    Items are counted without exploding them and bodies are compared by SHA-256, so no body is shuffled.
    """

    def count_missing(get_field: Callable[[Column], Column]) -> Column:
        return array_size_or_zero(
            F.filter("records", lambda record: get_field(record).isNull())
        ).cast("bigint")

    schema = f"{ITEM_KEYS_SCHEMA}, statistics struct<viewCount: string>"
    file_stats = materialize(
        parse_envelopes(envelopes)
        .withColumn(
            "records",
            F.transform(
                "items",
                lambda item_json: parse_record(restore_numbers(item_json), schema),
            ),
        )
        .select(
            "file_id",
            "verdict",
            array_size_or_zero(F.col("records")).cast("bigint").alias("n_items"),
            array_size_or_zero(F.array_compact(F.array_distinct("records.id")))
            .cast("bigint")
            .alias("n_videos"),
            count_missing(image_url).alias("n_without_url"),
            count_missing(lambda record: record["statistics"]["viewCount"]).alias(
                "n_without_views"
            ),
            F.sha2("body", 256).alias("digest"),
        )
    )
    first_copies = (
        file_stats.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("file_id").alias("first_copy_id"))
    )
    return lookup_join(file_stats, first_copies, "digest", "left").drop("digest")


def summarize_fetch_failures(fetches: DataFrame) -> DataFrame:
    """Summarize failed downloads by host, failure type and HTTP status; a URL is lost if all its attempts failed.

    Both windows run over rows pre-aggregated by outcome, so hot URLs and hosts do not cause skew.
    """
    host = F.when(
        F.col("image_url").contains("://"),
        F.lower(F.regexp_extract("image_url", "://([^/]*)", 1)),
    )
    url_stats = (
        fetches.groupBy(
            "image_url",
            "failure",
            "http_status",
            F.col("content").isNull().alias("failed"),
        )
        .agg(F.count("*").alias("n_attempts"))
        .withColumn(
            "is_lost", F.bool_and("failed").over(Window.partitionBy("image_url"))
        )
    )
    return (
        url_stats.groupBy(host.alias("host"), "failure", "http_status", "failed")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.count("*").alias("n_urls"),
            F.count_if("is_lost").alias("n_urls_lost"),
        )
        .withColumn(
            "attempt_share",
            F.col("n_attempts") / F.sum("n_attempts").over(Window.partitionBy("host")),
        )
        .filter("failed")
        .drop("failed")
    )


def annotation_backlog(
    envelopes: DataFrame, fetches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return pending thumbnails with their ``next_step`` ('fetch' or 'annotate') and blocked item and video counts."""
    thumbnails = (
        explode_envelope_items(envelopes, ITEM_KEYS_SCHEMA)
        .select(
            image_url(F.col("record")).alias("image_url"), "record.id", "fetched_at"
        )
        .filter(F.col("image_url").isNotNull())
        .groupBy("image_url")
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("id").alias("n_videos"),
            F.min("fetched_at").alias("waiting_since"),
        )
    )
    fetch_counts = fetches.groupBy("image_url").agg(
        F.count("*").alias("n_fetches"), F.count("content").alias("n_images")
    )
    response_counts = responses.groupBy("image_url").agg(
        F.count("*").alias("n_responses"),
        F.count_if(F.col("service_error").isNull()).alias("n_good"),
    )
    needs_fetch = F.zeroifnull("n_images") == 0
    return (
        thumbnails.join(fetch_counts, "image_url", "left")
        .join(response_counts, "image_url", "left")
        .filter(needs_fetch | (F.zeroifnull("n_good") == 0))
        .select(
            "image_url",
            F.when(needs_fetch, "fetch").otherwise("annotate").alias("next_step"),
            "n_items",
            "n_videos",
            "waiting_since",
            F.zeroifnull(
                F.when(needs_fetch, F.col("n_fetches")).otherwise(F.col("n_responses"))
            ).alias("n_tries"),
        )
    )
