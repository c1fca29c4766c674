"""Download listed thumbnails and annotate them with an external service."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf import schemas
from mediaperf.operators.enrichment import ITEM_KEYS_SCHEMA, image_url
from mediaperf.operators.images import (
    Fields,
    ImageAnnotator,
    annotate_images,
    download_images,
    http_download,
)
from mediaperf.sources.json_files import explode_envelope_items
from mediaperf.sources.stored import StoredTable


class AnnotationLog(NamedTuple):
    """Download attempts and service responses, with the schemas that the enrichment jobs expect."""

    fetches: StoredTable
    responses: StoredTable


def annotate_listed_thumbnails(
    envelopes: DataFrame,
    service: Callable[[bytes], Fields],
    output: str,
    download: Callable[[str], bytes] = http_download,
    n_tasks: int | None = None,
) -> AnnotationLog:
    """Download each listed thumbnail once and store the service's annotations.

    ``service`` takes image bytes and returns the fields of ``schemas.ANNOTATIONS_SCHEMA``. Failed
    downloads are logged and skipped. Both steps persist their results before any downstream read, and
    a rerun skips calls that already succeeded, so they are not billed twice. ``n_tasks`` limits the
    number of concurrent calls.
    """
    spark = envelopes.sparkSession
    n_tasks = n_tasks or spark.sparkContext.defaultParallelism
    fetches = StoredTable(
        spark, f"{output}/fetches", schemas.TABLE_SCHEMAS["thumbnail_fetches"]
    )
    responses = StoredTable(
        spark, f"{output}/responses", schemas.TABLE_SCHEMAS["annotation_responses"]
    )

    def read_downloaded_images() -> DataFrame:
        return (
            fetches.read()
            .filter(F.col("content").isNotNull())
            .select("image_url", "content")
        )

    urls = explode_envelope_items(envelopes, ITEM_KEYS_SCHEMA).select(
        image_url(F.col("record")).alias("image_url")
    )
    to_fetch = (
        urls.dropna()
        .distinct()
        .join(read_downloaded_images(), "image_url", "left_anti")
    )
    fetches.append(
        download_images(
            to_fetch.repartition(n_tasks, "image_url"), download
        ).withColumns(
            {
                "fetch_id": _next_ids(fetches, "fetch_id"),
                "attempted_at": F.current_timestamp(),
            }
        )
    )

    successful_responses = responses.read().filter(F.col("service_error").isNull())
    to_annotate = (
        read_downloaded_images()
        .join(successful_responses, "image_url", "left_anti")
        .repartition(n_tasks, "image_url")
    )
    unreadable_error = F.struct(
        F.lit(None).cast("int").alias("code"),
        F.lit("unreadable image").alias("message"),
    )
    responses.append(
        annotate_images(
            to_annotate, ImageAnnotator(service, schemas.ANNOTATIONS_SCHEMA)
        )
        .withColumns(
            {
                "response_id": _next_ids(responses, "response_id"),
                "annotated_at": F.current_timestamp(),
                "service_error": F.when(
                    F.col("is_readable"), F.col("service_error")
                ).otherwise(unreadable_error),
            }
        )
        .drop("is_readable")
    )
    return AnnotationLog(fetches, responses)


def _next_ids(table: StoredTable, id_column: str) -> Column:
    """Generate unique ids greater than the table's current maximum."""
    max_id = table.read().agg(F.max(id_column)).first()[0] or 0
    return F.monotonically_increasing_id() + max_id + 1
