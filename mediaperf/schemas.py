"""Spark DDL schemas for the records and input tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

COLOR_SCHEMA = "struct<red: double, green: double, blue: double>"
ANALYSIS_SCHEMA = f"struct<labels: array<string>, text: string, num_faces: int, dominant_colors: array<{COLOR_SCHEMA}>>"
IMAGE_SCHEMA = "struct<url: string, width: int, height: int>"
STATISTICS_SCHEMA = "struct<viewCount: string, likeCount: string, commentCount: string>"

RECORD_SCHEMA = f"""
    id string,
    snippet struct<
        publishedAt: string, channelId: string, title: string, description: string,
        tags: array<string>, categoryId: string, thumbnails: struct<medium: {IMAGE_SCHEMA}, high: {IMAGE_SCHEMA}>>,
    status struct<madeForKids: boolean>,
    statistics {STATISTICS_SCHEMA}"""
ENRICHED_RECORD_SCHEMA = f"{RECORD_SCHEMA}, analysis {ANALYSIS_SCHEMA}"
DOCUMENT_SCHEMA = f"_id string, {ENRICHED_RECORD_SCHEMA}"

ANNOTATIONS_SCHEMA = f"""
    label_annotations array<struct<description: string, score: double>>,
    text_annotations array<struct<description: string>>,
    face_annotations array<struct<detection_confidence: double>>,
    image_properties_annotation struct<dominant_colors: struct<
        colors: array<struct<color: {COLOR_SCHEMA}, score: double, pixel_fraction: double>>>>,
    service_error struct<code: int, message: string>"""

TABLE_SCHEMAS = {
    "api_envelopes": "file_id bigint, file_name string, fetched_at timestamp, body string",
    "thumbnail_fetches": """
        fetch_id bigint, image_url string, attempted_at timestamp, http_status int, failure string,
        content binary""",
    "annotation_responses": f"response_id bigint, image_url string, annotated_at timestamp, {ANNOTATIONS_SCHEMA}",
    "upload_objects": "object_id bigint, object_path string, uploaded_at timestamp, body string",
    "video_docs": DOCUMENT_SCHEMA,
    "flat_metadata": """
        _id string, video_id string, channel_id string, category_id string, title string,
        made_for_kids string, view_count string, like_count string, comment_count string""",
    "flat_vision": "_id string, overlay_text string, labels_json string, num_faces double, colors_json string",
    "thumbnail_variants": f"variant_id bigint, video_id string, created_at timestamp, analysis {ANALYSIS_SCHEMA}",
    "engagement_events": """
        event_id bigint, event_time timestamp, received_at timestamp, video_id string, variant_id bigint,
        viewer_id bigint, event_type string, watch_seconds double""",
    "run_log": """
        entry_id bigint, batch_id bigint, run_id string, model string, kind string, entry_name string,
        entry_value string, logged_at timestamp""",
    "run_predictions": """
        run_id string, batch_id bigint, model string, _id string, view_count double, prediction double""",
    "lexicon_terms": "lexicon string, term string, polarity int",
}

RUN_KEY = ("batch_id", "run_id", "model")


class SchemaError(ValueError):
    """Raised when required input fields are missing or have the wrong type."""


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and data type of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), data_type)
                for path, data_type in iter_leaf_fields(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def require_fields(df: DataFrame, required_paths: Iterable[str]) -> None:
    """Fail fast with a ``SchemaError`` listing any required dotted field paths missing from the schema."""
    existing_paths = {".".join(path) for path, _ in iter_leaf_fields(df.schema)}
    missing_paths = [path for path in required_paths if path not in existing_paths]
    if missing_paths:
        raise SchemaError(f"The input lacks the fields: {', '.join(missing_paths)}")
