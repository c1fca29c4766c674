"""Compaction, change history and profiling for the collection and its uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.functions.labels import sentiment_score
from mediaperf.functions.metrics import distinct_sketch
from mediaperf.operators.documents import view_count
from mediaperf.operators.json_fields import infer_record_schemas
from mediaperf.operators.ordering import first_per_group, with_previous_value
from mediaperf.operators.quality import aggregate_per_column
from mediaperf.session import materialize, spread
from mediaperf.sources.json_files import extract_json_objects
from mediaperf.sources.stored import StoredTable

PROFILED_FIELDS = (
    "id",
    "snippet.channelId",
    "snippet.categoryId",
    "snippet.title",
    "snippet.thumbnails.high.url",
    "statistics.viewCount",
    "statistics.likeCount",
    "statistics.commentCount",
    "analysis.text",
    "analysis.num_faces",
)


def compact_collection(documents: DataFrame, output: str) -> StoredTable:
    """Write each video's latest document, and every document without a video id, as a new collection."""
    latest = first_per_group(
        documents.withColumn("_lone_id", _lone_id()),
        ["id", "_lone_id"],
        [F.desc("_id")],
    )
    return StoredTable(documents.sparkSession, output).replace(latest.drop("_lone_id"))


def summarize_load_history(documents: DataFrame) -> DataFrame:
    """Count the loads and distinct versions for each document that compaction retains."""
    content_json = F.to_json(
        F.struct(*(name for name in documents.columns if name != "_id"))
    )
    latest_aggs = [
        F.max("_id").alias("_id"),
        F.max_by("view_count", "_id").alias("view_count"),
    ]
    # Group by the digest first: inside a distinct count, Spark would recompute it for every sort comparison.
    versions = (
        documents.withColumn("view_count", F.col("statistics.viewCount"))
        .groupBy(
            F.col("id").alias("video_id"),
            _lone_id().alias("lone_id"),
            F.unhex(F.sha2(content_json, 256)),
        )
        .agg(
            *latest_aggs, F.count("*").alias("n_loads"), F.min("_id").alias("first_id")
        )
    )
    return (
        versions.groupBy("video_id", "lone_id")
        .agg(
            *latest_aggs,
            F.sum("n_loads").alias("n_loads"),
            F.min("first_id").alias("first_id"),
            F.count("*").alias("n_versions"),
        )
        .select("_id", "video_id", "view_count", "n_loads", "first_id", "n_versions")
    )


def detect_thumbnail_changes(documents: DataFrame) -> DataFrame:
    """Return the loads in which a video's thumbnail URL differs from that of its previous load."""
    url = F.col("snippet.thumbnails.high.url")
    snapshot = F.struct(
        "_id",
        url.alias("url"),
        sentiment_score("analysis.labels").alias("sentiment"),
        view_count().alias("views"),
    )
    loads = documents.filter(F.col("id").isNotNull() & url.isNotNull()).select(
        "id", "_id", snapshot.alias("after")
    )
    return (
        with_previous_value(loads, ["id"], ["_id"], "after", "before")
        .filter(F.col("before.url") != F.col("after.url"))
        .select(
            "_id",
            F.col("id").alias("video_id"),
            F.col("before._id").alias("previous_id"),
            F.col("before.sentiment").alias("sentiment_before"),
            F.col("after.sentiment").alias("sentiment_after"),
            F.col("before.views").alias("views_before"),
            F.col("after.views").alias("views_after"),
        )
    )


def profile_collection(
    documents: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Compute the exact null count and approximate distinct count for each field."""
    return aggregate_per_column(
        documents,
        fields,
        "field_path",
        lambda value: [
            F.count("*").alias("n_docs"),
            F.count_if(value.isNull()).alias("n_null"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        ],
    )


def profile_json_fields(uploads: DataFrame) -> DataFrame:
    """Count uploaded records by leaf field and JSON type, and flag fields with mixed types."""
    json_objects = F.explode(extract_json_objects(F.col("body"))).alias("record_json")
    records = spread(uploads, "object_id").select(json_objects).dropna()
    record_schemas = materialize(infer_record_schemas(records))
    n_types = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    paths = F.expr(
        "transform(leaves, leaf -> struct(array_join(leaf.keys, '.') AS field_path, leaf.json_type))"
    )
    return (
        record_schemas.select(
            F.inline(F.array_distinct(paths)).alias("field_path", "json_type"),
            "n_records",
        )
        .groupBy("field_path", "json_type")
        .agg(F.sum("n_records").alias("n_records"))
        .withColumn(
            "record_share",
            F.col("n_records") / record_schemas.agg(F.sum("n_records")).scalar(),
        )
        .withColumn("is_mixed", n_types > 1)
    )


def _lone_id() -> Column:
    """Return a secondary grouping key that puts each document without a video id in its own group."""
    return F.when(F.col("id").isNull(), F.col("_id"))
