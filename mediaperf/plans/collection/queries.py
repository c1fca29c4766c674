"""Collection jobs and reports that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.operators.flatten import flatten
from mediaperf.operators.json_fields import unpivot_fields
from mediaperf.operators.loading import VERSION_ORDER
from mediaperf.plans.collection import flat, upkeep
from mediaperf.plans.collection.loading import Collection, CurrentVideos
from mediaperf.session import new_run_dir
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import (
    read_collection,
    read_table,
    read_tables,
    table_path,
)


def load_collection_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all uploaded records to a collection and return its documents.

    This load is not idempotent: every record becomes a document with a new id, so reloading the same files
    creates duplicates. Files without records are quarantined.
    """
    collection = Collection(spark, output or new_run_dir(spark, "load"))
    collection.load_all(read_table(spark, data_dir, "upload_objects"))
    return collection.documents.read().select(
        "object_id",
        "record_index",
        "_id",
        F.col("id").alias("video_id"),
        F.col("snippet.channelId").alias("channel_id"),
        "snippet.title",
        F.col("statistics.viewCount").alias("view_count"),
        "analysis.labels",
        "analysis.num_faces",
    )


def load_new_only_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert only new videos into a copy of the collection and return the inserted documents.

    Unlike a plain load, this is idempotent. If a new video has several records, the earliest is kept.
    Records without an id are quarantined.
    """
    documents, uploads = read_tables(spark, data_dir, "video_docs", "upload_objects")
    collection = (
        Collection(spark, output or new_run_dir(spark, "load-new"))
        .start_from(documents)
        .load_new(uploads)
    )
    return collection.loaded_documents().select(
        F.col("id").alias("video_id"),
        "object_id",
        "record_index",
        "snippet.title",
        F.col("statistics.viewCount").alias("view_count"),
        "analysis.labels",
    )


def migrate_collection_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the collection to ORC, verify the copy, load the uploads into it and return all documents.

    Every copied document is read back and compared with its source before anything is loaded. ``origin``
    distinguishes copied documents from loaded ones, and ``source_key`` identifies the source record.
    """
    target = Collection(
        spark, output or new_run_dir(spark, "migrate"), "orc", compression="zstd"
    )
    target.migrate_from(read_collection(spark, table_path(data_dir, "video_docs")))
    target.load_all(read_table(spark, data_dir, "upload_objects"))
    is_copied = F.col("object_id").isNull()
    return target.documents.read().select(
        F.when(is_copied, "copied").otherwise("loaded").alias("origin"),
        F.when(is_copied, F.col("_id"))
        .otherwise(F.concat_ws("/", "object_id", "record_index"))
        .alias("source_key"),
        "_id",
        F.col("id").alias("video_id"),
        "snippet.title",
        "snippet.tags",
        F.col("status.madeForKids").alias("made_for_kids"),
        F.col("statistics.viewCount").alias("view_count"),
        "analysis.labels",
        F.col("analysis.text").alias("overlay_text"),
        "analysis.dominant_colors",
    )


def upsert_collection_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the uploads into a table of current videos and return each video with its merge outcome.

    Intended for consumers that need each video's current state. The latest upload replaces the entire row;
    the outcome is 'kept', 'updated' or 'inserted'.
    """
    documents, uploads = read_tables(spark, data_dir, "video_docs", "upload_objects")
    current = (
        CurrentVideos(spark, output or new_run_dir(spark, "upsert"))
        .start_from(documents)
        .upsert(uploads)
    )
    outcome = (
        F.when(F.col("object_id").isNull(), "kept")
        .when(F.col("is_original"), "updated")
        .otherwise("inserted")
    )
    output_fields = (
        "snippet.title",
        "statistics.viewCount",
        "statistics.likeCount",
        "analysis.labels",
    )
    return current.videos.read(
        "id", *VERSION_ORDER, "is_original", *output_fields
    ).select(
        F.col("id").alias("video_id"),
        outcome.alias("outcome"),
        "object_id",
        "title",
        F.col("viewCount").alias("view_count"),
        F.col("likeCount").alias("like_count"),
        "labels",
    )


def compact_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated collection and return the load history of each retained document.

    Duplicate loads overweight some videos in every report. Each row is a video's latest document, or a
    document without a video id, with its number of loads and distinct versions.
    """
    documents = read_collection(spark, table_path(data_dir, "video_docs"))
    upkeep.compact_collection(documents, output or new_run_dir(spark, "compact"))
    return upkeep.summarize_load_history(documents)


def flatten_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the collection, write the metadata and vision tables, and return the wide table.

    Intended for tools that cannot read nested data. Each leaf field becomes a column, and arrays become JSON strings.
    """
    wide_df = flatten(read_collection(spark, table_path(data_dir, "video_docs")))
    flat.write_flat_tables(wide_df, output or new_run_dir(spark, "flatten"))
    return wide_df


def flatten_undeclared_fields_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploads, write all their fields to a wide table, and return that table unpivoted.

    Columns and types are inferred from the data, so new fields need no schema change. Mixed-type fields
    become strings, preserving the original number formatting. The result has one row per non-null cell.
    """
    output = output or new_run_dir(spark, "flatten-undeclared")
    collection = Collection(spark, f"{output}/collection").load_all(
        read_table(spark, data_dir, "upload_objects")
    )
    return unpivot_fields(
        flat.write_wide_table(collection.documents.read(), output).read(),
        ["object_id", "record_index"],
    )


def restore_flat_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild typed documents from the flat metadata and vision tables, then write and return them.

    The export wrote everything as text, with 'nan' and 'None' for missing values. The result has one row
    per id in either table; placeholders and unparseable values become null.
    """
    restored = flat.restore_documents(
        *read_tables(spark, data_dir, "flat_metadata", "flat_vision")
    )
    return (
        StoredTable(spark, output or new_run_dir(spark, "restore"))
        .replace(restored)
        .read()
    )


def flat_join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that do not match one-to-one between the flat metadata and vision tables.

    An inner join would silently drop or duplicate these ids. An empty result means that the tables are
    consistent.
    """
    return flat.reconcile_flat_tables(
        *read_tables(spark, data_dir, "flat_metadata", "flat_vision")
    )


def thumbnail_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return thumbnail changes, with sentiment and views before and after.

    Each row is a load whose thumbnail URL differs from that of the video's previous load. These changes
    are the closest thing to an experiment available in the collection itself.
    """
    return upkeep.detect_thumbnail_changes(read_table(spark, data_dir, "video_docs"))


def approx_collection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts for the collection's main fields.

    This is a quick, single-pass profile. Null counts are exact; distinct counts are approximate, typically
    within 1%.
    """
    return upkeep.profile_collection(read_table(spark, data_dir, "video_docs"))


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types observed in the uploaded records.

    Uploads have no fixed schema, so use this to detect schema drift. Each row is a field path and JSON
    type, with the share of records that contain it.
    """
    return upkeep.profile_json_fields(read_table(spark, data_dir, "upload_objects"))
