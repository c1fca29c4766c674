"""Convert uploaded records into collection documents."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf import schemas
from mediaperf.sources.stored import MergedTable

# In addition to its typed fields, each document stores its lineage and its raw JSON, including undeclared fields.
LINEAGE_COLUMNS = {
    "object_id": "bigint",
    "record_index": "int",
    "uploaded_at": "timestamp",
    "record_json": "string",
}
STORED_DOCUMENT_SCHEMA = ", ".join(
    [
        schemas.DOCUMENT_SCHEMA,
        *(f"{name} {dtype}" for name, dtype in LINEAGE_COLUMNS.items()),
    ]
)
QUARANTINE_SCHEMA = "object_id bigint, object_path string, record_index int, reason string, content string"

UPLOAD_ORDER = ("uploaded_at", "object_id", "record_index")
VERSION_ORDER = (*UPLOAD_ORDER, "_id")


def create_documents(records: DataFrame) -> DataFrame:
    """Convert each uploaded record into a document with a generated ``_id``.

    The id is the load timestamp followed by ``object_id`` and ``record_index``, in hex. This makes it
    unique without coordination, stable across task retries, and increasing across loads.
    """
    seconds, micros = divmod(time.time_ns() // 1_000, 1_000_000)
    id_suffix = F.concat(
        F.lpad(F.hex("object_id"), 16, "0"), F.lpad(F.hex("record_index"), 8, "0")
    )
    document_id = F.concat(F.lit(f"{seconds:08x}{micros:05x}"), F.lower(id_suffix))
    return records.filter(F.col("record_json").isNotNull()).select(
        document_id.alias("_id"), "record.*", *LINEAGE_COLUMNS
    )


def conform_documents(documents: DataFrame) -> DataFrame:
    """Conform existing documents to the stored schema by adding missing lineage columns as nulls."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LINEAGE_COLUMNS.items()
        if name not in documents.columns
    }
    return documents.withColumns(missing_columns)


def get_latest_per_video(documents: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each video's latest row, with aggregates over all its rows. Uploaded rows take precedence."""
    fields = [
        name for name in documents.columns if name != "id" and name not in aggregates
    ]
    return (
        documents.groupBy("id")
        .agg(
            F.max_by(F.struct(*fields), F.struct(*VERSION_ORDER)).alias("newest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select("id", "newest.*", *aggregates)
    )


def get_rejected_records(records: DataFrame, require_id: bool) -> DataFrame:
    """Return rejected records with the rejection reason and the raw content needed to repair them."""
    reason = (
        F.when(F.col("rejection").isNotNull(), F.col("rejection"))
        .when(F.col("record_json").isNull(), "not_an_object")
        .when(F.col("record.id").isNull() & require_id, "no_id")
    )
    return records.select(
        "object_id",
        "object_path",
        "record_index",
        reason.alias("reason"),
        F.coalesce("body", "record_json").alias("content"),
    ).filter(F.col("reason").isNotNull())


def quarantine_table(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table of rejected records for a target, deduplicated across loads."""
    return MergedTable(
        spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, lambda df: df.distinct()
    )
