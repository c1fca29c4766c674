"""The flattened collection: a metadata table and a vision table with ``_id`` as the join key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf import schemas
from mediaperf.functions.json_text import string_array, parse_struct_array
from mediaperf.functions.numbers import finite_decimal, placeholder_to_null
from mediaperf.operators.features import COUNT_FIELDS
from mediaperf.operators.flatten import field
from mediaperf.operators.json_fields import flatten_json_records
from mediaperf.operators.loading import LINEAGE_COLUMNS, conform_documents
from mediaperf.session import run_concurrently, spread
from mediaperf.sources.stored import StoredTable


class FlatTables(NamedTuple):
    metadata: StoredTable
    vision: StoredTable


def write_flat_tables(flat_df: DataFrame, output: str) -> FlatTables:
    """Split flattened documents into metadata and vision tables; each write reads only the columns it needs."""
    spark = flat_df.sparkSession
    tables = FlatTables(
        StoredTable(spark, f"{output}/metadata"), StoredTable(spark, f"{output}/vision")
    )
    vision_columns = [
        field(name) for name in flat_df.columns if name.startswith("analysis_")
    ]
    run_concurrently(
        spark,
        lambda: tables.metadata.replace(flat_df.drop(*vision_columns)),
        lambda: tables.vision.replace(flat_df.select("_id", *vision_columns)),
    )
    return tables


def write_wide_table(documents: DataFrame, output: str) -> StoredTable:
    """Publish the ``wide`` table: one row per document and one typed column per field, including undeclared fields."""
    typed_fields_json = F.to_json(
        F.struct(*map(field, documents.drop("_id", *LINEAGE_COLUMNS).columns))
    )
    records = conform_documents(documents).withColumn(
        "record_json", F.coalesce("record_json", typed_fields_json)
    )
    wide_df = flatten_json_records(records, ["_id", "object_id", "record_index"])
    return StoredTable(documents.sparkSession, f"{output}/wide").publish(wide_df)


def restore_documents(metadata: DataFrame, vision: DataFrame) -> DataFrame:
    """Rebuild typed rows from text exports of the metadata and vision tables; unparseable values become null."""
    made_for_kids = F.col("made_for_kids")
    num_faces = F.col("num_faces")
    typed_metadata = metadata.select(
        "_id",
        placeholder_to_null(F.col("video_id")).alias("video_id"),
        placeholder_to_null(F.col("title")).alias("title"),
        F.when(made_for_kids.isin("True", "False"), made_for_kids == "True").alias(
            "made_for_kids"
        ),
        *(finite_decimal(F.col(name)).alias(name) for name in COUNT_FIELDS),
    )
    typed_vision = spread(vision, "_id").select(
        "_id",
        placeholder_to_null(F.col("overlay_text")).alias("overlay_text"),
        F.when(
            (num_faces >= 0) & (num_faces == F.rint(num_faces)),
            num_faces.try_cast("int"),
        ).alias("num_faces"),
        string_array(F.col("labels_json"), allow_nulls=True).alias("labels"),
        parse_struct_array(F.col("colors_json"), schemas.COLOR_SCHEMA).alias(
            "dominant_colors"
        ),
    )
    return typed_metadata.dropDuplicates(["_id"]).join(
        typed_vision.dropDuplicates(["_id"]), "_id", "full"
    )


def reconcile_flat_tables(metadata: DataFrame, vision: DataFrame) -> DataFrame:
    """Find ids that are missing from or duplicated in either table, using row counts instead of a join."""
    ids = metadata.select("_id", F.lit(True).alias("is_metadata")).union(
        vision.select("_id", F.lit(False))
    )
    n_metadata = F.col("n_metadata")
    n_vision = F.col("n_vision")
    problem = (
        F.when(n_metadata == 0, "no_metadata")
        .when(n_vision == 0, "no_vision")
        .otherwise("repeated")
    )
    return (
        ids.groupBy("_id")
        .agg(
            F.count_if("is_metadata").alias("n_metadata"),
            F.count_if(~F.col("is_metadata")).alias("n_vision"),
        )
        .withColumns(
            {"problem": problem, "n_joined": F.try_multiply(n_metadata, n_vision)}
        )
        .filter((n_metadata != 1) | (n_vision != 1))
    )
