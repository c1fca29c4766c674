"""Read JSON files and explode them into video records.

Each input row represents one file, with its contents in ``body``. Records are returned in two forms:
``record``, a struct parsed with a declared schema, and ``record_json``, compact JSON that preserves the
original number formatting and any undeclared fields. A file with no records produces one row with a
null index, so every file is accounted for in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf import schemas
from mediaperf.functions.binding import let
from mediaperf.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_valid_json,
    object_elements,
    parse_strict,
    protect_numbers,
    restore_numbers,
)
from mediaperf.session import spread
from mediaperf.sources.stored import StoredTable

# Matches a count written as a JSON number that Spark would reformat, such as 1.20e+03 or -0.
_NONCANONICAL_COUNT_PATTERN = (
    r'Count"(?<="(?:view|like|comment)Count")\s*:\s*'
    r"(-0|-?(?:0|[1-9][0-9]*)(?=[.eE])(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


class JsonLinesTable(StoredTable):
    """A JSON Lines table, written from a single column of serialized JSON."""

    def __init__(self, spark: SparkSession, path: str, record_schema: str):
        super().__init__(spark, path, "record_json string", "text")
        self.record_schema = record_schema

    def read_lines(self) -> DataFrame:
        """Return the raw JSON of each record in a ``record_json`` column."""
        return super().read()

    def read(self) -> DataFrame:
        return self.read_lines().select(
            F.inline(F.array(parse_record(F.col("record_json"), self.record_schema)))
        )


def read_envelope_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listing files under ``folder`` into the ``api_envelopes`` table schema."""
    return _read_files(spark, folder).toDF("file_id", "file_name", "fetched_at", "body")


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the uploaded files under ``folder`` into the ``upload_objects`` table schema.

    For enrichment job output, or other JSON Lines written by Spark, each line is treated as a file.
    """
    for path in (f"{folder}/records", folder):
        if data_dirs := StoredTable(spark, path).folders():
            return _read_lines(spark, data_dirs)
    return _read_files(spark, folder).toDF(
        "object_id", "object_path", "uploaded_at", "body"
    )


def parse_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Add ``items`` (the JSON string of each listed record) and ``verdict`` (the file's parse status).

    The status is 'ok', 'empty', 'no_items' (valid JSON without an items array) or 'unreadable'.
    """
    items = object_elements(
        protect_numbers(F.col("body")),
        lambda body: parse_strict(body, "struct<items: array<string>>")["items"],
    )
    return (
        spread(envelopes_df, "file_id")
        .withColumn("items", items)
        .withColumn(
            "verdict",
            F.when(F.array_size("items") > 0, "ok")
            .when(F.col("items").isNotNull(), "empty")
            .when(is_valid_json(F.col("body")), "no_items")
            .otherwise("unreadable"),
        )
    )


def explode_envelope_items(
    envelopes_df: DataFrame, schema: str = schemas.RECORD_SCHEMA
) -> DataFrame:
    """Explode each listing's items array into one row per element, indexed by ``item_index``.

    Rejected files have a ``rejection`` reason and retain their ``body``; both are null in all other rows.
    """
    rejection_reason = F.when(F.col("items").isNull(), F.col("verdict"))
    files_df = (
        parse_envelopes(envelopes_df)
        .withColumn("rejection", rejection_reason)
        .drop("verdict")
    )
    return _explode_records(
        files_df, "item_index", schema, F.array().cast("array<string>")
    )


def explode_upload_records(
    uploads_df: DataFrame, schema: str = schemas.ENRICHED_RECORD_SCHEMA
) -> DataFrame:
    """Explode uploads into one row per array element or top-level object, indexed by ``record_index``.

    Non-object elements have a null ``record_json`` and their own JSON in ``body``. Rejected files have a
    ``rejection`` reason ('unreadable' or 'no_records') and retain their ``body``; both are null in all other rows.
    """
    body = F.col("body")
    rejection_reason = (
        F.when(F.array_size("items") > 0, None)
        .when(is_valid_json(body), "no_records")
        .otherwise("unreadable")
    )
    files_df = spread(uploads_df, "object_id").withColumn(
        "items", extract_json_objects(protect_numbers(body))
    )
    elements_json = F.transform(
        F.from_json(body, "array<variant>"), lambda element: F.to_json(element)
    )
    fallback_elements = F.coalesce(
        F.when(F.exists("items", lambda item: item.isNull()), elements_json), F.array()
    )
    records_df = _explode_records(
        files_df.withColumn("rejection", rejection_reason),
        "record_index",
        schema,
        fallback_elements,
    )
    if "first_index" not in uploads_df.columns:
        return records_df
    return records_df.withColumn(
        "record_index", F.col("first_index") + F.col("record_index")
    ).drop("first_index")


def extract_json_objects(body: Column) -> Column:
    """Return an array with the JSON string of each object in a top-level array, or of a single top-level object."""

    def extract_objects(json_text: Column) -> Column:
        single_object = F.array_compact(F.array(parse_strict(json_text, "string")))
        return F.when(json_text.rlike(r"\A\s*\["), object_elements(json_text)).when(
            json_text.rlike(r"\A\s*\{"), single_object
        )

    return let(body, extract_objects)


def parse_record(record_json: Column, schema: str) -> Column:
    """Parse a JSON record with ``schema``. Fields with mismatched types become null; other fields are preserved."""
    return F.from_json(
        F.regexp_replace(record_json, _NONCANONICAL_COUNT_PATTERN, 'Count":"$1"'),
        schema,
        STRICT_JSON_OPTIONS,
    )


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively, one row per file. A file redelivered under the same name gets a new ID."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_id = F.shiftrightunsigned(F.xxhash64("path", "modificationTime"), 1)
    return files_df.select(
        file_id, "path", "modificationTime", F.col("content").cast("string")
    )


def _read_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read JSON Lines files, one row per line.

    Enriched records retain their source listing's file ID as ``object_id`` and their item index as ``first_index``.
    """
    lineage = F.from_json("value", "_file_id bigint, _item_index int")
    lines_df = spark.read.text(folders).select(
        "value", "_metadata", F.inline(F.array(lineage))
    )
    return lines_df.select(
        F.coalesce("_file_id", -1 - F.monotonically_increasing_id()).alias("object_id"),
        F.col("_metadata.file_path").alias("object_path"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("body"),
        F.zeroifnull("_item_index").alias("first_index"),
    )


def _explode_records(
    files_df: DataFrame, index_col: str, schema: str, fallback_elements: Column
) -> DataFrame:
    def parse_element(record_json: Column, fallback_json: Column) -> Column:
        non_object_json = F.when(record_json.isNull(), fallback_json).alias(
            "other_text"
        )
        return F.struct(
            record_json.alias("record_json"),
            parse_record(record_json, schema).alias("record"),
            non_object_json,
        )

    # Parse inside the generator so that predicate pushdown of downstream filters does not parse the JSON again.
    records = F.zip_with(
        F.transform("items", restore_numbers), fallback_elements, parse_element
    )
    file_columns = [name for name in files_df.columns if name not in ("items", "body")]
    rejected_body = F.when(F.col("rejection").isNotNull(), F.col("body"))
    return (
        files_df.withColumn("rejected_body", rejected_body)
        .select(
            *file_columns,
            "rejected_body",
            F.posexplode_outer(records).alias(index_col, "parsed"),
        )
        .withColumn("body", F.coalesce("rejected_body", "parsed.other_text"))
        .select(*file_columns, "body", index_col, "parsed.record_json", "parsed.record")
    )
