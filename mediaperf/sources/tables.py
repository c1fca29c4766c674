"""Read input tables and write to external sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.schemas import TABLE_SCHEMAS
from mediaperf.sources.stored import StoredTable


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files or a job output table using the schema declared for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        *_resolve_data_paths(spark, path)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_collection(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read documents from any Spark data source, preserving all fields and casting ``_id`` to string."""
    documents = (
        spark.read.format(source_format)
        .options(**options)
        .load(path and _resolve_data_paths(spark, path))
    )
    if "_id" not in documents.columns:
        return documents
    return documents.withColumn("_id", F.col("_id").cast("string"))


def append_to(
    df: DataFrame, path: str | None = None, sink_format: str = "parquet", **options: str
) -> None:
    """Append rows to any Spark sink, such as a directory of files or a document store connector."""
    df.write.format(sink_format).options(**options).mode("append").save(path)


def _resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    return StoredTable(spark, path).folders() or [path]
