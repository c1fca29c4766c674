"""Streaming sources for the input tables, read from a landing directory or replayed from a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from mediaperf.schemas import TABLE_SCHEMAS
from mediaperf.session import estimate_task_count
from mediaperf.sources.file_system import count_input_files, get_size_bytes
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import read_with_schema


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(input_dir)
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    staging_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into smaller files
    under ``staging_dir``, without a shuffle. The split happens only once, so a restart sees the same files.
    """
    df = read_with_schema(spark, path, table_name)
    if count_input_files(df) < n_batches:
        rows_per_file = math.ceil(
            df.count()
            / (n_batches * estimate_task_count(spark, get_size_bytes(spark, path)))
        )
        staged_table = StoredTable(
            spark, staging_dir, TABLE_SCHEMAS[table_name]
        ).replace(df, "pieces", maxRecordsPerFile=rows_per_file)
        (path,), df = staged_table.folders(), staged_table.read()
    return read_file_stream(
        spark, path, table_name, math.ceil(count_input_files(df) / n_batches)
    )
