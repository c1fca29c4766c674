"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching a glob pattern in reverse lexicographic order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory containing Spark's ``_SUCCESS`` marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path) and exists(spark, f"{path}/_SUCCESS")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count input files on the JVM side, since PySpark's ``inputFiles`` fetches each name individually."""
    return len(df._jdf.inputFiles())


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for directories written by the running job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
