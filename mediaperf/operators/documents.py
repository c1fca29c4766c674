"""Base queries and aggregations over the document collection, used by reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.numbers import finite_decimal
from mediaperf.operators.ordering import first_per_group


def view_count() -> Column:
    """Parse a document's view count as a number, or null if it is missing or invalid."""
    return finite_decimal(F.col("statistics.viewCount"))


def filter_valid_views(documents: DataFrame) -> DataFrame:
    """Add the parsed view count as ``views`` and keep documents where it is valid and non-negative."""
    return documents.withColumn("views", view_count()).filter(F.col("views") >= 0)


def get_latest_videos(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``video_id`` and the given columns from the latest document for each video."""
    versions = documents.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("video_id"), "_id", *columns
    )
    return first_per_group(versions, ["video_id"], [F.desc("_id")]).drop("_id")


def view_statistics() -> list[Column]:
    """Return the ``n_docs`` and ``mean_views`` aggregate expressions for documents with a ``views`` column."""
    return [F.count("*").alias("n_docs"), F.avg("views").alias("mean_views")]


def with_lift(group_stats: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``lift``, each group's ``mean_views`` divided by the baseline mean, or null if the baseline mean is 0."""
    return group_stats.withColumn(
        "lift", F.try_divide("mean_views", baseline.agg(F.avg("views")).scalar())
    )
