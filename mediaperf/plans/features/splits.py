"""Train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.sampling import (
    SEED,
    grouped_fold,
    random_fold,
    split_name,
    video_key,
)
from mediaperf.sources.stored import StoredTable


def write_random_split(
    documents: DataFrame, output: str, seed: int = SEED
) -> StoredTable:
    """Write full documents to the ``split=train`` and ``split=test`` partitions, assigning each independently.

    A single write produces both sets, so they are disjoint and exhaustive by construction.
    """
    assigned = documents.withColumn("fold", random_fold("_id", seed)).withColumn(
        "split", split_name(F.col("fold"))
    )
    return StoredTable(documents.sparkSession, output).replace(
        assigned, partitionBy="split"
    )


def assign_grouped_split(documents: DataFrame) -> DataFrame:
    """Assign all loads of a video to the same split and fold, independently of other documents."""
    assigned = documents.select("_id", video_key().alias("group_key")).withColumn(
        "fold", grouped_fold("group_key")
    )
    return assigned.select(
        "_id", "group_key", split_name(F.col("fold")).alias("split"), "fold"
    )
