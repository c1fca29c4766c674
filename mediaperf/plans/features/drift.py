"""Feature drift detection between training data and new records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.operators.features import FEATURES, LABEL

_DATASET_NAMES = ("trained", "new")

# Pseudocount added to each bin so its PSI term stays finite when the bin is empty in one dataset.
_SMOOTHING = 0.5


def compute_feature_drift(
    training_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str] = (LABEL, *FEATURES),
) -> DataFrame:
    """Return each column's count and mean in both datasets, and its population stability index (PSI).

    By convention, a PSI below 0.1 indicates no drift and one above 0.25 calls for retraining. Values
    are binned by sign and nearest power of two, which suits heavy-tailed data, avoids an extra pass for
    quantiles, and yields at most a few thousand bins.
    """
    value = F.col("value")
    combined = training_df.select(*columns, F.lit("trained").alias("side")).union(
        new_df.select(*columns, F.lit("new"))
    )

    def dataset_value(dataset: str) -> Column:
        return F.when(F.col("side") == dataset, value)

    def bin_proportion(dataset: str) -> Column:
        smoothed_count = F.col(f"n_{dataset}") + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    return (
        combined.unpivot("side", list(columns), "feature", "value")
        .groupBy("feature", F.signum(value), F.rint(F.log2(F.abs(value))))
        .agg(
            *(
                F.count(dataset_value(dataset)).alias(f"n_{dataset}")
                for dataset in _DATASET_NAMES
            ),
            *(
                F.sum(dataset_value(dataset)).alias(f"total_{dataset}")
                for dataset in _DATASET_NAMES
            ),
        )
        .withColumn(
            "term",
            (bin_proportion("new") - bin_proportion("trained"))
            * F.log(bin_proportion("new") / bin_proportion("trained")),
        )
        .groupBy("feature")
        .agg(
            *(
                F.sum(f"n_{dataset}").alias(f"n_{dataset}")
                for dataset in _DATASET_NAMES
            ),
            *(
                F.try_divide(F.sum(f"total_{dataset}"), F.sum(f"n_{dataset}")).alias(
                    f"mean_{dataset}"
                )
                for dataset in _DATASET_NAMES
            ),
            F.when(
                (F.sum("n_trained") > 0) & (F.sum("n_new") > 0), F.sum("term")
            ).alias("stability_index"),
        )
    )
