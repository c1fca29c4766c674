"""Data quality metrics computed in a single pass over any number of columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    agg_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return one row per column with its name and the aggregates from ``agg_fn``, even for empty input."""
    column_stats = [
        F.struct(F.lit(column).alias(name_col), *agg_fn(F.col(column)))
        for column in columns
    ]
    return df.agg(F.array(*column_stats).alias("measured")).select(F.inline("measured"))


def count_invalid_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, NaN and infinite values in each numeric column."""
    return aggregate_per_column(
        df,
        columns,
        "feature",
        lambda value: [
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if(F.abs(value) == math.inf).alias("n_infinite"),
        ],
    )
