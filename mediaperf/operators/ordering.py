"""Exact ranks, medians and lag/lead values that scale to large or skewed groups.

A window partitioned by a group sorts the whole group in one task. These operators instead
range-partition the table into evenly sized slices, so that a large group spans many tasks, and then
adjust each slice's result using a few summary or boundary rows from the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.operators.joins import lookup_join
from mediaperf.session import materialize, create_local_dataframe

_SLICE_COLUMN = "_slice"


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies this filter before the shuffle, so each task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1, "_position").drop("_position")


def with_cumulative_counts(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``n_before``, the total weight of the group's preceding rows, and ``n_group``, the group's total weight.

    ``order_by`` must be unique within each group; aggregate ties into ``weight_col`` first.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    slices = _range_partition(df, group_by, order_by)

    group_window = Window.partitionBy(*group_by)
    slice_totals = slices.groupBy(*group_by, _SLICE_COLUMN).agg(
        F.sum(weight).alias("_here")
    )
    slice_offsets = slice_totals.select(
        *group_by,
        _SLICE_COLUMN,
        (
            F.sum("_here").over(group_window.orderBy(_SLICE_COLUMN)) - F.col("_here")
        ).alias("_earlier"),
        (F.sum("_here").over(group_window) - F.col("_here")).alias("_elsewhere"),
    ).filter(F.col("_elsewhere") > 0)

    # Only the first and last groups in a slice can cross its boundaries.
    joined = _join_slice_stats(slices, slice_offsets, group_by)
    slice_window = Window.partitionBy(_SLICE_COLUMN, *group_by).orderBy(*order_by)
    running_total = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_in_slice = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return joined.withColumns(
        {
            "n_before": running_total - weight + F.zeroifnull("_earlier"),
            "n_group": total_in_slice + F.zeroifnull("_elsewhere"),
        }
    ).drop(_SLICE_COLUMN, "_earlier", "_elsewhere")


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_col``."""
    counted = with_cumulative_counts(df, group_by, order_by)
    return counted.withColumn(rank_col, (F.col("n_before") + 1).cast("int")).drop(
        "n_before", "n_group"
    )


def with_decile(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the ``decile`` (1 to 10) of each distinct value, based on the cumulative weight of smaller values."""
    counted = with_cumulative_counts(df, group_by, [value_col], weight_col)
    return counted.withColumn(
        "decile", F.expr("int(10 * n_before div n_group) + 1")
    ).drop("n_before", "n_group")


def median_summary(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the count (``n``), sum (``total``) and exact ``median`` of a non-null column per group."""
    value_counts = df.groupBy(*group_by, value_col).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("n")
    )
    is_middle_value = F.expr(
        "n_before <= n_group div 2 AND n_before + n > (n_group - 1) div 2"
    )
    return (
        with_cumulative_counts(value_counts, group_by, [value_col], "n")
        .groupBy(*group_by)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * F.col(value_col)).alias("total"),
            F.avg(F.when(is_middle_value, F.col(value_col))).alias("median"),
        )
    )


def with_previous_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value_col`` among the group's preceding rows.

    If every row has a value, this is equivalent to ``lag``. If only one kind of row has a value, it acts
    as an as-of join from the other rows to those rows.
    """
    slices = _range_partition(df, group_by, order_by)
    group_key = F.struct(*group_by)
    boundaries = slices.groupBy(_SLICE_COLUMN).agg(
        F.min(group_key).alias("first_key"),
        F.max_by(
            F.struct(group_key.alias("key"), value_col),
            F.when(F.col(value_col).isNotNull(), F.struct(group_key, *order_by)),
        ).alias("last"),
    )
    # Forward-fill across slices: each emits a null placeholder for its first group, then its last non-null value.
    placeholder_row = F.struct(
        F.col("first_key").alias("key"),
        F.lit(False).alias("offers"),
        F.lit(None).alias(value_col),
    )
    last_value_row = F.struct(
        "last.key", F.lit(True).alias("offers"), f"last.{value_col}"
    )
    forward_filled = F.last(value_col, ignorenulls=True).over(
        Window.partitionBy("key").orderBy(_SLICE_COLUMN, "offers")
    )
    initial_values = (
        boundaries.select(
            _SLICE_COLUMN, F.inline(F.array(placeholder_row, last_value_row))
        )
        .withColumn("_carried", forward_filled)
        .filter(~F.col("offers"))
        .select(_SLICE_COLUMN, "key.*", "_carried")
    )

    joined = _join_slice_stats(slices, initial_values, group_by)
    preceding_window = (
        Window.partitionBy(_SLICE_COLUMN, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = F.coalesce(
        F.last(value_col, ignorenulls=True).over(preceding_window), "_carried"
    )
    return joined.withColumn(output_col, previous).drop(_SLICE_COLUMN, "_carried")


def with_following_values(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    n: int,
    output_col: str,
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``output_col``, an array of ``value`` from the next ``n`` rows in sort order (fewer near the end).

    Without ``n_slices``, Spark sizes tasks by input bytes, regardless of the downstream work per row.
    """
    slices = _range_partition(df, [], order_by, n_slices)
    slice_ids = sorted(
        slice_id for (slice_id,) in slices.select(_SLICE_COLUMN).distinct().collect()
    )
    predecessors = create_local_dataframe(
        df.sparkSession,
        zip(slice_ids[1:], slice_ids),
        f"{_SLICE_COLUMN} int, _earlier int",
    )
    # Copy each slice's first n rows into the previous slice so that lead() works across the boundary.
    first_rows = top_k_per_group(
        slices, [_SLICE_COLUMN], order_by, n, "_position"
    ).join(F.broadcast(predecessors), _SLICE_COLUMN)
    overlap = first_rows.select(
        *df.columns,
        F.col("_earlier").alias(_SLICE_COLUMN),
        F.lit(True).alias("_is_lent"),
    )
    combined = overlap.unionByName(slices, allowMissingColumns=True).repartitionById(
        max(slice_ids, default=0) + 1, _SLICE_COLUMN
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)
    following = F.array_compact(
        F.array(
            *(F.lead("_value", offset).over(slice_window) for offset in range(1, n + 1))
        )
    )
    result = combined.withColumn("_value", value).withColumn(output_col, following)
    return result.filter("_is_lent IS NULL").select(*df.columns, output_col)


def _range_partition(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n_slices: int | None = None,
) -> DataFrame:
    """Range-partition into slices and materialize them, since sampled boundaries can change on recomputation."""
    partitioned = (
        df.repartitionByRange(n_slices, *group_by, *order_by)
        if n_slices
        else df.repartitionByRange(*group_by, *order_by)
    )
    return materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def _join_slice_stats(
    slices: DataFrame, stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Broadcast-join ``stats`` (at most two rows per slice), with one task per slice to avoid hash partitioning skew."""
    partitioned = slices.repartitionById(
        max(slices.rdd.getNumPartitions(), 1), _SLICE_COLUMN
    )
    return lookup_join(
        partitioned, F.broadcast(stats), [*group_by, _SLICE_COLUMN], "left"
    )
