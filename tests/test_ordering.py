"""Tests comparing ranks, medians and lag/lead values with brute-force results on data with one hot key."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from mediaperf.operators import ordering
from mediaperf.session import create_local_dataframe
from tests.compare import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def groups():
    """Return one list of (name, position, value, sparse value) tuples per group, sorted by position."""
    rng = random.Random(3)
    names = ["a"] * 5 + ["hot"] * 600 + ["lone"] + [None] * 150 + ["z"] * 2
    rows = [
        (name, i, float(rng.randrange(40)), i if i % 290 == 3 else None)
        for i, name in enumerate(names)
    ]
    return [list(group_rows) for _, group_rows in groupby(rows, key=lambda row: row[0])]


@pytest.fixture
def rows(spark, groups):
    all_rows = [row for group_rows in groups for row in group_rows]
    return create_local_dataframe(
        spark, all_rows, "name string, position int, value double, rare int"
    ).repartition(5)


def test_group_ranks_are_consecutive_across_partitions(rows, groups):
    ranked_df = ordering.with_rank(
        rows, ["name"], [F.desc("value"), "position"], "rank"
    )
    sorted_groups = (
        sorted(group_rows, key=lambda row: (-row[2], row[1])) for group_rows in groups
    )
    expected = [
        (row[1], rank)
        for group_rows in sorted_groups
        for rank, row in enumerate(group_rows, 1)
    ]
    assert_same_rows(collect_sorted_tuples(ranked_df, "position", "rank"), expected)


def test_hot_key_is_balanced_across_partitions(rows):
    ranked_df = ordering.with_rank(rows, ["name"], ["position"], "rank").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = Counter(row.task for row in ranked_df.collect())
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < 1.5 * partition_sizes.total() / 8
    )


def test_medians_are_exact(rows, groups):
    values_by_group = {
        group_rows[0][0]: [row[2] for row in group_rows] for group_rows in groups
    }
    expected = [
        (name, len(values), sum(values), statistics.median(values))
        for name, values in values_by_group.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(ordering.median_summary(rows, ["name"], "value")),
        expected,
    )


def test_equal_values_share_a_decile(rows, groups):
    deciles_df = ordering.with_decile(
        rows.groupBy("name", "value").count(), ["name"], "value", "count"
    )
    expected = {
        (
            name,
            value,
            10 * sum(other[2] < value for other in group_rows) // len(group_rows) + 1,
        )
        for group_rows in groups
        for name, _, value, _ in group_rows
    }
    assert_same_rows(
        collect_sorted_tuples(deciles_df, "name", "value", "decile"), list(expected)
    )


def test_previous_value_is_forward_filled_across_all_null_partitions(rows, groups):
    expected = [
        (
            row[1],
            max(
                (other[3] for other in group_rows[:i] if other[3] is not None),
                default=None,
            ),
        )
        for group_rows in groups
        for i, row in enumerate(group_rows)
    ]
    result_df = ordering.with_previous_value(
        rows, ["name"], ["position"], "rare", "previous"
    )
    assert_same_rows(collect_sorted_tuples(result_df, "position", "previous"), expected)


def test_following_values_span_partition_boundaries(rows, groups):
    n_rows = sum(map(len, groups))
    result_df = ordering.with_following_values(
        rows, ["position"], F.col("position"), 3, "next"
    )
    assert collect_sorted_tuples(result_df, "position", "next") == [
        (i, list(range(i + 1, n_rows))[:3]) for i in range(n_rows)
    ]
