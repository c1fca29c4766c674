"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from mediaperf.catalog import QUERIES
from mediaperf.operators.documents import get_latest_videos
from mediaperf.operators.features import extract_features
from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.session import session_settings
from mediaperf.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feature_extraction_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, tiny_dir, plan_of
):
    plan = plan_of(extract_features(read_table(spark, tiny_dir, "video_docs")))
    assert not re.search("Exchange|Python|snippet|dominant_colors", plan)


def test_videos_are_partially_deduplicated_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_videos(read_table(spark, tiny_dir, "video_docs"))
    )


def test_event_type_filter_is_pushed_down(spark, tiny_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(event_type",
        plan_of(QUERIES["label_click_through"](spark, tiny_dir)),
    )


def test_click_through_shuffles_labels_as_strings(spark, tiny_dir, many_partitions):
    def iter_shuffled_label_types(node):
        if node.nodeName() == "Exchange":
            yield from (
                field.dataType().typeName()
                for field in node.schema().fields()
                if field.name() == "labels"
            )
        for index in range(node.children().size()):
            yield from iter_shuffled_label_types(node.children().apply(index))

    plan = (
        QUERIES["label_click_through"](spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert set(iter_shuffled_label_types(plan)) == {"string"}


def test_overall_click_rate_reuses_label_join_exchange(
    spark, tiny_dir, many_partitions, plan_of
):
    report_df = QUERIES["label_click_through"](spark, tiny_dir)
    assert (
        plan_of(report_df)
        .partition("Subqueries")[0]
        .count("hashpartitioning(coalesce(variant_id")
        == 1
    )
    report_df.collect()
    assert re.search(r"ReusedExchange .*\nOutput .*n_impressions", plan_of(report_df))


@pytest.mark.parametrize(
    "name",
    [
        "label_lift",
        "label_click_through",
        "paired_model_comparison",
        "annotation_backlog",
    ],
)
def test_reports_use_equi_joins_and_no_python_udfs(spark, tiny_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(QUERIES[name](spark, tiny_dir))
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(
    spark, many_partitions, plan_of
):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000)
    df = spark.range(0, 100_000, 1, 8).select(
        skewed_key.alias("key"), F.md5(F.col("id").cast("string")).alias("text")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("limit_bytes, is_broadcast", [(10_000, True), (100, False)])
def test_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, plan_of, limit_bytes, is_broadcast
):
    joined_df = lookup_join(
        spark.range(10**9), prepare_join_table(spark.range(100), limit_bytes).rows, "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
