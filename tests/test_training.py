"""Test training jobs for holdout accuracy, run logging and data leakage."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mediaperf.functions.sampling import random_fold
from mediaperf.models.thumbnail import ThumbnailModel
from mediaperf.operators.features import LABEL
from mediaperf.plans.features.queries import flat_features_job
from mediaperf.plans.runs.log import build_leaderboard
from mediaperf.plans.training import queries
from mediaperf.plans.training.promotion import ModelRegistry
from mediaperf.sources.tables import read_table
from tests.brute_force import rank_correlation
from tests.compare import fetch_sql_rows, collect_sorted_tuples
from tests.faults import stopped_at
from tests.samples import make_document, table

METRIC_COLUMNS = ("model", "rmse", "mae", "r2")


@pytest.fixture
def documents(spark, data_dir):
    return read_table(spark, data_dir, "video_docs")


def with_views(documents_df, condition, view_count):
    updated_statistics = F.col("statistics").withField("viewCount", F.lit(view_count))
    return documents_df.withColumn(
        "statistics",
        F.when(condition, updated_statistics).otherwise(F.col("statistics")),
    )


def test_retraining_keeps_old_version_on_failure_and_promotes_only_if_better(
    spark, data_dir, output
):
    registry = ModelRegistry(spark, f"{output}/registry")
    with stopped_at("/run_log/"):
        queries.retrain_and_promote_job(spark, data_dir, output)
    assert registry.in_service() == 1

    holdout_pdf = queries.retrain_and_promote_job(spark, data_dir, output).toPandas()
    unseen_videos_sql = """SELECT DISTINCT video_id FROM records
        WHERE video_id NOT IN (SELECT id FROM videos) AND ('0x' || md5(video_id)[:8])::BIGINT % 100 >= 80"""
    assert sorted(holdout_pdf.video_id) == sorted(
        row["video_id"] for row in fetch_sql_rows(data_dir, unseen_videos_sql)
    )
    old_rmse, new_rmse = (
        ((holdout_pdf[f"{version}_prediction"] - holdout_pdf[LABEL]) ** 2).mean() ** 0.5
        for version in ("old", "new")
    )
    assert (holdout_pdf.old_rmse[0], holdout_pdf.new_rmse[0]) == pytest.approx(
        (old_rmse, new_rmse)
    )
    assert set(holdout_pdf.serving_version) == {3 if new_rmse < old_rmse else 1}
    scored_df = registry.score(
        read_table(spark, data_dir, "upload_objects"), f"{output}/scores"
    ).read()
    assert scored_df.first().version == holdout_pdf.serving_version[0]


@pytest.mark.parametrize("tables, least", [("data_dir", 0.15), ("large_dir", 0.35)])
def test_thumbnail_only_model_predicts_holdout_views(spark, request, tables, least):
    scored_df = queries.prepublication_view_model(
        spark, request.getfixturevalue(tables)
    )
    assert scored_df.where("split = 'test'").corr("prediction", "log_views") >= least


@pytest.mark.parametrize("tables", ["data_dir", "large_dir"])
def test_candidate_ranking_correlates_with_observed_ctr(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    ranked_pdf = (
        queries.rank_thumbnail_candidates(spark, input_dir)
        .toPandas()
        .set_index("variant_id")
        .sort_index()
    )
    predictions_by_video = ranked_pdf.groupby("video_id").predicted_log_views
    assert (
        ranked_pdf.choice_rank
        == predictions_by_video.rank(method="first", ascending=False)
    ).all()
    ctr_rows = fetch_sql_rows(
        input_dir,
        """SELECT variant_id, count_if(event_type = 'impression') AS n, count_if(event_type = 'click') / n AS ctr
        FROM unique_events GROUP BY variant_id HAVING n >= 20""",
    )
    ctr_by_variant = {
        row["variant_id"]: row["ctr"]
        for row in ctr_rows
        if row["variant_id"] in ranked_pdf.index
    }
    assert (
        rank_correlation(
            ranked_pdf.predicted_log_views[list(ctr_by_variant)],
            ctr_by_variant.values(),
        )
        >= 0.2
    )


def test_model_learns_strong_rare_label_effect_among_many_common_labels(spark):
    common_docs = [
        make_document(
            str(i), labels=[f"common {(i + k * 500) % 2_000}" for k in range(4)]
        )
        for i in range(4_000)
    ]
    rare_docs = [
        make_document(f"rare {i}", labels=["rare"], views="100000000") for i in range(5)
    ]
    model = ThumbnailModel.fit(
        table(spark, "video_docs", common_docs + rare_docs),
        F.expr("ln(statistics.viewCount)"),
        50,
    )
    test_df = table(
        spark,
        "video_docs",
        [make_document(label, labels=[label]) for label in ("rare", "unseen")],
    )
    (_, rare_prediction), (_, unseen_prediction) = collect_sorted_tuples(
        model.score(test_df), "_id", "prediction"
    )
    assert rare_prediction - unseen_prediction > 1
