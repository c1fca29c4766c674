"""Test that streaming results match batch results regardless of arrival order and restarts."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from mediaperf.catalog import QUERIES
from mediaperf.operators.features import FEATURES, LABEL, extract_upload_features
from mediaperf.session import run_concurrently
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import read_table
from mediaperf.statements import load_statement
from mediaperf.streaming.arrivals import read_file_stream
from mediaperf.streaming.attribution import ClickAttribution
from mediaperf.streaming.engagement import HourlyEngagement
from mediaperf.streaming.history import HistoryStore
from mediaperf.streaming.trending import TrendingVideos
from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.faults import stopped_at
from tests.samples import (
    make_arrow_table,
    timestamp_at,
    make_event,
    make_edge_case_tables,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def shuffled_dir(spark, tmp_path_factory):
    tables = {
        name: random.Random(5).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("shuffled"), **tables)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes an event file to the landing directory and runs a job to process it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, *events):
        pq.write_table(
            make_arrow_table(job.source, events),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return job.catch_up(read_file_stream(spark, str(landing_dir), job.source))

    return write_and_process


@pytest.mark.parametrize(
    "name, write, after_writing",
    [
        ("stream_hourly_engagement", "rollup", True),
        ("stream_hourly_engagement", "untimed_events", True),
        ("stream_video_engagement", "videos", False),
        ("stream_sentiment_dashboard", "dashboard", True),
        ("stream_trending_videos", "ranking", True),
        ("stream_click_attribution", "credits", False),
        ("stream_enrich_envelopes", "records", True),
        ("stream_upsert_collection", "videos", True),
    ],
)
def test_restart_after_second_batch_failure_is_exactly_once(
    spark, shuffled_dir, output, name, write, after_writing
):
    with stopped_at(f"/{write}/00000002", after_writing=after_writing):
        QUERIES[name](spark, shuffled_dir, output)
    result_df = QUERIES[name](spark, shuffled_dir, output)
    assert_same_rows(
        collect_rows(result_df), run_sql(shuffled_dir, load_statement(name)).to_pylist()
    )
    assert len(list(Path(output, "checkpoint", "commits").glob("[0-9]*"))) >= 3


def test_hourly_rollup_updates_after_each_file_and_includes_late_events(
    spark, output, deliver
):
    job = HourlyEngagement(spark, output)
    first_event = make_event(1, "view", watch=5.0)
    untimed_event = make_event(2, "view", None)
    columns = ("event_type", "n_events", "n_late", "watch_seconds")
    result_df = deliver(
        job,
        first_event,
        first_event,
        untimed_event,
        make_event(3, "like", 400 * SECONDS_PER_DAY),
    )
    assert collect_sorted_tuples(result_df, *columns) == [
        ("like", 1, 0, 0),
        ("view", 1, 0, 5),
    ]
    result_df = deliver(
        job,
        first_event,
        untimed_event,
        make_event(4, "view", delay=400 * SECONDS_PER_DAY, watch=2.0),
    )
    assert collect_sorted_tuples(result_df, *columns) == [
        ("like", 1, 0, 0),
        ("view", 2, 1, 7),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(*job.rollup.folders())
    ) == collect_sorted_tuples(result_df)
    assert collect_sorted_tuples(job.untimed_events.read(), "event_id") == [(2,)]


def test_hourly_rollup_reads_each_batch_once(spark, output, tmp_path):
    job = HourlyEngagement(spark, output)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for start_id in (0, 5, 10):
        events = [make_event(i, "view") for i in range(start_id, start_id + 10)]
        pq.write_table(
            make_arrow_table(job.source, events), landing_dir / f"{start_id}.parquet"
        )
    query = job.start(
        read_file_stream(spark, str(landing_dir), job.source, files_per_batch=1)
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10, 10, 10]
    assert collect_sorted_tuples(job.result(), "n_events") == [(20,)]


def test_hourly_rollup_materializes_new_events_before_concurrent_writes(
    spark, output, deliver, monkeypatch
):
    jsc = spark.sparkContext._jsc
    existing_rdd_ids = set(jsc.getPersistentRDDs())
    materialization_checks = []

    def spy_run_concurrently(session, *writes):
        jsc.sc().listenerBus().waitUntilEmpty()
        storage_info = jsc.sc().getRDDStorageInfo()
        fully_cached_ids = {
            info.id()
            for info in storage_info
            if info.numCachedPartitions() == info.numPartitions()
        }
        new_rdd_ids = set(jsc.getPersistentRDDs()) - existing_rdd_ids
        materialization_checks.append(
            bool(new_rdd_ids) and new_rdd_ids <= fully_cached_ids
        )
        return run_concurrently(session, *writes)

    monkeypatch.setattr(
        "mediaperf.streaming.engagement.run_concurrently", spy_run_concurrently
    )
    job = HourlyEngagement(spark, output)
    deliver(job, make_event(1, "view"))
    deliver(job, make_event(1, "view"), make_event(2, "view"))
    assert materialization_checks == [True, True]
    assert set(jsc.getPersistentRDDs()) <= existing_rdd_ids


def test_hourly_rollup_handles_edge_cases_and_quarantines_untimed_events_unchanged(
    spark, output, deliver, many_partitions
):
    job = HourlyEngagement(spark, output)
    untimed_events = [
        make_event(1, "view", None, variant=7, watch=-2.5),
        make_event(2, None, None, video=None, viewer=None),
    ]
    deliver(
        job,
        untimed_events[0],
        make_event(3, "view", delay=3600, watch=1.5),
        *[make_event(None, "like")] * 2,
    )
    deliver(job)
    # Deduplication looks up an event ID in the minute bucket of each of its deliveries.
    duplicates = [make_event(3, "view", delay=delay, watch=1.5) for delay in (1, 3600)]
    edge_cases = [
        make_event(4, None, -1, video=None, watch=float("nan")),
        make_event(5, "", delay=3601, watch=-1.0),
    ]
    result_df = deliver(job, *untimed_events, *untimed_events, *duplicates, *edge_cases)
    expected = [
        (timestamp_at(-3600), None, 1, 0, 0.0),
        (timestamp_at(0), "", 1, 1, 0.0),
        (timestamp_at(0), "like", 1, 0, 0.0),
    ]
    expected += [(timestamp_at(0), "view", 1, 0, 1.5)]
    assert_same_rows([tuple(row.values()) for row in collect_rows(result_df)], expected)
    assert_same_rows(
        collect_rows(spark.read.parquet(*job.untimed_events.folders())), untimed_events
    )


def test_trending_merges_late_views_into_existing_counts_once(spark, output, deliver):
    job = TrendingVideos(spark, output, k=1)
    first_batch = [
        make_event(1, "view", 0, "a"),
        make_event(2, "view", 0, "b"),
        make_event(3, "view", 30 * SECONDS_PER_DAY, "new"),
    ]
    deliver(job, *first_batch)
    result_df = deliver(
        job,
        *first_batch,
        make_event(4, "view", SECONDS_PER_DAY - 1, "b", delay=400 * SECONDS_PER_DAY),
    )
    top_videos = [
        (video_id, n_views)
        for _, video_id, n_views in collect_sorted_tuples(
            result_df, "window_start", "video_id", "n_views"
        )
    ]
    assert top_videos == [*[("a", 1)] * 3, ("b", 2), *[("b", 1)] * 3, *[("new", 1)] * 4]


@pytest.mark.parametrize(
    "job_type, spacing",
    [(HourlyEngagement, 1), (ClickAttribution, 10), (TrendingVideos, 900)],
)
def test_history_scan_stays_bounded_for_on_time_batches(
    spark, output, deliver, monkeypatch, job_type, spacing
):
    original_in_slots_of = HistoryStore.in_slots_of
    scanned_row_counts = []

    def spy_in_slots_of(history, df):
        history_df = original_in_slots_of(history, df)
        history_df.collect()
        scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts[-1] += scan.metrics().apply("numOutputRows").value()
        return history_df

    monkeypatch.setattr(HistoryStore, "in_slots_of", spy_in_slots_of)
    job = job_type(spark, output)
    for batch in range(6):
        scanned_row_counts.append(0)
        deliver(
            job,
            *(
                make_event(i, ["view", "click"][i % 2], i * spacing)
                for i in range(120 * batch, 120 * batch + 120)
            ),
        )
    assert 0 < scanned_row_counts[2] == max(scanned_row_counts)


def test_click_is_reattributed_to_late_impression_across_midnight(
    spark, output, deliver
):
    def run_attribution(*events):
        result_df = deliver(ClickAttribution(spark, output), *events)
        return collect_sorted_tuples(
            result_df, "click_id", "impression_id", "delay_seconds"
        )

    assert run_attribution(
        make_event(1, "click", SECONDS_PER_DAY + 10),
        make_event(2, "impression", SECONDS_PER_DAY - 590.5),
    ) == [(1, None, None)]
    assert run_attribution(make_event(3, "impression", SECONDS_PER_DAY - 590)) == [
        (1, 3, 600)
    ]
    assert run_attribution(
        make_event(4, "impression", SECONDS_PER_DAY - 0.5),
        make_event(5, "impression", SECONDS_PER_DAY, viewer=2),
    ) == [(1, 4, 10.5)]


def test_uploads_are_scored_once_and_match_least_squares_fit(
    spark, shuffled_dir, output
):
    with stopped_at("/predictions/00000002", after_writing=True):
        QUERIES["stream_score_uploads"](spark, shuffled_dir, output)
    result_df = QUERIES["stream_score_uploads"](spark, shuffled_dir, output)

    train_pdf = pd.DataFrame(fetch_sql_rows(shuffled_dir, "FROM features")).assign(
        one=1.0
    )
    uploads_pdf = pd.DataFrame(
        collect_rows(
            extract_upload_features(read_table(spark, shuffled_dir, "upload_objects"))
        )
    ).assign(one=1.0)
    predictor_cols = ["one", *FEATURES]
    uploads_pdf["prediction"] = (
        uploads_pdf[predictor_cols]
        @ np.linalg.lstsq(train_pdf[predictor_cols], train_pdf[LABEL])[0]
    )
    expected = []
    for day, daily_pdf in uploads_pdf.groupby(uploads_pdf.uploaded_at.dt.date):
        errors = daily_pdf.prediction - daily_pdf[LABEL]
        metrics = [
            daily_pdf[LABEL].mean(),
            daily_pdf.prediction.mean(),
            errors.abs().mean(),
            (errors**2).mean() ** 0.5,
        ]
        expected.append((day, len(daily_pdf), *metrics))
    assert_same_rows(collect_sorted_tuples(result_df), expected, 1e-7)
    assert StoredTable(spark, f"{output}/predictions").read().count() == len(
        uploads_pdf
    )
