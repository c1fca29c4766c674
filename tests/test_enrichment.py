"""Tests for enrichment job output, reruns and failure recovery. The malformed file is synthetic test data."""

import json

import pytest

from mediaperf.catalog import QUERIES
from mediaperf.plans.collection.loading import Collection
from mediaperf.plans.enrichment.end_to_end import EnvelopesToFeaturesPipeline
from mediaperf.plans.enrichment.jobs import (
    EnrichmentOutput,
    enrich_new_videos,
    enrich_videos,
)
from mediaperf.sources.json_files import read_upload_files
from tests.compare import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.faults import stopped_at
from tests.samples import (
    analysis,
    make_document,
    make_envelope,
    fetch,
    record,
    make_response,
    table,
)

ITEMS = [
    {
        **record("good", url="good"),
        "etag": {"unknown": [1.5, "é"], "analysis": "kept"},
        "analysis": {"old": True},
    },
    record("no url"),
    record("not fetched", url="gone"),
    record("not annotated", url="waiting"),
    record("errored", url="errored"),
    record(None, url="good"),
]
RESPONSES = [
    make_response(1, "good", ["Sky"]),
    make_response(2, "good", ["Smile"]),
    make_response(3, "errored", failed=True),
]


@pytest.fixture
def inputs(spark):
    fetches = [
        fetch(1, "good"),
        fetch(2, "good"),
        fetch(3, "gone", None),
        fetch(4, "waiting"),
        fetch(5, "errored"),
    ]
    return (
        table(
            spark,
            "api_envelopes",
            [make_envelope(1, ITEMS), make_envelope(2, body="<html>")],
        ),
        table(spark, "thumbnail_fetches", fetches),
        table(spark, "annotation_responses", RESPONSES),
    )


def test_enrichment_preserves_all_fields_and_overwrites_on_rerun(inputs, output):
    enrich_videos(*inputs, output)
    tables = enrich_videos(*inputs, output)
    records = [json.loads(line) for (line,) in tables.records.read_lines().collect()]
    lineage = {"_file_id": 1, "_item_index": 0, "_response_id": 2}
    assert (
        len(records) == 3
        and {**ITEMS[0], "analysis": analysis(["Smile"]), **lineage} in records
    )
    assert inputs[0].sparkSession.read.json(f"{output}/records").count() == 3
    dropped_rows = collect_sorted_tuples(
        tables.dropped_items.read(), "item_index", "reason"
    )
    assert dropped_rows == [(1, "no_url"), (2, "not_fetched"), (3, "not_annotated")]
    assert collect_sorted_tuples(
        tables.rejected_files.read(), "file_id", "reason", "body"
    ) == [(2, "unreadable", "<html>")]


def test_pending_videos_are_retried_without_duplicates(spark, inputs, output):
    envelopes_df, fetches_df, _ = inputs
    existing_df = table(
        spark, "video_docs", [make_document("1", "no url"), make_document("2")]
    )
    with stopped_at("retry_list"):
        enrich_new_videos(*inputs, existing_df, output)

    updated_responses_df = table(
        spark,
        "annotation_responses",
        [*RESPONSES, make_response(4, "waiting", ["Toy"])],
    )
    tables = enrich_new_videos(
        envelopes_df, fetches_df, updated_responses_df, existing_df, output
    )
    assert collect_sorted_tuples(tables.records.read(), "id") == [
        ("good",),
        ("not annotated",),
    ]
    retry_rows = collect_sorted_tuples(tables.retry_list.read(), "video_id", "reason")
    assert retry_rows == [("errored", "not_annotated"), ("not fetched", "not_fetched")]
    assert collect_sorted_tuples(
        tables.items_without_id.read(), "file_id", "item_index"
    ) == [(1, 5)]


def test_resumed_run_skips_completed_stages(inputs, output):
    with stopped_at("/collection/", after_writing=True):
        EnvelopesToFeaturesPipeline(*inputs, output).run()

    pipeline = EnvelopesToFeaturesPipeline(*(df.limit(0) for df in inputs), output)
    assert collect_sorted_tuples(
        pipeline.run().read(), "item_index", "sentiment_score"
    ) == [(0, 1.0), (4, 0.0), (5, 1.0)]
    assert collect_sorted_tuples(pipeline.report.read()) == [
        ("enrich", 7, 3, 4),
        ("features", 3, 3, 0),
        ("load", 3, 3, 0),
    ]


@pytest.mark.parametrize(
    "name", ["enrich_videos_job", "enrich_new_videos_job", "stream_enrich_envelopes"]
)
def test_enrichment_output_loads_into_collection(spark, tiny_dir, output, name):
    QUERIES[name](spark, tiny_dir, f"{output}/enriched")
    written_rows = collect_sorted_tuples(
        EnrichmentOutput(spark, f"{output}/enriched").records.read_lines()
    )
    collection = Collection(spark, f"{output}/collection").load_all(
        read_upload_files(spark, f"{output}/enriched")
    )
    assert (
        written_rows
        and collect_sorted_tuples(collection.documents.read(), "record_json")
        == written_rows
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_new_videos_are_enriched_and_loaded_once(spark, request, tables, output):
    input_dir = request.getfixturevalue(tables)
    first_run, second_run = (
        collect_rows(QUERIES["enrich_and_load_job"](spark, input_dir, output))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert len({row.pop("_id") for row in first_run}) == len(first_run) > 0
    expected_sql = """
        SELECT video_id, item ->> '$.snippet.title' AS title, image_url,
            item ->> '$.contentDetails.duration' AS duration,
            view_text AS view_count, labels, overlay_text, num_faces, dominant_colors
        FROM (
            FROM items QUALIFY row_number() OVER (
                PARTITION BY video_id ORDER BY fetched_at DESC, file_id DESC, item_index DESC) = 1
        ) JOIN fetched USING (image_url) JOIN good_analyses USING (image_url)
        WHERE video_id NOT IN (SELECT id FROM videos)"""
    assert_same_rows(first_run, fetch_sql_rows(input_dir, expected_sql))
    loads_df = Collection(spark, f"{output}/collection").loads.read()
    assert collect_sorted_tuples(loads_df, "n_loaded", "n_skipped", "n_rejected") == [
        (0, len(first_run), 0),
        (len(first_run), 0, 0),
    ]
