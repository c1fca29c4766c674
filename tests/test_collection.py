"""Tests for collection loading and maintenance. The malformed files are synthetic test data."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mediaperf.operators.flatten import flatten
from mediaperf.plans.collection import upkeep
from mediaperf.plans.collection.flat import write_flat_tables
from mediaperf.plans.collection.loading import (
    Collection,
    CurrentVideos,
    IncompleteLoadError,
)
from mediaperf.plans.collection.queries import (
    flatten_undeclared_fields_job,
    load_collection_job,
    migrate_collection_job,
)
from mediaperf.schemas import SchemaError
from mediaperf.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.faults import stopped_at
from tests.samples import make_document, record, table, make_upload, write_tables

UPLOADS = [
    make_upload(
        1,
        [record("old", views="2"), record("new", views="3"), record(None), 5],
        seconds=10,
    ),
    make_upload(2, record("new", views=None), seconds=20),
    make_upload(3, record("new", views="1"), seconds=0),
    make_upload(4, body='[{"id": "cut'),
    make_upload(5, body="[]"),
]


@pytest.fixture
def uploads(spark):
    return table(spark, "upload_objects", UPLOADS)


@pytest.fixture
def documents(spark):
    return table(
        spark,
        "video_docs",
        [
            make_document("1", "old"),
            make_document("2", "kept", views="7"),
            make_document("3", "kept"),
        ],
    )


def get_view_counts(stored_table):
    return collect_sorted_tuples(stored_table.read(), "id", "statistics.viewCount")


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_loads_one_document_per_uploaded_record(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    loaded_rows = collect_rows(load_collection_job(spark, input_dir))
    assert len({row.pop("_id") for row in loaded_rows} - {None}) == len(loaded_rows)
    fields = "channel_id, title, view_text AS view_count, labels, (item ->> '$.analysis.num_faces')::INT AS num_faces"
    assert_same_rows(
        loaded_rows,
        fetch_sql_rows(
            input_dir,
            f"SELECT object_id, record_index, video_id, {fields} FROM records",
        ),
    )


def test_reload_appends_with_new_ids(spark, uploads, output):
    collection = Collection(spark, output).load_all(uploads)
    first_ids = collect_sorted_tuples(collection.documents.read(), "_id")
    all_ids = collect_sorted_tuples(
        collection.load_all(uploads).documents.read(), "_id"
    )
    assert len(set(all_ids)) == 10 and all_ids[:5] == first_ids
    quarantined_rows = collect_sorted_tuples(
        collection.quarantine.read(), "object_id", "reason", "content"
    )
    assert quarantined_rows == [
        (1, "not_an_object", "5"),
        (4, "unreadable", '[{"id": "cut'),
        (5, "no_records", "[]"),
    ]


@pytest.mark.parametrize("write", ["/documents/", "/quarantine/"])
def test_write_failure_aborts_load(spark, uploads, output, write):
    with stopped_at(write):
        Collection(spark, output).load_all(uploads)
    assert Collection(spark, output).documents.read().isEmpty()


def test_new_videos_are_inserted_once(spark, uploads, documents, output):
    for _ in range(2):
        collection = Collection(spark, output).start_from(documents).load_new(uploads)
        assert get_view_counts(collection.documents) == [
            ("kept", "100"),
            ("kept", "7"),
            ("new", "1"),
            ("old", "100"),
        ]
    assert (1, 2, "no_id") in collect_sorted_tuples(
        collection.quarantine.read(), "object_id", "record_index", "reason"
    )


def test_upserts_are_crash_safe_order_independent_and_idempotent(
    spark, uploads, documents, output
):
    current = CurrentVideos(spark, output).start_from(documents)
    with stopped_at("/videos/"):
        current.upsert(uploads)
    assert get_view_counts(current.videos) == [("kept", "100"), ("old", "100")]

    for object_id in (2, 1, 3, 1):
        current.upsert(uploads.filter(F.col("object_id") == object_id))
    assert get_view_counts(current.videos) == [
        ("kept", "100"),
        ("new", None),
        ("old", "2"),
    ]


def test_compaction_preserves_all_fields_and_is_idempotent(spark, odd_dir, output):
    documents_df = read_table(spark, odd_dir, "video_docs")
    compacted_df = upkeep.compact_collection(documents_df, output).read()
    assert_same_rows(
        collect_rows(compacted_df),
        collect_rows(
            documents_df.join(
                upkeep.summarize_load_history(documents_df), "_id", "left_semi"
            )
        ),
    )
    assert (
        upkeep.compact_collection(compacted_df, output).read().count()
        == compacted_df.count()
    )


def test_joining_metadata_and_vision_reconstructs_flat_table(spark, odd_dir, output):
    documents_df = read_table(spark, odd_dir, "video_docs")
    flat_df = flatten(documents_df)
    metadata_df, vision_df = (
        stored_table.read() for stored_table in write_flat_tables(flat_df, output)
    )
    assert len(vision_df.columns) == 5
    assert_same_rows(
        collect_rows(metadata_df.join(vision_df, "_id")), collect_rows(flat_df)
    )
    colors = {
        row["_id"]: json.loads(row["analysis_dominant_colors"] or "null")
        for row in collect_rows(vision_df)
    }
    assert colors == {
        row["_id"]: (row["analysis"] or {}).get("dominant_colors")
        for row in collect_rows(documents_df)
    }


def test_field_profile_treats_integer_and_scientific_notation_as_number(spark):
    uploads_df = table(
        spark,
        "upload_objects",
        [make_upload(1, body='[{"viewCount": 1.2e3}, {"viewCount": 5}]')],
    )
    assert collect_sorted_tuples(upkeep.profile_json_fields(uploads_df)) == [
        ("viewCount", "number", 2, 1.0, False)
    ]


def test_flatten_handles_arbitrary_schemas_and_rejects_name_collisions(spark):
    nested_df = spark.sql(
        "SELECT named_struct('B', named_struct('c.d', 1, 'on', true), 'm', map('k', 2)) AS a"
    )
    assert collect_rows(flatten(nested_df)) == [
        {"a_b_c.d": 1.0, "a_b_on": True, "a_m": '{"k":2}'}
    ]
    with pytest.raises(SchemaError, match="a_b"):
        flatten(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS a_b"))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_migrated_collection_contains_copied_and_loaded_documents(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    migrated_df = migrate_collection_job(spark, input_dir)
    loaded_df = load_collection_job(spark, input_dir)
    fields = "id snippet.title snippet.tags status.madeForKids statistics.viewCount analysis.labels analysis.text"
    documents_df = read_table(spark, input_dir, "video_docs")
    expected_copied = collect_sorted_tuples(
        documents_df, "_id", "_id", *fields.split(), "analysis.dominant_colors"
    )
    assert_same_rows(
        collect_sorted_tuples(migrated_df.filter("origin = 'copied'").drop("origin")),
        expected_copied,
    )
    common_columns = ("video_id", "title", "view_count", "labels")
    expected_loaded = collect_sorted_tuples(
        loaded_df, F.concat_ws("/", "object_id", "record_index"), *common_columns
    )
    assert (
        collect_sorted_tuples(
            migrated_df.filter("origin = 'loaded'"), "source_key", *common_columns
        )
        == expected_loaded
    )
    assert migrated_df.select("_id").distinct().count() == len(expected_copied) + len(
        expected_loaded
    )


def test_migration_fails_when_target_differs_from_source(spark, documents, output):
    target = Collection(spark, output, "json", compression="gzip").migrate_from(
        documents
    )
    for modified_df in (
        documents.replace("old", "changed", "id"),
        documents.limit(2),
        documents.union(documents),
    ):
        with pytest.raises(IncompleteLoadError, match="differs"):
            target.migrate_from(modified_df)


def test_infers_column_types_for_undeclared_fields(spark, tmp_path):
    body = r"""[
        {"n": 1, "mixed": 1.20e3, "on": true, "a": {"b": "x", "e": {}}, "list": [{"z": 1.50, "a": "true"}],
            "_id": "[1]"},
        {"n": 2.5, "mixed": false, "on": null, "a.b": "true", "N": "é\n", "": "{}", "true": {"[": "\"{"}},
        {"mixed": [1.0, "{"], "a": 7, "list": {"inner": null}, "twice": 1, "twice": 1}, {}]"""
    result = flatten_undeclared_fields_job(
        spark, write_tables(tmp_path, upload_objects=[make_upload(1, body=body)])
    )
    assert collect_sorted_tuples(result.drop("object_id")) == [
        (0, "_id", "string", None, "[1]", None),
        (0, "a.b", "string", None, "x", None),
        (0, "list", "list", None, None, '[{"z":1.50,"a":"true"}]'),
        (0, "mixed", "string", None, "1.20e3", None),
        (0, "n", "double", 1, None, None),
        (0, "on", "boolean", None, "True", None),
        (1, "", "string", None, "{}", None),
        (1, "N", "string", None, "é\n", None),
        (1, "a.b", "string", None, "true", None),
        (1, "mixed", "string", None, "False", None),
        (1, "n", "double", 2.5, None, None),
        (1, "true.[", "string", None, '"{', None),
        (2, "a", "double", 7, None, None),
        (2, "mixed", "string", None, '[1.0,"{"]', None),
        (2, "twice", "double", 1, None, None),
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_wide_table_cell_counts_match_field_profile(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = defaultdict(int)
    for row in (
        upkeep.profile_json_fields(read_table(spark, input_dir, "upload_objects"))
        .filter("json_type != 'null'")
        .collect()
    ):
        expected[row.field_path] += row.n_records
    assert (
        dict(
            flatten_undeclared_fields_job(spark, input_dir)
            .groupBy("field_path")
            .count()
            .collect()
        )
        == expected
    )
