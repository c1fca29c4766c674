"""Tests for reading JSON files and writing stored tables. The malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mediaperf.session import create_local_dataframe
from mediaperf.sources.json_files import (
    explode_envelope_items,
    read_envelope_files,
    read_upload_files,
    explode_upload_records,
)
from mediaperf.sources.stored import MergedTable, StoredTable, make_sum_combiner
from mediaperf.sources.tables import append_to, read_collection
from tests.compare import collect_sorted_tuples
from tests.faults import stopped_at
from tests.samples import make_envelope, record, table, make_upload


def test_every_envelope_file_yields_at_least_one_row(spark):
    bodies = [
        '{"items": [{"id": "a"}, 5]}',
        '{"items": []}',
        '{"other": 1}',
        '{"items": [{"id"',
        None,
    ]
    envelopes_df = table(
        spark,
        "api_envelopes",
        [make_envelope(i, body=body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_tuples(
        explode_envelope_items(envelopes_df),
        "file_id",
        "item_index",
        "record.id",
        "rejection",
    ) == [
        (0, 0, "a", None),
        (0, 1, None, None),
        (1, None, None, None),
        (2, None, None, "no_items"),
        (3, None, None, "unreadable"),
        (4, None, None, "unreadable"),
    ]


def test_counts_preserve_original_formatting(spark):
    counts = ["12", "-0", "1.20e+03", "12.50", "123456789012345678901234567890"]
    body = (
        "["
        + ",\n".join(f'{{"statistics": {{"viewCount" : {count}}}}}' for count in counts)
        + "]"
    )
    records_df = explode_upload_records(
        table(spark, "upload_objects", [make_upload(1, body=body)])
    )
    assert collect_sorted_tuples(
        records_df, "record_index", "record.statistics.viewCount"
    ) == list(enumerate(counts))


def test_record_json_preserves_numeric_literals(spark):
    raw_json = r"""{"viewCount":1.20e3,"a":[0.12345678901234567890123,-0,{"b":1E400}],"c":"1.50, \"2.0]","d":7}"""
    bodies = [f"[{raw_json}]", '{"a":01.5}', "{1.5:2}", '{"a":1.}', '{"a":1.5.5}']
    uploads_df = table(
        spark,
        "upload_objects",
        [make_upload(i, body=body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_tuples(
        explode_upload_records(uploads_df).dropna(subset="record_json"),
        "object_id",
        "record_json",
    ) == [(0, raw_json)]


@pytest.mark.parametrize("tags", ["one", 5, {"a": [1]}, [{"a": 1}]])
def test_type_mismatch_does_not_affect_other_fields(spark, tags):
    malformed_record = {
        "snippet": {"tags": tags, "title": "kept"},
        "status": [1],
        "id": "a",
        "extra": {"x": [1]},
    }
    (row,) = explode_upload_records(
        table(spark, "upload_objects", [make_upload(1, malformed_record)])
    ).collect()
    assert (row.record.id, row.record.snippet.title, row.record.status) == (
        "a",
        "kept",
        None,
    )
    assert json.loads(row.record_json) == malformed_record


def test_reads_json_directories_as_source_tables(spark, tmp_path):
    input_dir = tmp_path / "new files 100%"
    (input_dir / "day").mkdir(parents=True)
    (input_dir / "one.json").write_text(
        json.dumps({"id": "é", "items": [record("listed")]}, indent=4)
    )
    (input_dir / "day" / "two.json").write_text(json.dumps([record("a"), record("b")]))
    assert collect_sorted_tuples(
        explode_upload_records(read_upload_files(spark, str(input_dir))), "record.id"
    ) == [("a",), ("b",), ("é",)]
    items_df = explode_envelope_items(read_envelope_files(spark, str(input_dir)))
    assert collect_sorted_tuples(items_df, "record.id", "rejection") == [
        (None, "no_items"),
        ("listed", None),
    ]


def test_collection_supports_json_format(spark, output):
    for _ in range(2):
        append_to(spark.range(2).toDF("_id"), output, "json")
    assert collect_sorted_tuples(read_collection(spark, output, "json")) == [
        ("0",),
        ("0",),
        ("1",),
        ("1",),
    ]


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, output):
    StoredTable(spark, output).append(spark.range(5)).replace(spark.range(1)).append(
        spark.range(7, 8)
    )
    assert collect_sorted_tuples(StoredTable(spark, output).read()) == [(0,), (7,)]


def test_append_is_idempotent_per_token(spark, output):
    for token in ("batch-11", "batch-1", "1", "batch-1", "batch-11"):
        StoredTable(spark, output).append(spark.range(1), token)
    assert StoredTable(spark, output).read().count() == 3


def test_append_batch_is_idempotent_after_failed_attempt(spark, output):
    stored_table = StoredTable(spark, output).append_batch(spark.range(1), 0)
    Path(output, "00000002-add.batch-1").mkdir()
    for batch_id in (1, 1, 2):
        stored_table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(stored_table.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_batches_are_compacted_exactly_once_across_restart(
    spark, output, monkeypatch, after_writing
):
    monkeypatch.setattr("mediaperf.sources.stored.BATCHES_PER_FOLDER", 2)

    def append_batches(batch_ids):
        stored_table = StoredTable(spark, output)
        for batch_id in batch_ids:
            stored_table.append_batch(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        return stored_table

    with stopped_at("batches-0-1", after_writing=after_writing):
        append_batches([0, 1])
    assert collect_sorted_tuples(StoredTable(spark, output).read()) == [(0,), (1,)]

    stored_table = append_batches(range(1, 7))
    assert collect_sorted_tuples(stored_table.read()) == [(i,) for i in range(7)]
    active_suffixes = [Path(folder).suffix for folder in stored_table.folders()]
    assert active_suffixes == [
        ".batches-0-1",
        ".batches-2-3",
        ".batches-4-5",
        ".batch-6",
    ]
    remaining_suffixes = {folder.suffix for folder in Path(output).glob("*.batch-*")}
    assert remaining_suffixes == {
        ".batch-0",
        ".batch-1",
        ".batch-4",
        ".batch-5",
        ".batch-6",
    }


def test_published_table_is_plain_parquet_and_survives_failed_write(spark, output):
    stored_table = (
        StoredTable(spark, f"{output}/table")
        .publish(spark.range(5))
        .publish(spark.range(7, 8))
    )
    with pytest.raises(Exception, match="disk full"):
        stored_table.publish(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "disk full").isNull())
        )
    assert collect_sorted_tuples(spark.read.parquet(stored_table.path)) == [(7,)]
    assert collect_sorted_tuples(stored_table.append(spark.range(1)).read()) == [
        (0,),
        (7,),
    ]


def test_failed_write_leaves_table_unchanged(spark, output):
    stored_table = StoredTable(spark, output).replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        stored_table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "disk full").isNull()),
            "second",
        )
    assert collect_sorted_tuples(stored_table.read()) == [(0,), (1,)]
    assert stored_table.replace(spark.range(8), "second").read().count() == 8


def test_reading_unwritten_table_requires_schema(spark, output):
    assert StoredTable(spark, output, "id bigint").read().columns == ["id"]
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_compaction_preserves_totals_and_deletes_only_current_run_files(spark, output):
    def open_totals_table():
        return MergedTable(
            spark,
            output,
            "key string, n bigint",
            make_sum_combiner("key"),
            compaction_interval=2,
        )

    changes_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, n bigint"
    )
    (previous_run_dir,) = open_totals_table().merge(changes_df).folders()
    merged_table = open_totals_table()
    for _ in range(6):
        merged_table.merge(changes_df)
    assert collect_sorted_tuples(merged_table.read()) == [(None, 14), ("a", 7)]
    assert Path(previous_run_dir).exists() and len(list(Path(output).iterdir())) < 7
    assert collect_sorted_tuples(
        spark.read.parquet(*merged_table.compact().folders())
    ) == [(None, 14), ("a", 7)]
