"""Tests that each CLI command's output can be read by downstream commands."""

import json

import pytest

from mediaperf.catalog import QUERIES
from mediaperf.cli import main
from mediaperf.sources.stored import StoredTable
from mediaperf.sources.tables import read_table, table_path
from tests.compare import collect_sorted_tuples
from tests.samples import analysis, record


def run(*args, **options):
    main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_describes_every_query(capsys):
    run("list")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_describe_prints_details_for_every_query(capsys):
    for name in QUERIES:
        run("describe", name)
        assert "\n\n" in capsys.readouterr().out, name


def test_query_saves_report(spark, tiny_dir, output, capsys):
    run(
        "query", "sentiment_group_comparison", data=tiny_dir, save=output, format="json"
    )
    assert spark.read.json(output).count() == 3 and "t_value" in capsys.readouterr().out


def test_loads_json_files_and_builds_features(spark, tmp_path):
    uploads_dir = tmp_path / "files"
    collection_dir = tmp_path / "collection"
    features_dir = tmp_path / "features"
    uploads_dir.mkdir()
    (uploads_dir / "a.json").write_text(
        json.dumps([{**record("a"), "analysis": analysis(["Smile"])}], indent=4)
    )
    run(
        "load", "--json-files", "--new-only", uploads=uploads_dir, output=collection_dir
    )
    run("features", collection=collection_dir / "documents", output=features_dir)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{features_dir}/features"), "view_count", "sentiment_score"
    ) == [(100, 1)]


def test_json_collection_supports_load_features_and_flatten(spark, tiny_dir, output):
    store_path = f"{output}/store"
    documents_path = f"{output}/store/documents"
    source_path, uploads_path = (
        table_path(tiny_dir, name) for name in ("video_docs", "upload_objects")
    )
    run(
        "migrate",
        collection=source_path,
        output=store_path,
        target_format="json",
        target_option="compression=gzip",
    )
    run("load", uploads=uploads_path, output=store_path, store_format="json")
    run("features", collection=documents_path, store_format="json", output=output)
    run("flatten", collection=documents_path, store_format="json", output=output)
    n_documents = (
        spark.read.parquet(source_path).count()
        + QUERIES["load_collection_job"](spark, tiny_dir).count()
    )
    assert [
        spark.read.parquet(f"{output}/{name}").count() for name in ("features", "wide")
    ] == [n_documents] * 2


def test_history_runs_for_single_day(spark, data_dir, output):
    run(
        "history",
        uploads=table_path(data_dir, "upload_objects"),
        day="2025-03-05",
        output=output,
    )
    snapshots = StoredTable(spark, f"{output}/snapshots").read().collect()
    assert {str(row.snapshot_date) for row in snapshots} == {"2025-03-05"}


def test_saved_thumbnail_model_produces_recommendations(spark, tiny_dir, output):
    options = {
        "collection": table_path(tiny_dir, "video_docs"),
        "model": f"{output}/model",
    }
    run("save-model", "--thumbnail", **options)
    run(
        "recommend",
        variants=table_path(tiny_dir, "thumbnail_variants"),
        output=output,
        **options,
    )
    assert not spark.read.parquet(f"{output}/advice").isEmpty()


def test_end_to_end_job_prints_stage_report(spark, tiny_dir, output, capsys):
    tables = {
        "envelopes": "api_envelopes",
        "fetches": "thumbnail_fetches",
        "responses": "annotation_responses",
    }
    run(
        "end-to-end",
        output=output,
        **{option: table_path(tiny_dir, name) for option, name in tables.items()},
    )
    assert "n_rejected" in capsys.readouterr().out


def test_saved_model_scores_stream(spark, tiny_dir, tmp_path, output):
    landing_dir = tmp_path / "landing"
    model_dir = tmp_path / "model"
    read_table(spark, tiny_dir, "upload_objects").write.parquet(str(landing_dir))
    run(
        "save-model",
        "--linear",
        collection=table_path(tiny_dir, "video_docs"),
        model=model_dir,
    )
    run("stream", "score", landing=landing_dir, model=model_dir, output=output)
    assert not StoredTable(spark, f"{output}/predictions").read().isEmpty()


def test_command_propagates_job_failure(spark, tmp_path, output):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("load", uploads=tmp_path / "missing", output=output)
