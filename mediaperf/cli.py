"""Run mediaperf's jobs and reports from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mediaperf.catalog import QUERIES
from mediaperf.plans.collection.flat import write_wide_table
from mediaperf.plans.collection.loading import Collection, CurrentVideos
from mediaperf.plans.enrichment.end_to_end import EnvelopesToFeaturesPipeline
from mediaperf.plans.enrichment.jobs import (
    enrich_new_videos,
    enrich_videos,
    score_thumbnail_pixels,
)
from mediaperf.plans.enrichment.remote import annotate_listed_thumbnails
from mediaperf.plans.features.history import FeatureHistory
from mediaperf.plans.features.table import build_feature_table
from mediaperf.plans.training.comparison import train_and_compare, train_on_features
from mediaperf.plans.training.prepublication import (
    recommend_thumbnails,
    save_thumbnail_model,
)
from mediaperf.plans.training.promotion import ModelRegistry
from mediaperf.plans.training.scoring import (
    save_linear_view_model,
    save_view_model,
    score_uploads,
    score_with_best_run,
)
from mediaperf.session import build_session
from mediaperf.sources.json_files import read_envelope_files, read_upload_files
from mediaperf.sources.tables import append_to, read_with_schema, read_collection
from mediaperf.streaming.arrivals import read_file_stream
from mediaperf.streaming.attribution import ClickAttribution
from mediaperf.streaming.engagement import (
    HourlyEngagement,
    SentimentDashboard,
    VideoEngagement,
)
from mediaperf.streaming.ingestion import (
    CollectionUpsert,
    EnvelopeEnrichment,
    UploadScoring,
)
from mediaperf.streaming.trending import TrendingVideos

LOCATIONS = {
    "data": "folder that holds the input tables as <name>.parquet",
    "envelopes": "table of listing files, or with --json-files a folder of them",
    "uploads": "table of uploaded files, or with --json-files a folder of them or the output of an enrichment",
    "fetches": "table of download attempts",
    "responses": "table of annotation responses",
    "collection": "table of documents",
    "features": "feature table",
    "videos": "folder that 'upsert' keeps current",
    "registry": "folder of numbered model versions",
    "variants": "table of candidate thumbnails",
    "landing": "folder in which the stream's Parquet files arrive",
    "model": "folder of a saved model",
    "onnx": "local file of a pretrained vision model",
    "tracking": "folder for the run log, the predictions and the models",
    "output": "folder for the job's tables",
}
INPUT_TABLES = {
    "envelopes": "api_envelopes",
    "uploads": "upload_objects",
    "fetches": "thumbnail_fetches",
    "responses": "annotation_responses",
    "variants": "thumbnail_variants",
}
JSON_READERS = {"envelopes": read_envelope_files, "uploads": read_upload_files}

# Maps each streaming job to its class and the inputs it needs in addition to the stream.
STREAMS = {
    "hourly": (HourlyEngagement, ()),
    "videos": (VideoEngagement, ()),
    "dashboard": (SentimentDashboard, ("variants", "collection")),
    "trending": (TrendingVideos, ()),
    "attribution": (ClickAttribution, ()),
    "enrich": (EnvelopeEnrichment, ("fetches", "responses")),
    "upsert": (CollectionUpsert, ()),
    "score": (UploadScoring, ("model",)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview its result. Exceptions propagate, so a failed job exits with a non-zero status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return
    if args.command == "describe":
        print(inspect.getdoc(QUERIES[args.name]))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mediaperf").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if result is not None and args.preview:
        result.printSchema()
        result.show(args.preview)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job or report on a directory of input tables."""
    query = QUERIES[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    if args.save:
        append_to(result, args.save, args.format)
    return result


def _annotate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the listed thumbnails and send them to an annotation service."""
    service = pkgutil.resolve_name(args.service)
    return annotate_listed_thumbnails(
        *_inputs(spark, args, "envelopes"), service, args.output
    ).responses.read()


def _score_pixels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the sentiment of downloaded thumbnails with a pretrained vision model."""
    return score_thumbnail_pixels(
        *_inputs(spark, args, "fetches"), Path(args.onnx).read_bytes(), args.output
    ).read()


def _enrich(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enrich listed videos with thumbnail analysis and write them as JSON."""
    return enrich_videos(
        *_inputs(spark, args, "envelopes", "fetches", "responses"), args.output
    ).records.read()


def _enrich_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enrich only the videos that are not yet in the collection."""
    inputs = _inputs(spark, args, "envelopes", "fetches", "responses", "collection")
    return enrich_new_videos(*inputs, args.output).records.read()


def _run_end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run enrichment, loading and feature building, resuming any earlier run with the same output path."""
    job = EnvelopesToFeaturesPipeline(
        *_inputs(spark, args, "envelopes", "fetches", "responses"), args.output
    )
    job.run()
    return job.report.read()


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append uploaded records to a collection."""
    collection = Collection(
        spark, args.output, args.store_format, **dict(args.store_option)
    )
    if args.start_from:
        collection.start_from(read_collection(spark, args.start_from))
    load = collection.load_new if args.new_only else collection.load_all
    return load(*_inputs(spark, args, "uploads")).documents.read()


def _migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a collection to another storage format and verify the copy."""
    target = Collection(
        spark, args.output, args.target_format, **dict(args.target_option)
    )
    return target.migrate_from(*_inputs(spark, args, "collection")).documents.read()


def _flatten(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten a collection into a wide table with one column per record field."""
    return write_wide_table(*_inputs(spark, args, "collection"), args.output).read()


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert uploaded records into a table with one current record per video."""
    current_videos = CurrentVideos(spark, args.output)
    if args.start_from:
        current_videos.start_from(
            read_with_schema(spark, args.start_from, "video_docs")
        )
    videos = current_videos.upsert(*_inputs(spark, args, "uploads")).videos
    return (videos.compact() if args.compact else videos).read()


def _build_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the feature table for a collection."""
    return build_feature_table(
        *_inputs(spark, args, "collection"), args.output, missing=args.missing
    ).table.read()


def _run_feature_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run, rerun or backfill the feature history for a date range."""
    date_range = args.day or date.min, args.until or args.day or date.max
    return (
        FeatureHistory(spark, args.output)
        .run(*_inputs(spark, args, "uploads"), *date_range)
        .read()
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, evaluate and log the three view regressors on a collection or a feature table."""
    if args.features:
        return train_on_features(
            read_collection(spark, args.features), args.tracking, scale_on=args.scale_on
        )
    return train_and_compare(
        *_inputs(spark, args, "collection"), args.tracking, scale_on=args.scale_on
    )


def _save_model(spark: SparkSession, args: Namespace) -> None:
    """Fit a view model on the full collection and save it."""
    save = (
        save_linear_view_model
        if args.linear
        else save_thumbnail_model if args.thumbnail else save_view_model
    )
    save(*_inputs(spark, args, "collection", "model"))


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score uploaded records with a saved model, the best tracked run, or the production model version."""
    (uploads,) = _inputs(spark, args, "uploads")
    if args.tracking:
        return score_with_best_run(
            uploads, args.tracking, args.output, args.batch
        ).read()
    if args.registry:
        return ModelRegistry(spark, args.registry).score(uploads, args.output).read()
    return score_uploads(uploads, args.model, args.output).read()


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a new version of the view model and promote it to production if it performs better."""
    registry = ModelRegistry(spark, args.registry)
    if args.start_from:
        registry.start_from(read_with_schema(spark, args.start_from, "video_docs"))
    return registry.retrain(CurrentVideos(spark, args.videos))


def _recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score candidate thumbnails with a saved thumbnail model and make a recommendation for each video."""
    return recommend_thumbnails(
        *_inputs(spark, args, "model", "variants", "collection"), args.output
    ).read()


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates its tables as new files arrive."""
    job_cls, input_names = STREAMS[args.job]
    job = job_cls(spark, args.output, *_inputs(spark, args, *input_names))
    job.start(
        read_file_stream(spark, args.landing, job.source, args.files_per_batch),
        args.interval,
    ).awaitTermination()
    return job.result()


def _inputs(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame | str]:
    def resolve_input(name: str) -> DataFrame | str:
        path = getattr(args, name)
        if name == "collection":
            return read_collection(
                spark, path, args.store_format, **dict(args.store_option)
            )
        if name in JSON_READERS and args.json_files:
            return JSON_READERS[name](spark, path)
        return (
            read_with_schema(spark, path, INPUT_TABLES[name])
            if name in INPUT_TABLES
            else path
        )

    return [resolve_input(name) for name in names]


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _add_query_name_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of the names that 'list' shows",
    )


def _add_location_args(parser: argparse.ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(f"--{name}", required=True, help=LOCATIONS[name])
    if JSON_READERS.keys() & names:
        parser.add_argument(
            "--json-files",
            action="store_true",
            help="the input is a folder of JSON files",
        )
    if "collection" in names:
        _add_format_args(parser, "store")


def _add_exclusive_location_args(parser: argparse.ArgumentParser, *names: str) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    for name in names:
        group.add_argument(f"--{name}", help=LOCATIONS[name])


def _add_format_args(parser: argparse.ArgumentParser, role: str) -> None:
    parser.add_argument(
        f"--{role}-format",
        default="parquet",
        help=f"Spark format of the collection's {role}",
    )
    parser.add_argument(
        f"--{role}-option",
        action="append",
        default=[],
        type=lambda option: option.partition("=")[::2],
        metavar="KEY=VALUE",
        help="an option of that format; may be repeated",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mediaperf", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--preview", type=int, default=5, help="rows of the result to show (default 5)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named jobs and reports.")
    _add_query_name_arg(
        subparsers.add_parser("describe", help="Explain one named job or report.")
    )

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_docstring_summary(handler))
        subparser.set_defaults(run=handler)
        _add_location_args(subparser, *locations)
        return subparser

    query = add_command("query", _run_query, "data")
    _add_query_name_arg(query)
    query.add_argument(
        "--output",
        help="folder for a job's tables (default: a new one in spark.checkpoint.dir)",
    )
    query.add_argument("--save", help="folder to append the result to")
    query.add_argument("--format", default="parquet", help="Spark format for --save")

    annotate = add_command("annotate", _annotate, "envelopes", "output")
    annotate.add_argument(
        "--service",
        required=True,
        help="module:function from image bytes to annotations",
    )
    add_command("score-pixels", _score_pixels, "fetches", "onnx", "output")
    add_command("enrich", _enrich, "envelopes", "fetches", "responses", "output")
    add_command(
        "enrich-new",
        _enrich_new,
        "envelopes",
        "fetches",
        "responses",
        "collection",
        "output",
    )
    add_command(
        "end-to-end", _run_end_to_end, "envelopes", "fetches", "responses", "output"
    )

    load = add_command("load", _load, "uploads", "output")
    upsert = add_command("upsert", _upsert, "uploads", "output")
    load.add_argument(
        "--new-only", action="store_true", help="skip videos that the collection holds"
    )
    _add_format_args(load, "store")
    upsert.add_argument(
        "--compact",
        action="store_true",
        help="leave the table as one plain Parquet folder",
    )
    for load_parser in (load, upsert):
        load_parser.add_argument(
            "--start-from", help="table of documents to take over before the first load"
        )
    _add_format_args(add_command("migrate", _migrate, "collection", "output"), "target")
    add_command("flatten", _flatten, "collection", "output")

    features = add_command("features", _build_features, "collection", "output")
    features.add_argument(
        "--missing",
        choices=["zero", "drop"],
        default="zero",
        help="treatment of unusable counts",
    )
    history = add_command("history", _run_feature_history, "uploads", "output")
    history.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the UTC day to run, or the first one (default: all)",
    )
    history.add_argument(
        "--until", type=date.fromisoformat, help="the last day of a range"
    )

    train = add_command("train", _train, "tracking")
    _add_exclusive_location_args(train, "collection", "features")
    _add_format_args(train, "store")
    train.add_argument(
        "--scale-on",
        choices=["all", "train"],
        default="all",
        help="rows to measure the scaling on",
    )
    model_type = add_command(
        "save-model", _save_model, "collection", "model"
    ).add_mutually_exclusive_group()
    model_type.add_argument(
        "--linear", action="store_true", help="least squares, for 'stream score'"
    )
    model_type.add_argument(
        "--thumbnail",
        action="store_true",
        help="a model of the thumbnail alone, for 'recommend'",
    )
    score = add_command("score", _score, "uploads", "output")
    _add_exclusive_location_args(score, "model", "tracking", "registry")
    score.add_argument(
        "--batch",
        type=int,
        help="with --tracking, the batch of runs (default: the latest)",
    )
    retrain = add_command("retrain", _retrain, "videos", "registry")
    retrain.add_argument(
        "--start-from", help="table of documents to fit the first version on"
    )
    add_command("recommend", _recommend, "model", "variants", "collection", "output")

    stream_subparsers = add_command("stream", _run_stream).add_subparsers(
        dest="job", required=True
    )
    for name, (job_cls, input_names) in STREAMS.items():
        job_parser = stream_subparsers.add_parser(
            name, help=_docstring_summary(job_cls)
        )
        _add_location_args(job_parser, "landing", *input_names, "output")
        job_parser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )
    return parser
