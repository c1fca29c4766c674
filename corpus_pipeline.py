"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from mediaperf.llm.corpus import read_corpus_table
from mediaperf.llm.decontamination import drop_contaminated
from mediaperf.llm.line_dedup import without_boilerplate
from mediaperf.llm.packing import packing_manifest
from mediaperf.llm.quality_rules import drop_low_quality
from mediaperf.llm.simhash import drop_near_duplicates
from mediaperf.session import build_session, new_run_dir, spread
from mediaperf.sources.file_system import exists, has_success_marker


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return drop_low_quality(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "labels")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. No rows are dropped; null text stays null."""
    return without_boilerplate(spread(docs, "doc_id"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster.

    Exact duplicates belong to the same cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(spread(docs, "doc_id"), shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(
        spread(docs, "doc_id"), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text counts as one EOS token."""
    return packing_manifest(spread(docs, "doc_id"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table, which may be empty.

    Each stage is checkpointed as Parquet in a new directory under ``output`` (shared storage by default)
    and read back, so losing an executor never recomputes earlier stages. With ``resume``, an interrupted
    run continues after its last completed stage; the input must not have changed since that run.
    """
    output = output or new_run_dir(spark, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_path = (
            _resolve_output_path(spark, f"{output}/{stage_name}")
            if resume
            else f"{output}/{stage_name}"
        )
        if not (resume and has_success_marker(spark, stage_path)):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _resolve_output_path(spark: SparkSession, folder: str) -> str:
    """Return the first candidate path that has a success marker or does not exist yet.

    Partial output is left in place, and each retry gets a numeric suffix, e.g. ``packing.2``.
    """
    candidate_paths = (
        f"{folder}.{attempt}" if attempt > 1 else folder for attempt in count(1)
    )
    return next(
        path
        for path in candidate_paths
        if has_success_marker(spark, path) or not exists(spark, path)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output, arguments.resume)
