"""Queries that run the corpus operators with production settings on a directory of input tables.

Results contain counts and digests instead of full text, so runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.llm import packing
from mediaperf.llm.corpus import IDENTITY_COLUMNS, read_corpus_table
from mediaperf.llm.decontamination import find_contamination
from mediaperf.llm.html_text import extract_text
from mediaperf.llm.line_dedup import remove_boilerplate
from mediaperf.llm.lm_scoring import score_documents
from mediaperf.llm.quality_rules import classify_quality
from mediaperf.llm.secret_scan import NOVEL, PATTERNS, scan_secrets
from mediaperf.llm.simhash import near_duplicate_groups
from mediaperf.llm.substring_dedup import remove_repeated_phrases
from mediaperf.llm.suffix_dedup import remove_repeated_bytes
from mediaperf.session import spread


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word phrases that occur earlier in the corpus and summarize the result per document."""
    return remove_repeated_phrases(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus and with a unigram model."""
    return score_documents(_read_documents(spark, data_dir))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(spread(read_corpus_table(spark, data_dir, "pages"), "page_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest document id in its near-duplicate group."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs that share at least half of the item or 13 consecutive tokens."""
    matches = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return matches.withColumn("n_tiles", F.size("tiles").cast("long")).drop(
        *IDENTITY_COLUMNS, "tiles"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that repeat across many documents from the same source."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir))
    return cleaned.select("row.doc_id", "row.source", "n_lines", "n_removed", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.packing_manifest(_read_documents(spark, data_dir))


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoff calibrated for its language."""
    classified = classify_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "severity", "cutoff"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of secrets of each kind and their locations for each document."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != NOVEL)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(NOVEL),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
