"""Build the feature table from nested documents or from the flat metadata and vision tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mediaperf.functions.json_text import string_array
from mediaperf.functions.labels import DEFAULT_LEXICON, Lexicon, sentiment_score
from mediaperf.functions.numbers import finite_decimal
from mediaperf.models.scaling import Scaling
from mediaperf.operators.features import (
    COUNT_FIELDS,
    FEATURES,
    LABEL,
    REQUIRED_FIELDS,
    MissingCountStrategy,
    finalize_features,
    extract_features,
    parse_documents,
    with_engagement_ratios,
)
from mediaperf.schemas import require_fields
from mediaperf.sources.stored import StoredTable

log = logging.getLogger(__name__)


class FeatureBuildResult(NamedTuple):
    """The output table, the input row count, and the missing-value count per column before imputation."""

    table: StoredTable
    n_rows: int
    n_missing: dict[str, int]


def build_feature_table(
    documents: DataFrame,
    output: str,
    lexicon: Lexicon = DEFAULT_LEXICON,
    missing: MissingCountStrategy = "zero",
    keep: Sequence[Column | str] = ("_id",),
) -> FeatureBuildResult:
    """Overwrite the ``features`` table under ``output`` with each document's features, without a shuffle."""
    require_fields(documents, REQUIRED_FIELDS)
    return _write_features(parse_documents(documents, keep, lexicon), output, missing)


def build_flat_feature_table(
    metadata: DataFrame,
    vision: DataFrame,
    output: str,
    lexicon: Lexicon = DEFAULT_LEXICON,
    missing: MissingCountStrategy = "zero",
) -> FeatureBuildResult:
    """Write features for the ids present in both the metadata and vision tables.

    Each table is projected to numeric columns first, and deduplication and the join share one shuffle on ``_id``.
    """
    counts = metadata.select(
        "_id", *(finite_decimal(F.col(name)).alias(name) for name in COUNT_FIELDS)
    )
    scores = vision.select(
        "_id",
        sentiment_score(string_array(F.col("labels_json")), lexicon).alias(
            "sentiment_score"
        ),
    )
    return _write_features(
        counts.dropDuplicates(["_id"]).join(scores.dropDuplicates(["_id"]), "_id"),
        output,
        missing,
    )


def build_complete_vectors(documents: DataFrame) -> DataFrame:
    """Return the label and feature vector for documents whose three counts are all valid."""
    return extract_features(documents, missing="drop").select(
        "_id", LABEL, F.array(*FEATURES).alias("features")
    )


def find_incomplete_documents(documents: DataFrame) -> DataFrame:
    """Return the ids of documents with missing or invalid counts, and the names of those counts."""
    missing_fields = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in COUNT_FIELDS))
    )
    return (
        parse_documents(documents)
        .select("_id", missing_fields.alias("lacking"))
        .filter(F.size("lacking") > 0)
    )


def standardize_features(documents: DataFrame, output: str) -> DataFrame:
    """Standardize each feature over all documents and save the scaling parameters for later scoring."""
    features = extract_features(documents)
    scaling = Scaling.fit(features)
    scaling.save(documents.sparkSession, output)
    return scaling.stage().transform(features).select("_id", *scaling.output_columns)


def _write_features(
    parsed: DataFrame, output: str, missing: MissingCountStrategy
) -> FeatureBuildResult:
    columns = (LABEL, *FEATURES)
    observation = Observation()
    observed = with_engagement_ratios(parsed).observe(
        observation,
        F.count("*").alias("n_rows"),
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns),
    )
    table = StoredTable(parsed.sparkSession, f"{output}/features").publish(
        finalize_features(observed, missing)
    )
    counts = observation.get
    result = FeatureBuildResult(
        table, counts.get("n_rows", 0), {name: counts.get(name, 0) for name in columns}
    )
    log.info(
        "Built features of %d rows; missing before filling: %s",
        result.n_rows,
        result.n_missing,
    )
    return result
