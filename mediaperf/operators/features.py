"""Extract the label and features for the view count models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.analysis import (
    brightness,
    rgb_channels,
    array_size_or_zero,
    overlay_text,
    saturation,
)
from mediaperf.functions.labels import DEFAULT_LEXICON, Lexicon, sentiment_score
from mediaperf.functions.numbers import finite_decimal, per_view
from mediaperf.schemas import STATISTICS_SCHEMA
from mediaperf.sources.json_files import explode_upload_records

# The label column, and the five feature columns in feature vector order.
LABEL = "view_count"
FEATURES = (
    "sentiment_score",
    "like_count",
    "comment_count",
    "like_view_ratio",
    "comment_view_ratio",
)

COUNT_FIELDS = {
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
}
RATIO_NUMERATORS = {
    "like_view_ratio": "like_count",
    "comment_view_ratio": "comment_count",
}
ANALYSIS_FIELDS = (
    "analysis.labels",
    "analysis.text",
    "analysis.num_faces",
    "analysis.dominant_colors",
)
REQUIRED_FIELDS = ("_id", *COUNT_FIELDS.values(), *ANALYSIS_FIELDS)

FEATURE_SOURCE_SCHEMA = (
    f"id string, statistics {STATISTICS_SCHEMA}, analysis struct<labels: array<string>>"
)

MissingCountStrategy = Literal["zero", "drop"]


def parse_documents(
    documents: DataFrame,
    keep: Sequence[Column | str] = ("_id",),
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> DataFrame:
    """Select the ``keep`` columns, the three parsed counts (null if missing or invalid) and ``sentiment_score``."""
    counts = [
        finite_decimal(F.col(field).cast("string")).alias(name)
        for name, field in COUNT_FIELDS.items()
    ]
    return documents.select(
        *keep,
        *counts,
        sentiment_score("analysis.labels", lexicon).alias("sentiment_score"),
    )


def with_engagement_ratios(df: DataFrame) -> DataFrame:
    """Add likes per view and comments per view."""
    return df.withColumns(
        {
            name: per_view(F.col(count), F.col(LABEL))
            for name, count in RATIO_NUMERATORS.items()
        }
    )


def finalize_features(
    df: DataFrame, missing: MissingCountStrategy = "zero"
) -> DataFrame:
    """Fill null counts with 0 or drop their rows, then add the engagement ratios."""
    if missing == "zero":
        return with_engagement_ratios(
            df.withColumns(
                {name: F.coalesce(name, F.lit(0.0)) for name in COUNT_FIELDS}
            )
        )
    if missing == "drop":
        return with_engagement_ratios(df.dropna(subset=list(COUNT_FIELDS)))
    raise ValueError(f"missing must be 'zero' or 'drop', not {missing!r}")


def extract_features(
    documents: DataFrame,
    keep: Sequence[Column | str] = ("_id",),
    lexicon: Lexicon = DEFAULT_LEXICON,
    missing: MissingCountStrategy = "zero",
) -> DataFrame:
    """Extract the label and the five features from documents or enriched records, without a shuffle."""
    return finalize_features(parse_documents(documents, keep, lexicon), missing)


def extract_upload_features(uploads: DataFrame) -> DataFrame:
    """Extract the label and features from each uploaded record, along with its lineage columns and ``video_id``."""
    lineage = ("object_id", "record_index", "uploaded_at")
    records = explode_upload_records(uploads, FEATURE_SOURCE_SCHEMA).filter(
        F.col("record_json").isNotNull()
    )
    return extract_features(
        records.select(*lineage, "record.*"),
        keep=[*lineage, F.col("id").alias("video_id")],
    )


def thumbnail_feature_columns(lexicon: Lexicon = DEFAULT_LEXICON) -> dict[str, Column]:
    """Return the features derived only from ``analysis``, which are available before a video is published."""
    return {
        "sentiment_score": sentiment_score("analysis.labels", lexicon),
        "n_labels": array_size_or_zero(F.col("analysis.labels")),
        "num_faces": F.coalesce("analysis.num_faces", F.lit(0)),
        "text_length": F.length(overlay_text(F.col("analysis.text"))),
        "brightness": _mean_over_colors(brightness),
        "saturation": _mean_over_colors(saturation),
    }


def _mean_over_colors(metric: Callable[[Column], Column]) -> Column:
    """Average ``metric`` over the dominant colors that have all three channels, or return null if there are none."""
    return F.aggregate(
        F.filter(
            "analysis.dominant_colors",
            lambda color: sum(rgb_channels(color)).isNotNull(),
        ),
        F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n")),
        lambda acc, color: F.struct(
            (acc["total"] + metric(color)).alias("total"), (acc["n"] + 1).alias("n")
        ),
        lambda acc: F.try_divide(acc["total"], acc["n"]),
    )
