"""Data quality checks for missing or malformed inputs, run before imputation masks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.functions.json_text import string_array
from mediaperf.functions.labels import sentiment_score
from mediaperf.functions.numbers import (
    INFINITY,
    finite_decimal,
    ieee_number,
    matches_pattern,
)
from mediaperf.operators.features import (
    COUNT_FIELDS,
    FEATURES,
    LABEL,
    with_engagement_ratios,
)
from mediaperf.operators.quality import count_invalid_values


def audit_count_strings(metadata: DataFrame) -> DataFrame:
    """Summarize each string-typed count column by value class, such as 'positive' or 'malformed'."""
    text, number = F.col("text"), F.col("number")
    value_class = (
        F.when(number > 0, "positive")
        .when(number == 0, "zero")
        .when(number < 0, "negative")
        .when(text.isNull(), "null")
        .when(matches_pattern(text, "(?i:nan|none)?"), "placeholder")
        .when(matches_pattern(text, INFINITY), "infinite")
        .otherwise("malformed")
    )
    return (
        metadata.select("_id", *COUNT_FIELDS)
        .distinct()
        .unpivot([], list(COUNT_FIELDS), "column_name", "text")
        .withColumn("number", finite_decimal(text))
        .groupBy("column_name", value_class.alias("value_class"))
        .agg(F.count("*").alias("n_docs"), F.min(text).alias("example"))
        .withColumn(
            "doc_share",
            F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("column_name")),
        )
        .select("column_name", "value_class", "n_docs", "doc_share", "example")
    )


def null_matrix(documents: DataFrame) -> DataFrame:
    """Flag which of the seven analysis inputs are missing from each document."""
    inputs = {
        "no_views": finite_decimal(F.col("statistics.viewCount")),
        "no_likes": finite_decimal(F.col("statistics.likeCount")),
        "no_comments": finite_decimal(F.col("statistics.commentCount")),
        "no_labels": F.col("analysis.labels"),
        "no_text": F.col("analysis.text"),
        "no_faces": F.col("analysis.num_faces"),
        "no_colors": F.col("analysis.dominant_colors"),
    }
    return documents.select(
        "_id", *(value.isNull().alias(flag) for flag, value in inputs.items())
    )


def count_missing_patterns(matrix: DataFrame) -> DataFrame:
    """Count the documents with each combination of flags in a null matrix."""
    patterns = matrix.groupBy(*matrix.drop("_id").columns).agg(
        F.count("*").alias("n_docs")
    )
    return patterns.withColumn(
        "doc_share", F.col("n_docs") / patterns.agg(F.sum("n_docs")).scalar()
    )


def check_flat_feature_quality(metadata: DataFrame, vision: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values in the label and each feature, using the uncleaned flat tables."""
    counts = metadata.select(
        "_id", *(ieee_number(F.col(name)).alias(name) for name in COUNT_FIELDS)
    )
    scores = vision.select(
        "_id",
        sentiment_score(string_array(F.col("labels_json"))).alias("sentiment_score"),
    )
    joined = counts.dropDuplicates(["_id"]).join(scores.dropDuplicates(["_id"]), "_id")
    return count_invalid_values(with_engagement_ratios(joined), (LABEL, *FEATURES))
