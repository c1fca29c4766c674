"""View performance by thumbnail label and overlay word.

Only documents with a valid view count are included, and each document is counted once per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.analysis import overlay_text, overlay_words
from mediaperf.functions.labels import WORD_CHARACTER, clean_labels
from mediaperf.models.ridge import fit_token_weights
from mediaperf.operators.documents import filter_valid_views, view_statistics, with_lift
from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import median_summary, top_k_per_group
from mediaperf.session import cached, create_local_dataframe
from mediaperf.sources.stored import StoredTable

MIN_DOCUMENTS = 5


def label_lift(documents: DataFrame) -> DataFrame:
    """Compute each label's mean views, exact median views and lift over the overall mean."""
    valid_docs = filter_valid_views(documents)
    summary = median_summary(
        valid_docs.select(_explode_labels(), "views"), ["label"], "views"
    )
    label_stats = summary.select(
        "label",
        F.col("n").alias("n_docs"),
        (F.col("total") / F.col("n")).alias("mean_views"),
        F.col("median").alias("median_views"),
    )
    return with_lift(label_stats, valid_docs)


def compute_label_lift_within_channel(documents: DataFrame) -> DataFrame:
    """Compute each label's view multiplier by comparing documents with and without it in the same channel."""
    valid_docs = (
        filter_valid_views(documents)
        .filter(F.col("snippet.channelId").isNotNull())
        .withColumns({"channel": F.col("snippet.channelId"), "y": F.log1p("views")})
    )
    channel_totals = valid_docs.groupBy("channel").agg(
        F.count("*").alias("n_all"), F.sum("y").alias("y_all")
    )
    label_totals = (
        valid_docs.select("channel", "y", _explode_labels())
        .groupBy("channel", "label")
        .agg(F.count("*").alias("n_with"), F.sum("y").alias("y_with"))
    )
    mean_log_diff = F.expr("y_with / n_with - (y_all - y_with) / (n_all - n_with)")
    return (
        lookup_join(label_totals, channel_totals, "channel")
        .filter(F.col("n_with") < F.col("n_all"))
        .groupBy("label")
        .agg(
            F.count("*").alias("n_channels"),
            F.sum("n_with").alias("n_docs"),
            F.exp(F.sum(F.col("n_with") * mean_log_diff) / F.sum("n_with")).alias(
                "view_factor"
            ),
        )
    )


def get_top_labels_per_category(
    documents: DataFrame, k: int = 10, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the top ``k`` labels by mean views in each category, with their lift over the category mean."""
    valid_docs = filter_valid_views(documents).withColumn(
        "category_id", F.col("snippet.categoryId")
    )
    label_stats = (
        valid_docs.select("category_id", "views", _explode_labels())
        .groupBy("category_id", "label")
        .agg(*view_statistics())
        .filter(F.col("n_docs") >= min_documents)
    )
    top_labels = top_k_per_group(
        label_stats,
        ["category_id"],
        [F.desc("mean_views"), F.desc("n_docs"), "label"],
        k,
        "label_rank",
    )
    category_means = valid_docs.groupBy("category_id").agg(
        F.avg("views").alias("category_mean")
    )
    return (
        lookup_join(top_labels, category_means, "category_id")
        .withColumn("lift", F.try_divide("mean_views", "category_mean"))
        .select("category_id", "label_rank", "label", "n_docs", "mean_views", "lift")
    )


def compute_overlay_word_lift(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Compute each overlay word's mean views and its lift over documents with at least one overlay word."""
    valid_docs = filter_valid_views(documents)
    text = F.col("analysis.text")
    word_stats = (
        valid_docs.select(F.explode(overlay_words(text)).alias("word"), "views")
        .groupBy("word")
        .agg(*view_statistics())
        .filter(F.col("n_docs") >= min_documents)
    )
    return with_lift(
        word_stats, valid_docs.filter(overlay_text(text).rlike(WORD_CHARACTER))
    )


def learn_label_weights(
    documents: DataFrame,
    output: str,
    penalty: float = 0.01,
    min_documents: int = MIN_DOCUMENTS,
) -> StoredTable:
    """Fit and store per-label ridge regression weights for ln(1 + views); the null-label row is the intercept."""
    spark = documents.sparkSession
    training_data = filter_valid_views(documents).select(
        F.coalesce(clean_labels("analysis.labels"), F.array()).alias("tokens"),
        F.log1p("views").alias("label"),
    )
    with cached(training_data):
        fit = fit_token_weights(training_data, penalty, min_documents)
    intercept = create_local_dataframe(
        spark,
        [(None, None, fit.intercept)],
        "label string, n_docs bigint, weight double",
    )
    return StoredTable(spark, output).replace(intercept.union(fit.weights))


def _explode_labels() -> Column:
    return F.explode(clean_labels("analysis.labels")).alias("label")
