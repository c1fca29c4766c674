"""View count distributions and correlations with likes, comments and engagement ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.metrics import correlation
from mediaperf.operators.documents import filter_valid_views
from mediaperf.operators.features import (
    FEATURES,
    LABEL,
    RATIO_NUMERATORS,
    extract_features,
    parse_documents,
)
from mediaperf.operators.joins import lookup_join
from mediaperf.operators.ordering import with_cumulative_counts, with_decile
from mediaperf.operators.quality import aggregate_per_column
from mediaperf.session import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_feature_correlations(documents: DataFrame) -> DataFrame:
    """Compute each feature's Pearson and exact Spearman correlation with views."""
    features = materialize(extract_features(documents, keep=[]))
    pearson = aggregate_per_column(
        features,
        FEATURES,
        "feature",
        lambda x: [
            F.count("*").alias("n_docs"),
            correlation(x, LABEL).alias("pearson"),
        ],
    )
    return pearson.join(_compute_rank_correlations(features), "feature", "left")


def compute_ratio_deciles(documents: DataFrame) -> DataFrame:
    """Summarize views by decile of each engagement ratio. Missing counts are excluded, not imputed."""
    numerators = [
        F.col(count).alias(ratio) for ratio, count in RATIO_NUMERATORS.items()
    ]
    ratios = (
        parse_documents(documents)
        .unpivot(LABEL, numerators, "ratio_name", "numerator")
        .filter((F.col(LABEL) > 0) & (F.col("numerator") >= 0))
        .groupBy("ratio_name", (F.col("numerator") / F.col(LABEL)).alias("ratio"))
        .agg(
            F.count("*").alias("n"),
            F.sum(LABEL).alias("views"),
            F.sum("numerator").alias("numerator"),
        )
    )
    return (
        with_decile(ratios, ["ratio_name"], "ratio", "n")
        .groupBy("ratio_name", "decile")
        .agg(
            F.sum("n").alias("n_docs"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
            (F.sum("views") / F.sum("n")).alias("mean_views"),
            (F.sum("numerator") / F.sum("views")).alias("pooled_ratio"),
        )
    )


def compute_view_quantiles(documents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate view quantiles per category, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("views", list(QUANTILES.values()), accuracy)
    return (
        filter_valid_views(documents)
        .groupBy(F.col("snippet.categoryId").alias("category_id"))
        .agg(
            F.count("*").alias("n_docs"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _compute_rank_correlations(features: DataFrame) -> DataFrame:
    """Compute each feature's Spearman correlation with views.

    Only distinct values are ranked. Ranks are centered, so a constant column has all-zero ranks and yields null.
    """
    value_counts = (
        features.unpivot([], [LABEL, *FEATURES], "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    ranks = with_cumulative_counts(
        value_counts, ["feature"], ["value"], "count"
    ).select(
        "feature", "value", F.expr("n_before + (`count` - n_group) / 2").alias("x")
    )
    view_ranks = ranks.filter(F.col("feature") == LABEL).select(
        F.col("value").alias(LABEL), F.col("x").alias("y")
    )
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    rank_sums = (
        lookup_join(features, view_ranks, LABEL)
        .unpivot("y", list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))
    )
    spearman = F.try_divide(F.sum(x * y), F.sqrt(F.sum(n * x * x) * F.sum("yy")))
    return (
        rank_sums.join(ranks, ["feature", "value"])
        .groupBy("feature")
        .agg(spearman.alias("spearman"))
    )
