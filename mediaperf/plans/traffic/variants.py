"""A/B test analysis of each video's thumbnail variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.labels import score_group, sentiment_score
from mediaperf.functions.numbers import finite_non_negative
from mediaperf.operators.events import (
    count_of,
    deduplicate_events,
    aggregate_variant_traffic,
)
from mediaperf.operators.ordering import median_summary
from mediaperf.session import materialize

# Standard normal critical values for a 95% confidence interval and a 0.1% false positive rate.
_Z_95_CI = 1.96
_Z_SRM_THRESHOLD = 3.09


def run_sentiment_ab_tests(variants: DataFrame, events: DataFrame) -> DataFrame:
    """Run a two-proportion z-test between each video's highest- and lowest-sentiment variants."""
    high, low = F.col("high"), F.col("low")
    high_ctr = high["clicked"] / high["shown"]
    low_ctr = low["clicked"] / low["shown"]
    pooled_ctr = (high["clicked"] + low["clicked"]) / (high["shown"] + low["shown"])
    standard_error = F.sqrt(
        pooled_ctr * (1 - pooled_ctr) * (1 / high["shown"] + 1 / low["shown"])
    )
    return _get_high_low_sentiment_variants(variants, events).select(
        "video_id",
        high["variant_id"].alias("high_variant"),
        low["variant_id"].alias("low_variant"),
        high["shown"].alias("high_impressions"),
        low["shown"].alias("low_impressions"),
        high_ctr.alias("high_ctr"),
        low_ctr.alias("low_ctr"),
        F.when(
            (pooled_ctr > 0) & (pooled_ctr < 1),
            F.try_divide(high_ctr - low_ctr, standard_error),
        ).alias("z_value"),
    )


def estimate_pooled_sentiment_effect(
    variants: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate the CTR ratio of higher- to lower-sentiment variants, per contrast and overall ('all').

    Most individual tests are underpowered. The Mantel-Haenszel rate ratio pools them, stratifying by
    video so that video popularity does not confound the estimate. The 95% confidence interval uses
    the variance estimator of Greenland and Robins (1985).
    """
    high, low = F.col("high"), F.col("low")
    contrast = F.concat_ws("-", score_group(high["score"]), score_group(low["score"]))
    high_share = high["shown"] / (high["shown"] + low["shown"])
    numerator = F.sum(high["clicked"] * (1 - high_share))
    denominator = F.sum(low["clicked"] * high_share)
    variance_numerator = F.sum(
        (high["clicked"] + low["clicked"]) * high_share * (1 - high_share)
    )
    ctr_ratio = F.try_divide(numerator, denominator)
    error_factor = F.exp(
        _Z_95_CI * F.sqrt(F.try_divide(variance_numerator, numerator * denominator))
    )
    return (
        _get_high_low_sentiment_variants(variants, events)
        .withColumn("contrast", F.explode(F.array(contrast, F.lit("all"))))
        .groupBy("contrast")
        .agg(
            F.count("*").alias("n_tests"),
            F.sum(high["shown"] + low["shown"]).alias("n_impressions"),
            ctr_ratio.alias("ctr_ratio"),
            (ctr_ratio / error_factor).alias("ratio_low"),
            (ctr_ratio * error_factor).alias("ratio_high"),
        )
    )


def check_sample_ratio_mismatch(variants: DataFrame, events: DataFrame) -> DataFrame:
    """Flag running tests with an uneven split of impressions across variants, which makes their results unreliable.

    ``is_uneven`` compares the chi-square statistic with its 99.9% critical value (Wilson-Hilferty approximation).
    """
    impressions = F.zeroifnull("n_impressions")
    n_impressions = F.col("n_impressions")
    n_variants = F.col("n_variants")
    tests = (
        variants.join(
            aggregate_variant_traffic(
                events.filter(F.col("event_type") == "impression")
            ),
            "variant_id",
            "left",
        )
        .groupBy("video_id")
        .agg(
            F.count("*").alias("n_variants"),
            F.sum(impressions).alias("n_impressions"),
            F.try_divide(F.max(impressions), F.sum(impressions)).alias("top_share"),
            F.try_divide(
                F.count("*") * F.var_pop(impressions), F.avg(impressions)
            ).alias("chi_square"),
        )
        .filter((n_variants > 1) & (n_impressions > 0))
    )
    variance = 2 / (9 * (n_variants - 1))
    critical_value = (n_variants - 1) * (
        1 - variance + _Z_SRM_THRESHOLD * F.sqrt(variance)
    ) ** 3
    return tests.withColumn("is_uneven", F.col("chi_square") > critical_value)


def compute_variant_retention(variants: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each variant's click-through rate, exact median watch time and watch time per impression."""
    event_types = ("impression", "click", "view")
    count_cols = [f"n_{event_type}s" for event_type in event_types]
    watch_time = F.when(
        F.col("event_type") == "view", finite_non_negative(F.col("watch_seconds"))
    ).alias("watch")
    counts_by_watch_time = materialize(
        deduplicate_events(
            events.filter(F.col("variant_id").isNotNull()),
            event_types,
            "variant_id",
            watch_time,
        )
        .groupBy("variant_id", "watch")
        .agg(*map(count_of, event_types))
    )
    traffic = counts_by_watch_time.groupBy("variant_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    watch_stats = median_summary(
        counts_by_watch_time.dropna(subset="watch"), ["variant_id"], "watch", "n_views"
    )
    return (
        variants.select("variant_id", "video_id")
        .join(traffic, "variant_id", "left")
        .join(watch_stats, "variant_id", "left")
        .fillna(0, [*count_cols, "total"])
        .select(
            "variant_id",
            "video_id",
            *count_cols,
            F.try_divide("n_clicks", "n_impressions").alias("ctr"),
            F.col("median").alias("median_watch"),
            F.try_divide("total", "n_impressions").alias("watch_per_impression"),
        )
    )


def _get_high_low_sentiment_variants(
    variants: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the ``high`` and ``low`` variants and their traffic per video whose served variants differ in sentiment."""
    scored_variants = variants.filter(F.col("analysis.labels").isNotNull()).select(
        "video_id", "variant_id", sentiment_score("analysis.labels").alias("score")
    )
    arm = F.struct(
        "score",
        "variant_id",
        F.col("n_impressions").alias("shown"),
        F.col("n_clicks").alias("clicked"),
    )
    return (
        scored_variants.join(
            aggregate_variant_traffic(events).filter(F.col("n_impressions") > 0),
            "variant_id",
        )
        .groupBy("video_id")
        .agg(
            F.min_by(arm, F.struct(-F.col("score"), "variant_id")).alias("high"),
            F.min(arm).alias("low"),
        )
        .filter(F.col("high.score") > F.col("low.score"))
    )
