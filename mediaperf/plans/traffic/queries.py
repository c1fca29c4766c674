"""Traffic reports built from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mediaperf.plans.traffic import labels, variants, winners
from mediaperf.session import new_run_dir
from mediaperf.sources.tables import read_tables


def sentiment_ab_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the click-through rates of each video's highest- and lowest-sentiment variants.

    A video's variants differ only in the thumbnail, so the comparison is causal. A ``z_value`` above about 2
    means the more positive variant performs significantly better.
    """
    return variants.run_sentiment_ab_tests(
        *read_tables(spark, data_dir, "thumbnail_variants", "engagement_events")
    )


def pooled_sentiment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of thumbnail sentiment on click-through rate, pooled across all tests.

    A ``ctr_ratio`` whose confidence interval lies above 1 favors more positive thumbnails. Returns one row
    per contrast, such as 'high-low', plus an 'all' row.
    """
    return variants.estimate_pooled_sentiment_effect(
        *read_tables(spark, data_dir, "thumbnail_variants", "engagement_events")
    )


def traffic_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check thumbnail tests for sample ratio mismatch.

    An uneven traffic split suggests an assignment or logging bug, which can bias the result. Returns one row
    per video with multiple variants and at least one impression.
    """
    return variants.check_sample_ratio_mismatch(
        *read_tables(spark, data_dir, "thumbnail_variants", "engagement_events")
    )


def pick_test_winners_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the decision for each variant: roll out, retire or keep testing.

    ``win_chance`` is the probability that a variant has the highest true click-through rate for its video.
    A variant that reaches 95% is rolled out and the video's other variants are retired; otherwise the test continues.
    """
    inputs = read_tables(spark, data_dir, "thumbnail_variants", "engagement_events")
    return winners.pick_winners(
        *inputs, output or new_run_dir(spark, "test-winners")
    ).read()


def variant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each thumbnail variant's clicks convert into watch time.

    Clickbait thumbnails have a high click-through rate but short watch times. Returns one row per variant,
    including variants with no traffic.
    """
    return variants.compute_variant_retention(
        *read_tables(spark, data_dir, "thumbnail_variants", "engagement_events")
    )


def label_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through rate and lift by label.

    Each event is attributed to the labels of the variant shown or, outside tests, to the labels of the
    video's latest document.
    """
    inputs = read_tables(
        spark, data_dir, "engagement_events", "thumbnail_variants", "video_docs"
    )
    return labels.label_click_through(*inputs)


def approx_label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers each label reached.

    Impressions overstate reach because of repeat viewers. Impression and video counts are exact; viewer
    counts are approximate, typically within 1%.
    """
    return labels.estimate_label_reach(
        *read_tables(spark, data_dir, "engagement_events", "video_docs")
    )
