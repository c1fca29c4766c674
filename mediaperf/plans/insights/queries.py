"""Thumbnail performance reports built from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.plans.insights import appearance, channels, engagement, labels, sentiment
from mediaperf.session import new_run_dir
from mediaperf.sources.tables import read_table


def label_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which thumbnail labels are associated with high or low views.

    Returns one row per label with the mean and median views of its documents. A lift of 2 means twice the
    mean of all documents with a valid view count.
    """
    return labels.label_lift(_read_documents(spark, data_dir))


def label_lift_within_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's effect on views, controlling for channel size.

    Documents with the label are compared only with the same channel's documents without it. ``view_factor``
    is the weighted geometric mean of the per-channel ratios.
    """
    return labels.compute_label_lift_within_channel(_read_documents(spark, data_dir))


def top_labels_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-performing labels in each video category.

    Label performance varies by category. Labels are ranked by mean views and need at least five documents
    in the category, which limits the influence of a single viral video.
    """
    return labels.get_top_labels_per_category(_read_documents(spark, data_dir))


def overlay_word_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which thumbnail overlay words are associated with high or low views.

    Returns one row per word found on at least five thumbnails. The lift baseline is thumbnails with any
    text, which separates the effect of the word from that of having text.
    """
    return labels.compute_overlay_word_lift(_read_documents(spark, data_dir))


def learned_label_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store per-label weights, and return them as view multipliers.

    This is an alternative to the hand-written sentiment lexicon. Labels with at least five documents are
    fitted jointly by ridge regression to control for co-occurring labels.
    """
    weights = labels.learn_label_weights(
        _read_documents(spark, data_dir), output or new_run_dir(spark, "label-weights")
    )
    return (
        weights.read()
        .dropna(subset="label")
        .select("label", "n_docs", F.exp("weight").alias("view_factor"))
    )


def sentiment_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether views differ between high, neutral and low sentiment thumbnails.

    Returns one row per pair of groups with Welch's t-test and the group sizes, means and variances.
    """
    return sentiment.compare_sentiment_groups(_read_documents(spark, data_dir))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sentiment group's share of documents and mean views by month.

    Older videos have had longer to accumulate views, so groups are best compared within a publication month.
    """
    return sentiment.compute_monthly_trend(_read_documents(spark, data_dir))


def face_text_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views by thumbnail face count and overlay text.

    Returns one row per face count and text group, where 'all' marks a subtotal. The lift baseline is all
    documents with a valid view count.
    """
    return appearance.summarize_views_by_faces_and_text(
        _read_documents(spark, data_dir)
    )


def color_vibrancy_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views by the saturation and brightness of the dominant color.

    This checks the common advice to use vivid colors. Each row combines one of four saturation buckets with
    one of four brightness buckets.
    """
    return appearance.summarize_views_by_vibrancy(_read_documents(spark, data_dir))


def color_theme_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each thumbnail to one of eight color themes and store the cluster centers.

    The themes are k-means clusters of the dominant color and give teams visual styles to A/B test.
    """
    return appearance.color_themes(
        _read_documents(spark, data_dir), output or new_run_dir(spark, "color-themes")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each model feature and views.

    A few viral videos dominate Pearson's coefficient; Spearman's better reflects typical videos.
    """
    return engagement.compute_feature_correlations(_read_documents(spark, data_dir))


def engagement_ratio_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views by like ratio decile and by comment ratio decile.

    This reveals nonlinear relationships that a correlation misses. Documents with a missing count are
    excluded.
    """
    return engagement.compute_ratio_deciles(_read_documents(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view count quantiles for each video category.

    Use them to benchmark a video against its category. The quantiles are approximate, but are always
    observed values.
    """
    return engagement.compute_view_quantiles(_read_documents(spark, data_dir))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's reach, engagement and thumbnail sentiment.

    This is an overview for content library owners. Videos are deduplicated to their latest document.
    """
    return channels.build_channel_scorecard(_read_documents(spark, data_dir))


def redesign_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the videos whose thumbnails should be redesigned first.

    Returns one row per video with negative sentiment and fewer views than its channel's median. Rank 1 is
    the worst performer in each channel.
    """
    return channels.find_redesign_candidates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_docs")
