"""Reports on how a thumbnail's faces, text and colors relate to view counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaperf.functions.analysis import CHANNELS, NO_TEXT, rgb_channels, primary_color
from mediaperf.models.clustering import fit_color_centers, nearest_center
from mediaperf.operators.documents import filter_valid_views
from mediaperf.session import create_local_dataframe
from mediaperf.sources.stored import StoredTable

N_BANDS = 4


def summarize_views_by_faces_and_text(documents: DataFrame) -> DataFrame:
    """Summarize views by face count and presence of text, with subtotals labeled 'all'."""
    faces = F.col("analysis.num_faces")
    text = F.col("analysis.text")
    groups = {
        "face_group": F.when(faces >= 3, "3+")
        .when(faces >= 0, faces.cast("string"))
        .otherwise("unknown"),
        "text_group": F.when(text.isNull(), "unknown")
        .when(text.isin("", NO_TEXT), "none")
        .otherwise("text"),
    }
    group_totals = _aggregate_views(
        filter_valid_views(documents).withColumns(groups), *groups
    )
    with_subtotals = group_totals.cube(*groups).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("views").alias("views")
    )
    return _with_mean_and_lift(
        with_subtotals.filter(F.col("n_docs") > 0).fillna("all"), group_totals
    )


def summarize_views_by_vibrancy(documents: DataFrame) -> DataFrame:
    """Summarize views by the saturation and brightness of the thumbnail's primary color, in four bands each."""
    color = F.col("color")
    max_channel = F.greatest(*rgb_channels(color))
    min_channel = F.least(*rgb_channels(color))
    saturation_band = F.zeroifnull(
        F.floor(F.try_divide(N_BANDS * (max_channel - min_channel), max_channel))
    )
    bands = {
        "saturation_band": F.least(saturation_band, F.lit(N_BANDS - 1)).cast("int"),
        "brightness_band": F.floor(max_channel / (256 / N_BANDS)).cast("int"),
    }
    with_color = filter_valid_views(documents).withColumn(
        "color", primary_color("analysis.dominant_colors")
    )
    group_totals = _aggregate_views(
        with_color.filter(color.isNotNull()).withColumns(bands), *bands
    )
    return _with_mean_and_lift(group_totals, group_totals)


def color_themes(documents: DataFrame, output: str, n_themes: int = 8) -> DataFrame:
    """Cluster primary colors into themes, write the cluster centers, and assign each document to a theme."""
    spark = documents.sparkSession
    colors = documents.select(
        "_id", primary_color("analysis.dominant_colors").alias("color")
    ).dropna()
    colors = colors.select("_id", *(f"color.{channel}" for channel in CHANNELS))
    centers = fit_color_centers(colors, n_themes)
    themes = create_local_dataframe(
        spark,
        [(theme, *center) for theme, center in enumerate(centers)],
        "theme int, center_red double, center_green double, center_blue double",
    )
    StoredTable(spark, output).replace(themes.coalesce(1))
    # Safe to broadcast: the lookup table has only one row per theme.
    assigned = colors.withColumn("theme", nearest_center(centers)).join(
        F.broadcast(themes), "theme", "left"
    )
    return assigned.select(*colors.columns, *themes.columns)


def _aggregate_views(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_docs"), F.sum("views").alias("views")
    )


def _with_mean_and_lift(summary: DataFrame, group_totals: DataFrame) -> DataFrame:
    """Replace total views with mean views and lift over the overall mean.

    The overall mean comes from ``group_totals``, whose shuffle Spark reuses, so documents are scanned once.
    """
    overall_mean = group_totals.agg(F.sum("views") / F.sum("n_docs")).scalar()
    means = summary.withColumn("mean_views", F.col("views") / F.col("n_docs")).drop(
        "views"
    )
    return means.withColumn("lift", F.try_divide("mean_views", overall_mean))
