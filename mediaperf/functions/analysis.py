"""Build the thumbnail analysis struct from annotations and extract features from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediaperf.functions.labels import WORD_CHARACTER

# Placeholder for images with no detected text, and the number of colors kept per image.
NO_TEXT = "No text detected"
N_DOMINANT_COLORS = 3

CHANNELS = ("red", "green", "blue")


def array_size_or_zero(values: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def analysis_from_annotations() -> Column:
    """Build the ``analysis`` struct from a service response's annotation columns, treating null arrays as empty."""
    texts = F.col("text_annotations.description")
    colors = F.transform(
        F.slice(
            "image_properties_annotation.dominant_colors.colors.color",
            1,
            N_DOMINANT_COLORS,
        ),
        lambda color: F.struct(
            *(F.coalesce(color[name], F.lit(0.0)).alias(name) for name in CHANNELS)
        ),
    )
    return F.struct(
        F.coalesce("label_annotations.description", F.array()).alias("labels"),
        F.when(array_size_or_zero(texts) > 0, F.get(texts, 0))
        .otherwise(NO_TEXT)
        .alias("text"),
        array_size_or_zero(F.col("face_annotations")).alias("num_faces"),
        F.coalesce(colors, F.array()).alias("dominant_colors"),
    )


def overlay_text(text: Column) -> Column:
    """Return the image's overlay text, or an empty string if it is null or none was detected."""
    return F.when(text != NO_TEXT, text).otherwise("")


def overlay_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the overlay text."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(overlay_text(text)), F.lit(f"{WORD_CHARACTER}+"), 0
        )
    )


def rgb_channels(color: Column) -> list[Column]:
    return [color[name] for name in CHANNELS]


def primary_color(colors: Column | str) -> Column:
    """Return the first dominant color if all its channels are in [0, 255], otherwise null."""
    color = F.get(colors, 0)
    red_valid, green_valid, blue_valid = (
        channel.between(0, 255) for channel in rgb_channels(color)
    )
    return F.when(red_valid & green_valid & blue_valid, color)


def brightness(color: Column) -> Column:
    """Return the HSV value component of a color, from 0 to 1."""
    return F.greatest(*rgb_channels(color)) / 255


def saturation(color: Column) -> Column:
    """Return the HSV saturation of a color, from 0 to 1 (0 for black)."""
    max_channel = F.greatest(*rgb_channels(color))
    min_channel = F.least(*rgb_channels(color))
    return F.coalesce(F.try_divide(max_channel - min_channel, max_channel), F.lit(0.0))
