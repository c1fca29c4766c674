"""Parse counts stored as strings and compute ratios between them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast is too permissive: it also accepts '12d', hexadecimal floats and tab-padded text.
DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
INFINITY = r"(?i:[+-]?inf(?:inity)?)"
NOT_A_NUMBER = r"(?i:nan)"

# Strings that represent missing values in pandas exports.
NULL_PLACEHOLDERS = ("nan", "None")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a pattern, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN fails too, because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_decimal(text: Column) -> Column:
    """Parse ASCII decimal notation as a finite double, returning null for anything else."""
    number = text.try_cast("double")
    return F.when(matches_pattern(text, DECIMAL) & is_finite(number), number)


def ieee_number(text: Column) -> Column:
    """Parse like ``finite_decimal``, but also accept NaN and infinities."""
    return F.when(
        matches_pattern(text, f"{DECIMAL}|{INFINITY}|{NOT_A_NUMBER}"),
        text.try_cast("double"),
    )


def finite_non_negative(number: Column) -> Column:
    """Return the number if it is finite and non-negative (a valid count or duration), otherwise null."""
    return F.when((number >= 0) & (number < math.inf), number)


def per_view(count: Column, views: Column) -> Column:
    """Return the engagement ratio ``count / views``, or 0 unless ``views`` is positive."""
    return F.when(views > 0, F.try_divide(count, views)).otherwise(0.0)


def placeholder_to_null(text: Column) -> Column:
    """Replace exported missing-value placeholders with null."""
    return F.when(~text.isin(*NULL_PLACEHOLDERS), text)
