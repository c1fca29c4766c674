"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

ISO_INSTANT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def truncated_micros(timestamp: Column | str, unit_micros: int) -> Column:
    """Convert a timestamp to epoch microseconds, rounded down to a multiple of ``unit_micros``."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(truncated_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (truncated_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def iso_month(text: Column) -> Column:
    """Extract 'YYYY-MM' from a ``YYYY-MM-DDThh:mm:ssZ`` timestamp, returning null if it is invalid."""
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    return F.when(text.rlike(ISO_INSTANT) & is_valid_date, F.substring(text, 1, 7))
