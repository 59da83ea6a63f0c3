"""Parsers for string columns. Malformed input returns null instead of raising.

Spark's built-in casts are too permissive for vendor data: they parse ``"5d"`` as a number,
``"2024"`` as a date and ``"10:30"`` as a time today. Those casts are therefore guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity|nan)\s*$"
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?| UTC)"

# Valid timestamp range in epoch seconds, from the start of year 1 to the end of year 9999.
_CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)

MILLIS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def number(text: Column) -> Column:
    """Parse a double, allowing surrounding whitespace and scientific notation."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def grouped_number(text: Column) -> Column:
    """Parse a double, allowing surrounding whitespace and thousands separators."""
    return number(F.translate(strip(text), ",", ""))


def integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return text.try_cast("long")


def iso_date(text: Column) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(f"^{_DATE}$"), text.try_cast("date"))


def iso_instant(text: Column, *, zone_required: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to the session time zone (UTC)."""
    zone_pattern = _ZONE if zone_required else f"{_ZONE}?"
    # Spark only parses a time zone after the seconds field, so add seconds when they are missing.
    with_seconds = F.concat(text.substr(1, 16), F.lit(":00"), F.substr(text, F.lit(17)))
    return F.when(
        text.rlike(f"^{_DATE}[T ]{_TIME_OF_DAY}{zone_pattern}$"),
        F.when(text.substr(17, 1) == ":", text)
        .otherwise(with_seconds)
        .try_cast("timestamp"),
    )


def epoch_to_timestamp(epoch: Column, units_per_second: Column | int = 1) -> Column:
    """Convert a Unix epoch value to a timestamp, or null if it is outside years 1 to 9999."""
    micros_per_unit = (F.lit(MICROS_PER_SECOND) / units_per_second).cast("long")
    return F.when(
        (epoch / units_per_second).between(*_CALENDAR_SECONDS),
        F.timestamp_micros(F.try_multiply(epoch, micros_per_unit).try_cast("long")),
    )
