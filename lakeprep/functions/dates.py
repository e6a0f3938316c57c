"""Timestamp and date parsing. All functions use UTC regardless of the session time zone.

Unparseable input returns null instead of raising, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    timestamp_micros,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from lakeprep.functions.columns import matches

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET_PATTERN})"
)
_ISO_TIMESTAMP_PATTERN = rf"\d{{4}}(?:-\d\d){{0,2}}|{_DATE_PATTERN}[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?({_OFFSET_PATTERN})?"
_UTC_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:\+00:00|Z|)"
)
_TIMESTAMP_TEMPLATE = "0000-01-01T00:00:00"

# Epoch seconds at the start of year 1 (inclusive) and year 10000 (exclusive).
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_800)


def parse_iso_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp.

    Surrounding spaces are trimmed and a missing offset means UTC. Partial values such as ``2025``
    or ``2025-01-14T09:30`` resolve to the start of the period. The format is validated first,
    because Spark would also accept ``10:00:00`` and assign it today's date.
    """
    text = trim(value)
    offset = regexp_extract(text, rf"\A(?:{_ISO_TIMESTAMP_PATTERN})\z", 1)
    local_part = left(text, length(text) - length(offset))
    padding = substr(lit(_TIMESTAMP_TEMPLATE), length(local_part) + 1)
    padded = concat(local_part, padding, when(offset == "", "Z").otherwise(offset))
    normalized = when(matches(text, _FULL_TIMESTAMP_PATTERN), text).when(
        matches(text, _ISO_TIMESTAMP_PATTERN), padded
    )
    return try_to_timestamp(normalized)


def to_time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket for ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(to_time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def parse_iso_date(value: Column) -> Column:
    """Parse an ISO 8601 string as a UTC date, with a fast path for the common case of UTC input."""
    return when(
        matches(value, _UTC_TIMESTAMP_PATTERN), _parse_date_prefix(value)
    ).otherwise(to_utc_date(parse_iso_timestamp(value)))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    in_range = (seconds >= _EPOCH_RANGE[0]) & (seconds < _EPOCH_RANGE[1])
    return when(
        in_range, date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
    )


def parse_year_date(value: Column) -> Column:
    """Parse a four-digit year as January 1, or extract a datetime's date ignoring its offset.

    Any other input returns null.
    """
    text = value.cast("string")
    year_start = concat(text, lit("-01-01"))
    return _parse_date_prefix(
        when(matches(text, r"\d{4}"), year_start).when(
            text.rlike(rf"\A{_DATE_PATTERN}[T ]"), text
        )
    )


def parse_fallback_date(value: Column) -> Column:
    """Parse a date from epoch seconds, epoch milliseconds or an mm/dd/yyyy string."""
    text = trim(value.cast("string"))
    iso_date = regexp_replace(text, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
    return (
        when(matches(text, r"\d{10}"), epoch_to_date(text.cast("long")))
        .when(matches(text, r"\d{13}"), epoch_to_date(text.cast("long") / 1000))
        .when(matches(text, r"\d\d/\d\d/\d{4}"), _parse_date_prefix(iso_date))
    )


def week_start(date: Column) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(date, "week")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def _parse_date_prefix(text: Column) -> Column:
    return substring(text, 1, len("yyyy-mm-dd")).try_cast("date")
