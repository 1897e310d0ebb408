"""Order date parsing and calendar features. The session time zone must be UTC."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    dayofweek,
    hour,
    left,
    length,
    lit,
    make_dt_interval,
    minute,
    month,
    pmod,
    quarter,
    right,
    substr,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

# Spark's cast rejects invalid dates and times, but accepts loose forms: "2024", "2024-1-5 7:3".
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?+)?+\z"
)
_OFFSET_LENGTH = len("+00:00")
_DATE_TIME_LENGTH = len("2024-01-01T00:00:00")


def _parse_iso_timestamp(text: Column, utc_offset: Column | None = None) -> Column:
    """Parse the local time, subtracting ``utc_offset`` if given and the text ends in an offset."""
    suffix = substr(text, lit(_DATE_TIME_LENGTH + 1))
    # Strip the offset and apply it manually, because Spark only supports offsets up to 18 hours.
    local_time = left(text, length(text) - _OFFSET_LENGTH).try_cast("timestamp")
    has_offset = suffix.contains("+") | suffix.contains("-")
    timestamp = when(
        has_offset, local_time if utc_offset is None else local_time - utc_offset
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN), timestamp.otherwise(text.try_cast("timestamp"))
    )


def utc_instant(text: Column) -> Column:
    """Parse an ISO-8601 date or date-time to a UTC timestamp, or null if it is invalid.

    The time defaults to midnight and the time zone to UTC.
    """
    return _parse_iso_timestamp(
        text, right(text, lit(_OFFSET_LENGTH)).try_cast("interval hour to minute")
    )


def wall_clock(text: Column) -> Column:
    """Parse the local time, ignoring any UTC offset; return null if it is invalid."""
    return _parse_iso_timestamp(text)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def is_weekend(timestamp: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5


def time_features(timestamp: Column) -> dict[str, Column]:
    """Derive calendar features for the batch path. Sunday is weekday 1; weeks are ISO weeks."""
    return {
        "order_year": year(timestamp),
        "order_month": month(timestamp),
        "order_day": dayofmonth(timestamp),
        "order_hour": hour(timestamp),
        "order_minute": minute(timestamp),
        "order_weekday": dayofweek(timestamp),
        "order_week": weekofyear(timestamp),
        "order_quarter": quarter(timestamp),
        "is_weekend": is_weekend(timestamp),
    }


def stream_time_features(text: Column, now: Column) -> dict[str, Column]:
    """Derive calendar features for the streaming path. Monday is weekday 0.

    Uses the local time in ``text``, falling back to ``now`` if it is missing or invalid.
    """
    timestamp = coalesce(wall_clock(text), now)
    return {
        "order_year": year(timestamp),
        "order_month": month(timestamp),
        "order_day": dayofmonth(timestamp),
        "order_hour": hour(timestamp),
        "order_weekday": weekday(timestamp),
        "is_weekend": is_weekend(timestamp),
    }


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the date of the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def period_start(timestamp: Column, period_seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned window of ``period_seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(period_seconds)))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and no time zone."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def date_key(timestamp: Column) -> Column:
    """Format a timestamp as zero-padded ``YYYY/MM/DD``."""
    return date_format(timestamp, "yyyy/MM/dd")


def format_batch_timestamp(timestamp: Column, fraction: bool = True) -> Column:
    """Format as ``YYYYmmdd_HHMMSS`` for sortable names, appending ``_ffffff`` if ``fraction``."""
    return date_format(
        timestamp, "yyyyMMdd_HHmmss_SSSSSS" if fraction else "yyyyMMdd_HHmmss"
    )


def backdate(timestamp: Column, days: Column, hours: Column, minutes: Column) -> Column:
    """Subtract the given days, hours and minutes from ``timestamp``."""
    return timestamp - make_dt_interval(days, hours, minutes)
