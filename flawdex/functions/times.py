"""Date and time helpers. Values are timezone-naive UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    replace,
    substring,
    timestamp_add,
    trunc,
    when,
)

from flawdex.functions.columns import (
    ColumnOrName,
    as_column,
    integer_divide,
    full_match,
)

TimestampLike = datetime | date | str

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FEED_TIME_PATTERN = _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}Z"
_MINUTE_LENGTH = len("2021-03-05T10:15")


def feed_time(text: ColumnOrName) -> Column:
    """The minute that text like ``2021-03-05T10:15Z`` names; null for any other text."""
    minute = substring(text, 1, _MINUTE_LENGTH)
    return when(full_match(text, _FEED_TIME_PATTERN), minute.try_cast("timestamp_ntz"))


def format_feed_time(timestamp: ColumnOrName) -> Column:
    """The timestamp's minute, spelled like ``2021-03-05T10:15Z``."""
    minute = substring(as_column(timestamp).cast("string"), 1, _MINUTE_LENGTH)
    return concat(replace(minute, lit(" "), lit("T")), lit("Z"))


def parse_day_start(text: ColumnOrName) -> Column:
    """Parse a date such as ``2020-01-31`` to a midnight timestamp, or null if it is invalid."""
    return when(
        full_match(text, _DATE_PATTERN), as_column(text).try_cast("timestamp_ntz")
    )


def to_datetime(value: TimestampLike) -> datetime:
    """Convert to a naive UTC datetime. Strings must be ISO 8601, and dates map to midnight."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal that supports Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{to_datetime(value).isoformat()}'")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(day_of(timestamp), "month")


def hour_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return integer_divide((as_column(end) - as_column(start)).cast("bigint"), 60)
