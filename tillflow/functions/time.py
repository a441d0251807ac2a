"""Column expressions for event time.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. To stay independent of the session time zone,
this module avoids ``date_trunc`` and direct casts between ``timestamp_ntz`` and ``timestamp_ltz``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import TIME

# ISO-8601 with a T or space separator. Trailing fields are optional; a zone offset requires seconds.
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,6})?"
ISO_WITHOUT_ZONE = (
    rf"^ *\d{{4}}(?:-\d\d(?:-\d\d(?:[T ]\d\d(?::\d\d(?:{_SECONDS_PATTERN})?)?)?)?)? *\z"
)
ISO_WITH_ZONE = (
    rf"^ *\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d{_SECONDS_PATTERN}(?:Z|[+-]\d\d:\d\d) *\z"
)

# Timestamp format used by the event feed.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a UTC timestamp literal."""
    return F.lit(value and value.isoformat()).cast(TIME)


def duration(**kwargs: float) -> Column:
    """Build an interval literal from ``timedelta`` keyword arguments."""
    return F.lit(timedelta(**kwargs))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, returning null if it is malformed or out of range.

    The patterns reject ambiguous input that a plain cast would accept, such as a time without a date.
    """
    return F.when(text.rlike(ISO_WITHOUT_ZONE), text.try_cast(TIME)).when(
        text.rlike(ISO_WITH_ZONE), to_utc_ntz(text.try_cast("timestamp_ltz"))
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), time_literal(EPOCH))


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the only type that watermarks accept."""
    return F.timestamp_seconds(seconds_between(time_literal(EPOCH), timestamp))


@cache
def utc_now() -> Column:
    """Return the UTC start time of the current query or micro-batch."""
    return to_utc_ntz(F.current_timestamp())


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def in_time_range(column: str, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is between ``start`` (exclusive) and ``end`` (inclusive)."""
    return (F.col(column) > time_literal(start)) & (F.col(column) <= time_literal(end))


def truncate_to_date(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(truncate_to_date(column), "week")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.timestamp_add("HOUR", F.hour(column), truncate_to_date(column).cast(TIME))


def truncate_to_minute(column: str) -> Column:
    """Truncate a timestamp to the start of the minute."""
    minute_of_day = F.hour(column) * 60 + F.minute(column)
    return F.timestamp_add("MINUTE", minute_of_day, truncate_to_date(column).cast(TIME))
