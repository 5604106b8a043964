"""Date and time helpers. Timestamps are timezone-naive UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, month, substring, year

UNKNOWN_MONTH = "unknown"


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to a naive UTC datetime. Naive input is assumed to be UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def epoch_micros_to_date(microseconds: int) -> date:
    """Convert microseconds since the Unix epoch to a date."""
    return date(1970, 1, 1) + timedelta(microseconds=microseconds)


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def start_of_day(column: str) -> Column:
    """Convert a date column to a timestamp at midnight."""
    return col(column).cast("timestamp_ntz")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    day = col(day) if isinstance(day, str) else day
    return coalesce(substring(day.cast("string"), 1, 7), lit(UNKNOWN_MONTH))


def months_since(start_date: date, day: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``day``."""
    return (year(day) - start_date.year) * 12 + month(day) - start_date.month
