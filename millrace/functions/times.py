"""Timestamp and date helpers. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    left,
    length,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

# Patterns for the components of an ISO 8601 string: date, optional time, optional UTC offset.
ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
ISO_ZONE = r"(?:Z|[+-]\d\d:\d\d)"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def parse_instant(text: Column, *, require_time: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. The time defaults to midnight and the zone to UTC.

    A plain cast would accept ``12:30`` as a time today and ``2026`` as 1 January of that year.
    """
    zoned_text = when(text.rlike(rf"{ISO_DATE}{ISO_TIME}{ISO_ZONE}\z"), text)
    zoned_text = zoned_text.when(
        text.rlike(rf"{ISO_DATE}{ISO_TIME}\z"), concat(text, lit("Z"))
    )
    if not require_time:
        zoned_text = zoned_text.when(
            text.rlike(rf"{ISO_DATE}\z"), concat(text, lit("T00:00:00Z"))
        )
    return coalesce(zoned_text.try_cast("timestamp"), _parse_with_large_offset(text))


def _parse_with_large_offset(text: Column) -> Column:
    """Parse timestamps with UTC offsets from 18:00 to 23:59, since Spark only supports offsets up to 18:00."""
    wall_clock = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return when(
        text.rlike(rf"{ISO_DATE}{ISO_TIME}[+-](?:1[89]|2[0-3]):[0-5]\d\z"),
        wall_clock - offset,
    )


def floor_instant(instant: Column, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def local_date(instant: Column, time_zone: str) -> Column:
    """Return the date of a timestamp in a named time zone, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def is_in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Check whether ``date_col`` is in ``dates``, using a range filter whenever the dates are contiguous."""
    if dates and len(set(dates)) == (max(dates) - min(dates)).days + 1:
        return date_col.between(min(dates), max(dates))
    return date_col.isin(list(dates))
