"""Schema, field parsers, and live and archived sources for the earthquake feed.

A download is a snapshot of one day's events at fetch time. The feed revises its data, so
a day may have several downloads, distinguished by ``fetched_at``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sort_array

from millrace.functions.numbers import parse_double, parse_int
from millrace.functions.text import null_if_empty, trimmed
from millrace.functions.times import is_in_dates, days_between, parse_instant, utc_date
from millrace.sources.csv_files import read_dated_csv
from millrace.sources.datasets import from_records
from millrace.sources.feed import resolve_daily_paths

# The feed's CSV header.
HEADER = tuple(
    """time latitude longitude depth mag magType nst gap dmin rms net id updated place type
    horizontalError depthError magError magNst status locationSource magSource""".split()
)
FIELDS = tuple(name.lower() for name in HEADER)

# Parsers for the non-string fields.
PARSERS = {
    **dict.fromkeys(["time", "updated"], parse_instant),
    **dict.fromkeys(["nst", "magnst"], parse_int),
    **dict.fromkeys(
        ["latitude", "longitude", "depth", "mag", "gap", "dmin", "rms"], parse_double
    ),
    **dict.fromkeys(["horizontalerror", "deptherror", "magerror"], parse_double),
}


def parse_field(field: str) -> Column:
    """Parse a field to its target type; unparseable values become null."""
    return PARSERS[field](trimmed(col(field))) if field in PARSERS else col(field)


def event_date() -> Column:
    """Return the UTC date of ``time``, or null if it is missing or unparseable."""
    return utc_date(parse_field("time"))


def is_unparseable(field: str) -> Column:
    """Check whether a field has a non-empty value that would fail a strict cast."""
    return null_if_empty(col(field)).isNotNull() & parse_field(field).isNull()


@dataclass(frozen=True)
class Downloads:
    """Raw rows fetched for ``days``: ``feed_date``, ``fetched_at`` and the feed fields as strings."""

    days: list[date]
    rows: DataFrame


class CsvFeed:
    """Live feed of daily CSV files with headers. ``address`` is a template containing ``{start}`` and ``{end}``."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.address = address

    def fetch(self, days: Sequence[date]) -> Downloads:
        """Fetch the current data for ``days``, skipping days that are unavailable."""
        paths = resolve_daily_paths(self.spark, self.address, days)
        raw_df = read_dated_csv(self.spark, paths, HEADER).select(
            col("file_date").alias("feed_date"),
            lit(datetime.now(UTC)).alias("fetched_at"),
            *(col(name).alias(field) for name, field in zip(HEADER, FIELDS)),
        )
        return Downloads(list(paths), raw_df)

    def scan(self, start: date, end: date) -> DataFrame:
        """Read the date range ``[start, end)`` into a typed DataFrame. No rows are dropped."""
        raw_df = self.fetch(days_between(start, end)).rows
        return raw_df.select(
            "feed_date", *(parse_field(field).alias(field) for field in FIELDS)
        )


class ArchivedFeed:
    """Feed backed by a table of archived downloads, used in place of the live feed to replay history."""

    def __init__(self, archive_df: DataFrame):
        self.rows = archive_df

    def calendar(self) -> list[date]:
        """Return every date from the first to the last archived feed date, including gaps."""
        feed_dates = list(self._fetch_times)
        return (
            [*days_between(feed_dates[0], feed_dates[-1]), feed_dates[-1]]
            if feed_dates
            else []
        )

    def fetch(self, days: Sequence[date]) -> Downloads:
        """Return the latest download for each of ``days``, skipping days that have none."""
        return self._downloads(
            {
                day: self._fetch_times[day][-1]
                for day in sorted(days)
                if day in self._fetch_times
            }
        )

    def replay(self) -> Iterator[Downloads]:
        """Yield all downloads in fetch order. Days are independent, so batch k holds each day's k-th download."""
        for batch_index in range(max(map(len, self._fetch_times.values()), default=0)):
            yield self._downloads(
                {
                    day: times[batch_index]
                    for day, times in self._fetch_times.items()
                    if batch_index < len(times)
                }
            )

    @cached_property
    def _fetch_times(self) -> dict[date, list[datetime]]:
        fetch_times_df = self.rows.groupBy("feed_date").agg(
            sort_array(collect_set("fetched_at")).alias("times")
        )
        return {
            row["feed_date"]: row["times"]
            for row in fetch_times_df.toArrow().sort_by("feed_date").to_pylist()
        }

    def _downloads(self, fetch_times: Mapping[date, datetime]) -> Downloads:
        keys_df = from_records(
            self.rows.sparkSession,
            fetch_times.items(),
            "feed_date date, fetched_at timestamp",
        )
        filtered_df = self.rows.filter(is_in_dates(col("feed_date"), fetch_times))
        return Downloads(
            list(fetch_times), filtered_df.join(keys_df, keys_df.columns, "left_semi")
        )
