"""Earthquake table storage and the job that incrementally loads it from the feed."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millrace.functions.text import null_if_empty
from millrace.functions.times import is_in_dates, days_between
from millrace.plans.quakes import marts, revisions
from millrace.plans.quakes.feed import (
    FIELDS,
    HEADER,
    ArchivedFeed,
    CsvFeed,
    Downloads,
    event_date,
)
from millrace.session import cached, run_concurrently
from millrace.sources.datasets import from_records
from millrace.sources.keyed import KeyedTable
from millrace.sources.tables import DailyTable, ParquetTable

log = logging.getLogger(__name__)

OPERATIONAL_COLUMNS = tuple(re.sub("(?=[A-Z])", "_", name).lower() for name in HEADER)


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


class QuakeStore:
    """The raw data lake, operational table and marts. The lake can be stored in a separate location."""

    def __init__(
        self, spark: SparkSession, location: str, lake_location: str | None = None
    ):
        self.spark = spark
        self.lake = DailyTable(
            spark,
            lake_location or f"{location}/raw",
            f"feed_date date not null, fetched_at timestamp, {_build_string_schema(FIELDS)}",
            "feed_date",
        )
        # event_date is derived from `time` to enable file skipping with Parquet statistics.
        self.operational = DailyTable(
            spark,
            f"{location}/operational",
            f"load_date date not null, event_date date, {_build_string_schema(OPERATIONAL_COLUMNS)}",
            "load_date",
        )
        # Maps event dates to every load date that has ever contained them, for partition pruning when publishing.
        self.loads_by_day = ParquetTable(
            spark, f"{location}/loads_by_day", "event_date date, load_date date"
        )
        self.count_mart = DailyTable(
            spark, f"{location}/daily_count", "date date, count bigint", "date"
        )
        self.mean_mart = DailyTable(
            spark, f"{location}/daily_mean", "date date, avg double", "date"
        )
        self.download_mart = DailyTable(
            spark,
            f"{location}/daily_by_download",
            "date date, fetched_at timestamp, event_count bigint, avg_mag double",
            "date",
        )
        self.events = KeyedTable(
            spark,
            f"{location}/events",
            revisions.EVENT_SCHEMA,
            ["id"],
            split_by="updated",
            period="month",
        )
        self.run_log = KeyedTable(
            spark,
            f"{location}/run_log",
            "run_date date, landed_rows bigint",
            ["run_date"],
        )

    def land(self, downloads: Downloads) -> None:
        """Write downloads to the lake without validation, overwriting only their own date partitions."""
        fields = {name: null_if_empty(col(name)) for name in FIELDS}
        self.lake.replace_days(downloads.rows.withColumns(fields), downloads.days)

    def backfill(self, feed: CsvFeed | ArchivedFeed, days: Sequence[date]) -> DataFrame:
        """Land any of ``days`` missing from the lake in a single write, and report each date's state."""
        existing_days = set(self.lake.days())
        downloads = feed.fetch([day for day in days if day not in existing_days])
        self.land(downloads)
        states = dict.fromkeys(downloads.days, "backfilled") | dict.fromkeys(
            existing_days, "present"
        )
        report = [(day, states.get(day, "unavailable")) for day in days]
        return self._with_landed_rows(
            from_records(self.spark, report, "feed_date date, state string"), days
        )

    def load_landed(self, days: Sequence[date], *, append: bool = False) -> None:
        """Load lake partitions into the operational table. Raise ``FileNotFoundError`` if any is missing."""
        if missing_days := sorted(set(days) - set(self.lake.days())):
            raise FileNotFoundError(
                f"not in the lake: {', '.join(map(str, missing_days))}"
            )
        self.load(Downloads(list(days), self.lake.read_days(days)), append=append)

    def load(self, downloads: Downloads, *, append: bool = False) -> None:
        """Load downloads into the operational table as string columns with snake_case names.

        Reloading a date overwrites its partition; with ``append``, its rows are duplicated instead.
        """
        operational_df = downloads.rows.select(
            col("feed_date").alias("load_date"),
            event_date().alias("event_date"),
            *(
                null_if_empty(col(field)).alias(name)
                for field, name in zip(FIELDS, OPERATIONAL_COLUMNS)
            ),
        )
        self.loads_by_day.append(
            operational_df.select("event_date", "load_date").distinct()
        )
        if append:
            self.operational.append(operational_df)
        else:
            self.operational.replace_days(operational_df, downloads.days)

    def daily_figures(
        self, days: Sequence[date] | None = None, *, with_later_loads: bool = True
    ) -> DataFrame:
        """Compute daily metrics from the operational table for the given event dates (default: all).

        If ``with_later_loads`` is false, late-arriving rows (load date after event date) are excluded,
        so the result does not depend on how many days are processed per batch.
        """
        date_col = col("event_date")
        if days is None:
            events = self.operational.read().filter(date_col.isNotNull())
        else:
            matching_loads = (
                self.loads_by_day.read()
                .filter(is_in_dates(date_col, days))
                .select("load_date")
                .distinct()
            )
            load_dates = {load_date for (load_date,) in matching_loads.collect()} & set(
                self.operational.days()
            )
            events = self.operational.read_days(load_dates).filter(
                is_in_dates(date_col, days)
            )
        return marts.daily_figures(
            events if with_later_loads else events.filter(col("load_date") <= date_col)
        )

    def publish_counts(self, metrics: DataFrame) -> None:
        """Overwrite the count mart for the dates in ``metrics``."""
        self.count_mart.replace_days_present(metrics)

    def publish_means(self, metrics: DataFrame) -> list[date]:
        """Overwrite the mean mart for the dates in ``metrics`` and return the dates that failed.

        A date with an unparseable magnitude fails and keeps any existing row. Other dates are unaffected.
        """
        with cached(metrics):
            failed = sorted(
                day
                for (day,) in metrics.filter("unreadable > 0").select("date").collect()
            )
            self.mean_mart.replace_days_present(metrics.filter("unreadable = 0"))
        if failed:
            log.warning(
                "no mean for %s: unreadable magnitudes", ", ".join(map(str, failed))
            )
        return failed

    def publish(self, metrics: DataFrame) -> list[date]:
        """Overwrite both marts for the dates in ``metrics`` and return the dates whose mean failed."""
        with cached(metrics):
            _, failed = run_concurrently(
                [
                    partial(self.publish_counts, metrics),
                    partial(self.publish_means, metrics),
                ]
            )
        return failed

    def refresh_download_mart(self, feed_df: DataFrame) -> None:
        """Overwrite only the dates staged from ``feed_df``. If no rows are staged, nothing is deleted."""
        self.download_mart.replace_days_present(marts.stage_downloads(feed_df))

    def merge_events(self, feed_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of downloads into the event table. Idempotent per ``batch_id``."""
        self.events.merge(
            revisions.latest_revisions(feed_df),
            revisions.merge_revisions,
            label=batch_id,
        )

    def log_days(self, days: Sequence[date]) -> None:
        """Upsert the given dates into the run log with their lake row counts."""
        run_days = from_records(self.spark, [(day,) for day in days], "feed_date date")
        log_entries = self._with_landed_rows(run_days, days)
        self.run_log.upsert(
            log_entries.withColumnsRenamed(
                {"feed_date": "run_date", "row_count": "landed_rows"}
            )
        )

    def run_report(self) -> DataFrame:
        """Return every processed date with its landed row count and its values from both marts."""
        counts = self.count_mart.read().toDF("run_date", "event_count")
        means = self.mean_mart.read().toDF("run_date", "avg_mag")
        return (
            self.run_log.read()
            .join(counts, "run_date", "left")
            .join(means, "run_date", "left")
        )

    def _with_landed_rows(self, report: DataFrame, days: Sequence[date]) -> DataFrame:
        by_feed_date = self.lake.read_days(set(days) & set(self.lake.days())).groupBy(
            "feed_date"
        )
        partition_stats = by_feed_date.agg(
            F.max("fetched_at").alias("fetched_at"), count("*").alias("row_count")
        )
        return report.join(partition_stats, "feed_date", "left").fillna(0, "row_count")


def run(
    spark: SparkSession,
    address: str,
    lake_location: str,
    location: str,
    start: date,
    end: date,
    *,
    days_per_load: int = 64,
    on_loaded: Callable[[list[date]], None] | None = None,
) -> DataFrame:
    """Land, load and publish the dates in ``[start, end)`` and return the run report.

    Dates are logged last and every step overwrites by date, so an interrupted run is safe to
    restart. Dates that returned no rows are retried on later runs. ``on_loaded`` is called with
    each batch of dates after it is logged.
    """
    feed = CsvFeed(spark, address)
    store = QuakeStore(spark, location, lake_location)
    completed_days = {
        day
        for (day,) in store.run_log.read()
        .filter("landed_rows > 0")
        .select("run_date")
        .collect()
    }
    pending_days = [
        day for day in days_between(start, end) if day not in completed_days
    ]
    for offset in range(0, len(pending_days), days_per_load):
        days = pending_days[offset : offset + days_per_load]
        downloads = feed.fetch(days)
        store.land(downloads)
        store.load_landed(downloads.days)
        store.publish(store.daily_figures(days, with_later_loads=False))
        store.log_days(days)
        if on_loaded:
            on_loaded(days)
    return store.run_report()


def republish(spark: SparkSession, location: str, start: date, end: date) -> DataFrame:
    """Republish the dates in ``[start, end)`` from all stored rows, including late-arriving data.

    Nothing is fetched or loaded, and other dates are unchanged. Returns both marts joined by date, with an
    ``outcome`` of ``published``, ``avg_failed`` (previous mean retained) or ``kept`` (outside the range).
    """
    store = QuakeStore(spark, location)
    days = days_between(start, end)
    day = col("date")
    failed = store.publish(store.daily_figures(days))
    outcome = (
        when(~is_in_dates(day, days), "kept")
        .when(is_in_dates(day, failed), "avg_failed")
        .otherwise("published")
    )
    return (
        store.count_mart.read()
        .join(store.mean_mart.read(), "date", "left")
        .withColumn("outcome", outcome)
    )
