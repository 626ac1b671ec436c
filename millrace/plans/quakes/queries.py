"""Earthquake jobs that run on the archived downloads in a data directory's ``quake_feed`` table.

Jobs that write tables use a new scratch location and return the stored result.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from millrace.functions.times import days_between
from millrace.plans.quakes import marts
from millrace.plans.quakes.feed import ArchivedFeed, Downloads
from millrace.plans.quakes.store import OPERATIONAL_COLUMNS, QuakeStore, republish
from millrace.session import scratch_folder
from millrace.sources.datasets import load_table
from millrace.sources.tables import append_audit

# Incremental jobs run their initial load on the downloads fetched before this time.
FIRST_RUN = datetime(2026, 4, 20, tzinfo=UTC)


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "quake_feed")


def _new_store(spark: SparkSession) -> QuakeStore:
    return QuakeStore(spark, scratch_folder(spark, "quakes"))


def _split_at_timestamp(
    archive: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("fetched_at") < lit(cutoff)
    return archive.filter(is_before_cutoff), archive.filter(~is_before_cutoff)


def _append_downloads(store: QuakeStore, feed_df: DataFrame) -> QuakeStore:
    store.load(Downloads(ArchivedFeed(feed_df).calendar(), feed_df), append=True)
    return store


def _resolve_date_range(start: date | None, end: date | None) -> list[date] | None:
    """Return the dates in ``[start, end)``, only ``start`` if ``end`` is unset, or None (all dates) if both are."""
    if start is None and end is not None:
        raise ValueError("a range of days needs its start")
    return start and (days_between(start, end) if end else [start])


def operational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every download in the lake and append it to the string-typed operational table."""
    store = _new_store(spark)
    for downloads in ArchivedFeed(_load_archive(spark, data_dir)).replay():
        store.land(downloads)
        store.load_landed(downloads.days, append=True)
    return store.operational.read().select(*OPERATIONAL_COLUMNS)


def operational_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each download by overwriting its date, and count the stored and replaced rows per date."""
    store = _new_store(spark)
    archive = _load_archive(spark, data_dir)
    for downloads in ArchivedFeed(archive).replay():
        store.load(downloads)
    loaded = archive.groupBy(col("feed_date").alias("load_date")).agg(
        count_distinct("fetched_at").alias("load_count"),
        count("*").alias("loaded_rows"),
    )
    by_load_date = store.operational.read().groupBy("load_date")
    stored = by_load_date.agg(
        count("*").alias("stored_rows"), count_distinct("id").alias("stored_ids")
    )
    replaced = (col("loaded_rows") - col("stored_rows")).alias("replaced_rows")
    return loaded.join(stored, "load_date").select(
        "load_date", "load_count", "stored_rows", replaced, "stored_ids"
    )


def daily_count_mart(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish the operational table's row count per event date, for all dates or a range."""
    store = _append_downloads(_new_store(spark), _load_archive(spark, data_dir))
    store.publish_counts(store.daily_figures(_resolve_date_range(start, end)))
    return store.count_mart.read()


def daily_mean_mart(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish the daily mean magnitude for all dates or a range, skipping dates with unparseable magnitudes."""
    store = _append_downloads(_new_store(spark), _load_archive(spark, data_dir))
    store.publish_means(store.daily_figures(_resolve_date_range(start, end)))
    return store.mean_mart.read()


def range_republish(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 4, 1),
    end: date = date(2026, 4, 24),
    first_run: datetime = datetime(2026, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Publish both marts as of ``first_run``, then load the later downloads and republish a date range."""
    location = scratch_folder(spark, "quakes")
    initial_df, incremental_df = _split_at_timestamp(
        _load_archive(spark, data_dir), first_run
    )
    store = _append_downloads(QuakeStore(spark, location), initial_df)
    store.publish(store.daily_figures())
    _append_downloads(store, incremental_df)
    return republish(spark, location, start, end)


def mart_replace_dates(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Build a daily mart in which each later download overwrites the row for its date."""
    store = _new_store(spark)
    for batch_df in _split_at_timestamp(_load_archive(spark, data_dir), first_run):
        store.refresh_download_mart(batch_df)
    return store.download_mart.read()


def backfill(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Backfill the dates missing from the lake as of ``first_run``, leaving existing dates unchanged."""
    store = _new_store(spark)
    archive = _load_archive(spark, data_dir)
    days = ArchivedFeed(archive).calendar()
    initial_df, _ = _split_at_timestamp(archive, first_run)
    store.land(ArchivedFeed(initial_df).fetch(days))
    return store.backfill(ArchivedFeed(archive), days)


def local_day_stats(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Compute the row count and mean magnitude per local calendar day."""
    return marts.local_day_stats(_load_archive(spark, data_dir), zone)


def latest_revision(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Merge the initial and incremental downloads and return the latest revision of each event."""
    store = _new_store(spark)
    initial_df, incremental_df = _split_at_timestamp(
        _load_archive(spark, data_dir), first_run
    )
    store.merge_events(initial_df, "earlier")
    store.merge_events(incremental_df, "later")
    return store.events.read().drop("fetched_at")


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five data quality checks per feed date and append the results to an audit table."""
    results = marts.audit_feed(_load_archive(spark, data_dir))
    return append_audit(
        results, scratch_folder(spark, "quake-audit"), datetime.now(UTC)
    )
