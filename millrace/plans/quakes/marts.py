"""Daily aggregates and data quality checks over raw, string-typed earthquake records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull

from millrace.functions.text import null_if_empty
from millrace.functions.times import local_date
from millrace.operators.merge import keep_latest_per_key
from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.quality import run_checks
from millrace.plans.quakes.feed import event_date, parse_field, is_unparseable


def _magnitude_aggregates() -> list[Column]:
    return [count("*").alias("event_count"), avg(parse_field("mag")).alias("avg_mag")]


def daily_figures(events: DataFrame) -> DataFrame:
    """Compute the row count, mean magnitude and unparseable magnitude count per ``event_date``."""
    return events.groupBy(col("event_date").alias("date")).agg(
        count("*").alias("count"),
        avg(parse_field("mag")).alias("avg"),
        count_if(is_unparseable("mag")).alias("unreadable"),
    )


def local_day_stats(feed_df: DataFrame, zone: str) -> DataFrame:
    """Compute the row count and mean magnitude per calendar day in the given time zone."""
    dated_df = with_columns_evaluated_once(
        feed_df, {"local_date": local_date(parse_field("time"), zone)}
    )
    return (
        dated_df.filter(isnotnull("local_date"))
        .groupBy("local_date")
        .agg(*_magnitude_aggregates())
    )


def stage_downloads(feed_df: DataFrame) -> DataFrame:
    """Aggregate each feed date's same-day events, using the latest download that contains any."""
    same_day_events = feed_df.filter(event_date() == col("feed_date"))
    staged = same_day_events.groupBy(col("feed_date").alias("date"), "fetched_at").agg(
        *_magnitude_aggregates()
    )
    return keep_latest_per_key(staged, ["date"], "fetched_at")


def audit_feed(feed_df: DataFrame) -> DataFrame:
    """Count duplicate ids, null keys, unparseable values and mismatched event dates per feed date."""
    return run_checks(
        feed_df.withColumns(
            {name: null_if_empty(col(name)) for name in ("id", "time")}
        ),
        key="id",
        repeated_key_check="duplicate_event_ids",
        row_checks={
            "null_key_fields": isnull("id") | isnull("time"),
            "unreadable_time": is_unparseable("time"),
            "unreadable_mag": is_unparseable("mag"),
            "outside_feed_date": event_date() != col("feed_date"),
        },
        per=["feed_date"],
    )
