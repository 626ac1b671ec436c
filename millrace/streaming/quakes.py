"""Incrementally update daily earthquake statistics from a stream of feed downloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from millrace.functions.text import null_if_empty
from millrace.operators.merge import add_up
from millrace.operators.projection import with_columns_evaluated_once
from millrace.plans.quakes.feed import event_date, parse_field
from millrace.sources.keyed import KeyedTable, CommitLabel, refresh_summary
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_parquet_stream,
    run_batches,
)

LISTING_SCHEMA = "time string, mag string, id string"
EVENT_AGGREGATE_SCHEMA = "date date not null, id string, listing_count bigint, mag_count bigint, mag_sum double"
MART_SCHEMA = (
    "date date not null, listing_count bigint, event_count bigint, avg_mag double"
)


def _aggregate_daily_stats(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("date").agg(
        F.sum("listing_count").alias("listing_count"),
        count("id").alias("event_count"),
        try_divide(F.sum("mag_sum"), F.sum("mag_count")).alias("avg_mag"),
    )


class StreamingQuakeStats:
    """Daily listing count, distinct event count and mean magnitude, stored under ``location``.

    Aggregates keyed by date and event ID deduplicate events, even if they are relisted weeks later.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.progress = f"{location}/progress"
        self.tallies = KeyedTable(
            spark,
            f"{location}/tallies",
            EVENT_AGGREGATE_SCHEMA,
            ["date", "id"],
            split_by="date",
        )
        self.mart = KeyedTable(
            spark, f"{location}/daily", MART_SCHEMA, ["date"], split_by="date"
        )

    def consume(self, input_dir: str, trigger: Pace = AVAILABLE_NOW) -> None:
        """Ingest feed downloads from ``input_dir``."""
        run_batches(
            read_parquet_stream(self.spark, input_dir, LISTING_SCHEMA, trigger),
            self.add_batch,
            self.progress,
            trigger,
        )

    def add_batch(self, listings: DataFrame, label: CommitLabel) -> None:
        """Merge one micro-batch into the event aggregates and refresh the affected mart partitions."""
        fields = {
            "date": event_date(),
            "mag": parse_field("mag"),
            "id": null_if_empty(col("id")),
        }
        parsed = with_columns_evaluated_once(listings, fields)
        by_event = parsed.filter(isnotnull("date")).groupBy("date", "id")
        event_aggregates = by_event.agg(
            count("*").alias("listing_count"),
            count("mag").alias("mag_count"),
            F.sum("mag").alias("mag_sum"),
        )
        self.tallies.merge(
            event_aggregates, partial(add_up, keys=self.tallies.keys), label=label
        )
        refresh_summary(self.tallies, self.mart, _aggregate_daily_stats)
