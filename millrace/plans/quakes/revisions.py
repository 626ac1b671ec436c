"""Deduplicate overlapping and revised feed records to the latest revision of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from millrace.operators.merge import keep_latest_per_key
from millrace.plans.quakes.feed import parse_field

EVENT_SCHEMA = """
    id string not null, updated timestamp, time string, mag string, status string,
    listing_count bigint, fetched_at timestamp"""
# Sort key for selecting the latest revision. The string columns are only tiebreakers; nulls rank lowest.
REVISION_ORDER_COLUMNS = ("updated", "fetched_at", "time", "mag", "status")


def _deduplicate_listings(listings: DataFrame) -> DataFrame:
    return keep_latest_per_key(
        listings,
        ["id"],
        struct(*REVISION_ORDER_COLUMNS),
        listing_count=F.sum("listing_count"),
    )


def latest_revisions(feed_df: DataFrame) -> DataFrame:
    """Return the latest revision and the number of feed rows for each event id."""
    listings = feed_df.filter(col("id") != "").select("id", *REVISION_ORDER_COLUMNS)
    return _deduplicate_listings(
        listings.withColumns(
            {"updated": parse_field("updated"), "listing_count": lit(1)}
        )
    )


def merge_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two event tables, keeping each event's latest revision regardless of merge order."""
    return _deduplicate_listings(stored.unionByName(incoming))
