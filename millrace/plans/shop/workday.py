"""End-to-end shop workday job: query the collections, apply changes and write reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from millrace.plans.search.index import TermIndex
from millrace.plans.search.ranking import search_phrase
from millrace.plans.shop import reports
from millrace.plans.shop.collections import (
    CARTS,
    COLLECTIONS,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
)
from millrace.plans.shop.inserts import INVALID
from millrace.plans.shop.store import Shop
from millrace.plans.shop.updates import UPDATE_SCHEMA, UPDATERS
from millrace.plans.shop.validation import read_inbox
from millrace.session import run_concurrently
from millrace.sources.tables import save_reports, save_snapshot

# Default report filters and search phrase.
CITY = "Berlin"
PREMIUM_TIERS = ("gold", "platinum")
TAG = "streaming"
SEARCH_PHRASE = "wireless camera"


def run(
    spark: SparkSession,
    updates: DataFrame,
    batch_id: str,
    location: str,
    reports_location: str,
    *,
    export: str | None = None,
    city: str = CITY,
    tiers: Sequence[str] = PREMIUM_TIERS,
    tag: str = TAG,
    phrase: str = SEARCH_PHRASE,
) -> DataFrame:
    """Write reports before and after applying a batch of updates, and return the open orders.

    To recover from a failure, rerun with the same ``batch_id``: each collection applies a batch at most once.
    """
    shop = Shop(spark, location, export)
    initial_collections = shop.read_all()
    initial_reports = {
        "collection_counts": reports.collection_counts(initial_collections),
        "premium_customers": reports.premium_customers(
            initial_collections[CUSTOMERS], city, tiers
        ),
        "tagged_products": reports.products_by_tag(initial_collections[PRODUCTS], tag),
    }
    save_reports(initial_reports, reports_location)

    run_concurrently(
        partial(shop.update, updates, updater, batch_id) for updater in UPDATERS
    )
    final_reports = _build_final_reports(shop, batch_id, phrase)
    save_reports(final_reports, reports_location)
    return final_reports["open_orders"]


def run_with_inserts(
    spark: SparkSession,
    inbox_location: str,
    updates_location: str,
    batch_id: str,
    location: str,
    reports_location: str,
    as_of: datetime,
    *,
    export: str | None = None,
    phrase: str = SEARCH_PHRASE,
) -> DataFrame:
    """Insert the inbox documents, apply the updates, expire carts at time ``as_of`` and write the reports.

    Returns insert, update, expiry and document counts per collection. Every step is recorded
    under ``batch_id``, so retries and reruns are idempotent.
    """
    shop = Shop(spark, location, export)
    inbox = read_inbox(spark, inbox_location)
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(updates_location)
    run_concurrently(
        partial(shop.insert, inbox, collection, batch_id) for collection in COLLECTIONS
    )
    run_concurrently(
        partial(shop.update, updates, updater, batch_id) for updater in UPDATERS
    )
    shop.expire_carts(as_of, batch_id)
    save_reports(_build_final_reports(shop, batch_id, phrase), reports_location)
    return save_snapshot(
        _summarise_changes(shop, inbox, batch_id), reports_location, "changes"
    )


def _read_update_counts(shop: Shop, batch_id: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            shop.update_counts(batch_id, updater.collection).read()
            for updater in UPDATERS
        ),
    )


def _build_final_reports(
    shop: Shop, batch_id: str, phrase: str
) -> dict[str, DataFrame]:
    customers = shop.read(CUSTOMERS)
    orders = shop.read(ORDERS)
    index = TermIndex(shop.spark, f"{shop.location}/terms")
    index.follow(shop.table(PRODUCTS))
    return {
        "update_counts": _read_update_counts(shop, batch_id),
        "category_revenue": reports.category_revenue(
            shop.read(ORDERS, reports.REVENUE_FIELDS)
        ),
        "customer_revenue": reports.customer_revenue(orders, customers),
        "open_orders": reports.open_orders(orders, customers),
        "search_hits": search_phrase(index, shop.read(PRODUCTS), phrase),
    }


def _summarise_changes(shop: Shop, inbox: DataFrame, batch_id: str) -> DataFrame:
    """Aggregate the stored results of the batch's steps into one row of counts per collection."""
    rejected_inserts = reduce(
        DataFrame.union,
        (shop.refused_inserts(batch_id, collection) for collection in COLLECTIONS),
    )
    is_invalid = col("outcome") == INVALID
    updated_count = col("matched_count") - col("refused_count")
    count_dfs = [
        inbox.groupBy("collection_name").agg(count("*").alias("line_count")),
        rejected_inserts.groupBy("collection_name").agg(
            count_if(is_invalid).alias("invalid_count"),
            count_if(~is_invalid).alias("duplicate_count"),
        ),
        _read_update_counts(shop, batch_id).withColumn("updated_count", updated_count),
        shop.expired_carts.read(batch_id).agg(
            lit(CARTS.name).alias("collection_name"), count("*").alias("expired_count")
        ),
    ]
    changes = reports.collection_counts(shop.read_all())
    for count_df in count_dfs:
        changes = changes.join(count_df, "collection_name", "left")
    inserted_count = expr(
        "line_count - invalid_count - duplicate_count AS inserted_count"
    )
    count_columns = [
        "invalid_count",
        "duplicate_count",
        "updated_count",
        "upserted_count",
        "refused_count",
        "expired_count",
    ]
    return changes.fillna(0).select(
        "collection_name", inserted_count, *count_columns, "doc_count"
    )
