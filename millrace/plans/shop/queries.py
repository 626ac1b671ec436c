"""Shop jobs that run on the collections, inbox and updates of a data directory.

Jobs that modify a collection write it to a new scratch location and return the written data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.plans.shop import inserts, reports, workday
from millrace.plans.shop.audit import audit_consistency
from millrace.plans.shop.collections import (
    CARTS,
    COLLECTIONS,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    Collection,
)
from millrace.plans.shop.store import Shop
from millrace.plans.shop.updates import (
    CART_UPDATER,
    ORDER_UPDATER,
    PRODUCT_UPDATER,
    UPDATERS,
)
from millrace.plans.shop.validation import filter_by_collection, store_validated
from millrace.session import allow_duplicate_json_keys, scratch_folder
from millrace.sources.datasets import load_table
from millrace.sources.tables import append_audit

REFERENCE_TIME = datetime(2026, 5, 1, tzinfo=UTC)
BATCH_NAME = "pending"


def _load_collections(
    spark: SparkSession, data_dir: str, *collections: Collection
) -> list[DataFrame]:
    return [load_table(spark, data_dir, collection.table) for collection in collections]


def _load_all_collections(
    spark: SparkSession, data_dir: str
) -> dict[Collection, DataFrame]:
    return dict(zip(COLLECTIONS, _load_collections(spark, data_dir, *COLLECTIONS)))


def _load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return load_table(spark, data_dir, "shop_inbox")


def _load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_updates")


def _create_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(spark, scratch_folder(spark, "shop"), export=data_dir)


def _validate(
    spark: SparkSession, data_dir: str, collection: Collection, strict: bool
) -> DataFrame:
    validated = store_validated(
        _load_inbox(spark, data_dir),
        collection,
        scratch_folder(spark, "validated"),
        strict=strict,
    )
    return validated.select("line_id", "valid", "bad_fields")


def validate_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate required fields, types and loyalty tiers of incoming customers, and report invalid fields."""
    return _validate(spark, data_dir, CUSTOMERS, strict)


def validate_products(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate required fields, types, price and stock of incoming products, and report invalid fields."""
    return _validate(spark, data_dir, PRODUCTS, strict)


def validate_orders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate incoming orders, including their nested items, and report invalid fields."""
    return _validate(spark, data_dir, ORDERS, strict)


def insert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the incoming orders that are valid and new, and return them as typed rows."""
    outcomes = _create_shop(spark, data_dir).insert(
        _load_inbox(spark, data_dir), ORDERS
    )
    inserted = outcomes.filter(col("outcome") == inserts.INSERTED).select(
        "line_id", "document.*"
    )
    return inserted.select(
        "order_id",
        "line_id",
        "customer_id",
        "ordered_at",
        "status",
        "shipping_address",
        "items",
        "totals",
    )


def insert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming customers in arrival order, enforcing unique ids and emails; return each line's outcome."""
    outcomes = _create_shop(spark, data_dir).insert(
        _load_inbox(spark, data_dir), CUSTOMERS
    )
    return outcomes.select(
        "line_id", "document.customer_id", "document.email", "outcome"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that would violate a unique key constraint on load."""
    return inserts.find_duplicate_keys(
        _load_inbox(spark, data_dir), _load_all_collections(spark, data_dir)
    )


def product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stock and tag updates, and return every product with its applied and rejected update counts."""
    shop = _create_shop(spark, data_dir)
    outcomes = shop.update(_load_updates(spark, data_dir), PRODUCT_UPDATER, BATCH_NAME)
    products = shop.read(PRODUCTS).select("sku", "inventory", "tags", "last_change_at")
    products_with_counts = products.join(
        PRODUCT_UPDATER.counts_per_key(outcomes), "sku", "left"
    ).fillna(0)
    applied_count = (col("update_count") - col("refused_count")).alias("applied_count")
    return products_with_counts.select(
        *products.columns, applied_count, "refused_count"
    )


def order_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status updates, appending each to the order's history, and return every order."""
    shop = _create_shop(spark, data_dir)
    shop.update(_load_updates(spark, data_dir), ORDER_UPDATER, BATCH_NAME)
    return reports.order_progress(shop.read(ORDERS))


def cart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the carts, updating only the supplied fields and inserting new sessions."""
    shop = _create_shop(spark, data_dir)
    shop.update(_load_updates(spark, data_dir), CART_UPDATER, BATCH_NAME)
    return shop.read(CARTS)


def update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, upserted, unmatched and rejected updates per collection."""
    updates = _load_updates(spark, data_dir)
    counts = []
    for updater in UPDATERS:
        (existing,) = _load_collections(spark, data_dir, updater.collection)
        counts.append(updater.counts(updater.assess(updates, existing), existing))
    return reduce(DataFrame.union, counts)


def cart_expiry(
    spark: SparkSession, data_dir: str, clock: datetime = REFERENCE_TIME
) -> DataFrame:
    """Delete expired carts and return the remaining ones."""
    shop = _create_shop(spark, data_dir)
    shop.expire_carts(clock)
    return shop.read(CARTS)


def update_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full update and reporting workflow, and return the resulting open orders."""
    shop_path = scratch_folder(spark, "shop")
    reports_path = scratch_folder(spark, "reports")
    return workday.run(
        spark,
        _load_updates(spark, data_dir),
        BATCH_NAME,
        shop_path,
        reports_path,
        export=data_dir,
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, clock: datetime = REFERENCE_TIME
) -> DataFrame:
    """Run inserts, updates, cart expiry and reports across all collections, and return the change counts."""
    input_paths = f"{data_dir}/shop_inbox.parquet", f"{data_dir}/shop_updates.parquet"
    output_paths = scratch_folder(spark, "shop"), scratch_folder(spark, "reports")
    return workday.run_with_inserts(
        spark, *input_paths, BATCH_NAME, *output_paths, clock, export=data_dir
    )


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each collection."""
    return reports.collection_counts(_load_all_collections(spark, data_dir))


def premium_customers(
    spark: SparkSession,
    data_dir: str,
    city: str = workday.CITY,
    tiers: Sequence[str] = workday.PREMIUM_TIERS,
) -> DataFrame:
    """Return the customers in ``city`` with the given loyalty tiers (gold and platinum by default)."""
    return reports.premium_customers(
        *_load_collections(spark, data_dir, CUSTOMERS), city, tiers
    )


def products_by_tag(
    spark: SparkSession, data_dir: str, tag: str = workday.TAG
) -> DataFrame:
    """Return the products with the given tag."""
    return reports.products_by_tag(*_load_collections(spark, data_dir, PRODUCTS), tag)


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock and tags of each product referenced by a pending update."""
    skus = filter_by_collection(_load_updates(spark, data_dir), PRODUCTS).select(
        col("doc_key").alias("sku")
    )
    return reports.look_up_products(*_load_collections(spark, data_dir, PRODUCTS), skus)


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and history of each order referenced by a pending update."""
    order_ids = filter_by_collection(_load_updates(spark, data_dir), ORDERS).select(
        col("doc_key").alias("order_id")
    )
    return reports.look_up_orders(
        *_load_collections(spark, data_dir, ORDERS), order_ids
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten orders to one row per item."""
    return reports.order_lines(*_load_collections(spark, data_dir, ORDERS))


def customer_orders_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with an array of all their orders, newest first."""
    return reports.customers_with_orders(
        *_load_collections(spark, data_dir, CUSTOMERS, ORDERS)
    )


def customer_order_pages(
    spark: SparkSession, data_dir: str, page_rows: int = 50
) -> DataFrame:
    """Paginate each customer's orders, newest first, with at most ``page_rows`` orders per page."""
    return reports.customers_with_order_pages(
        *_load_collections(spark, data_dir, CUSTOMERS, ORDERS), page_rows
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per category, highest revenue first."""
    return reports.category_revenue(
        load_table(spark, data_dir, ORDERS.table, reports.REVENUE_FIELDS)
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per customer, highest revenue first."""
    return reports.customer_revenue(
        *_load_collections(spark, data_dir, ORDERS, CUSTOMERS)
    )


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid, packed and shipped orders with the customer's email, largest total first."""
    return reports.open_orders(*_load_collections(spark, data_dir, ORDERS, CUSTOMERS))


def top_products_per_category(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the best-selling products in each category."""
    return reports.top_products_per_category(
        *_load_collections(spark, data_dir, ORDERS, PRODUCTS), limit
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to reorder, with their demand from open orders."""
    return reports.reorder_list(*_load_collections(spark, data_dir, PRODUCTS, ORDERS))


def cart_live_value(
    spark: SparkSession, data_dir: str, clock: datetime = REFERENCE_TIME
) -> DataFrame:
    """Return the value of each unexpired cart at current prices."""
    return reports.live_cart_values(
        *_load_collections(spark, data_dir, CARTS, PRODUCTS), clock
    )


def category_buyers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers and products sold per category."""
    return reports.estimate_category_reach(*_load_collections(spark, data_dir, ORDERS))


def consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five consistency checks across the collections and append the results to an audit table."""
    results = audit_consistency(
        *_load_collections(spark, data_dir, ORDERS, CUSTOMERS, PRODUCTS, CARTS)
    )
    return append_audit(results, scratch_folder(spark, "shop-audit"), datetime.now(UTC))
