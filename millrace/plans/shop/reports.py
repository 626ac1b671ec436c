"""Lookup, join and aggregation queries over the shop collections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
)

from millrace.functions.arrays import array_contains_null_safe, length
from millrace.functions.numbers import to_long_or_zero
from millrace.operators.nesting import join_concatenated_pages, nest_in_pages
from millrace.operators.ordering import BLOCK_ROWS, top_per_group
from millrace.plans.shop.collections import OPEN_STATUSES, Collection

# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Minimal read schema for `category_revenue`. The null check on items prevents nested schema pruning.
REVENUE_FIELDS = "items array<struct<category:string,quantity:int,unit_price_eur:int>>"


def collection_counts(collections: Mapping[Collection, DataFrame]) -> DataFrame:
    """Count the documents in each collection."""
    count_dfs = [
        df.agg(
            lit(collection.name).alias("collection_name"), count("*").alias("doc_count")
        )
        for collection, df in collections.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def premium_customers(
    customers: DataFrame, city: str, tiers: Sequence[str]
) -> DataFrame:
    """Return customers in ``city`` (exact match) with one of the given loyalty tiers, ordered by ID."""
    filtered_df = customers.filter(
        (col("address.city") == city) & col("loyalty_tier").isin(*tiers)
    )
    return filtered_df.select("customer_id", "email", "loyalty_tier").orderBy(
        "customer_id"
    )


def products_by_tag(products: DataFrame, tag: str) -> DataFrame:
    """Return products tagged with ``tag`` (exact match), ordered by SKU."""
    return (
        products.filter(array_contains("tags", tag))
        .select("sku", "name")
        .orderBy("sku")
    )


def _look_up_by_key(lookup_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per distinct non-null key; unmatched keys get ``found`` false and null lookup columns."""
    flagged_df = lookup_df.select(lit(True).alias("found"), "*")
    return (
        keys.dropna()
        .distinct()
        .join(flagged_df, keys.columns, "left")
        .fillna(False, "found")
    )


def look_up_products(products: DataFrame, skus: DataFrame) -> DataFrame:
    """Look up stock and tags, preserving their nesting. ``skus`` must have the single column ``sku``."""
    lookup_df = products.select(
        "sku",
        struct("inventory.in_stock").alias("inventory"),
        "tags",
        length(col("tags")).alias("tag_count"),
        array_contains_null_safe(col("tags"), "featured").alias("is_featured"),
    )
    return _look_up_by_key(lookup_df, skus)


def order_progress(orders: DataFrame) -> DataFrame:
    """Return each order's status, status history and history length."""
    history_length = length(col("status_history")).alias("history_length")
    return orders.select("order_id", "status", "status_history", history_length)


def look_up_orders(orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Look up order status and history. ``order_ids`` must have the single column ``order_id``."""
    return _look_up_by_key(order_progress(orders), order_ids)


def order_lines(orders: DataFrame) -> DataFrame:
    """Return one row per line item with its order's fields; revenue is null if quantity or price is null."""
    order_cols = [
        "customer_id",
        "ordered_at",
        "status",
        col("shipping_address.city").alias("shipping_city"),
    ]
    return orders.select("*", posexplode("items").alias("index", "item")).select(
        "order_id",
        (col("index") + 1).alias("line_no"),
        *order_cols,
        "item.*",
        (col("item.quantity").cast("bigint") * col("item.unit_price_eur")).alias(
            "line_revenue_eur"
        ),
    )


def explode_items(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``items`` into one row per non-null element, with its fields and ``passthrough_cols``.

    Distinguishing a null element from a struct of null fields forces Spark to read every item field.
    """
    items_df = documents.select(*passthrough_cols, explode("items").alias("item"))
    return items_df.filter(isnotnull("item")).select(*passthrough_cols, "item.*")


def _explode_item_fields(
    orders: DataFrame, fields: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Like :func:`explode_items`, but read only ``fields`` from storage. A null element yields a row of nulls."""
    return orders.select(
        *passthrough_cols,
        inline(arrays_zip(*(col(f"items.{name}").alias(name) for name in fields))),
    )


def sales_aggregates() -> list[Column]:
    """Return item aggregates for units sold and revenue before tax and shipping, treating nulls as 0."""
    quantity = to_long_or_zero(col("quantity"))
    return [
        F.sum(quantity).alias("units_sold"),
        F.sum(quantity * to_long_or_zero(col("unit_price_eur"))).alias("revenue_eur"),
    ]


def category_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate units and revenue per category across all order statuses, ordered by revenue descending."""
    return (
        explode_items(orders)
        .groupBy("category")
        .agg(*sales_aggregates())
        .orderBy(desc("revenue_eur"), "category")
    )


def top_products_per_category(
    orders: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` products by revenue per category, with catalogue names where available."""
    items_df = _explode_item_fields(
        orders, ["category", "sku", "quantity", "unit_price_eur"]
    ).dropna(subset=["category", "sku"])
    sales_df = items_df.groupBy("category", "sku").agg(*sales_aggregates())
    top_products_df = top_per_group(
        sales_df, ["category"], [desc("revenue_eur"), "sku"], limit
    )
    enriched_df = top_products_df.join(
        products.select("sku", col("name").alias("product_name")), "sku", "left"
    )
    return enriched_df.select(
        "category", "position", "sku", "product_name", "units_sold", "revenue_eur"
    )


def estimate_category_reach(orders: DataFrame) -> DataFrame:
    """Count line items per category and estimate its distinct buyers and products with HyperLogLog."""
    items_df = _explode_item_fields(orders, ["category", "sku"], "customer_id").filter(
        isnotnull("category")
    )
    return items_df.groupBy("category").agg(
        count("*").alias("line_count"),
        hll_sketch_estimate(hll_sketch_agg("customer_id", HLL_LG_CONFIG_K)).alias(
            "buyers"
        ),
        hll_sketch_estimate(hll_sketch_agg("sku", HLL_LG_CONFIG_K)).alias("products"),
    )


def customer_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum grand totals and count orders per customer, then inner join to customers and sort by revenue descending."""
    revenue_df = orders.groupBy("customer_id").agg(
        F.sum(to_long_or_zero(col("totals.grand_total_eur"))).alias(
            "total_revenue_eur"
        ),
        count("*").alias("order_count"),
    )
    names_df = customers.select(
        "customer_id",
        concat("name.first", lit(" "), "name.last").alias("customer_name"),
    )
    return names_df.join(revenue_df, "customer_id").orderBy(
        desc("total_revenue_eur"), "customer_id"
    )


def open_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return open orders inner joined to customer emails, ordered by grand total descending."""
    emails_df = customers.select("customer_id", col("email").alias("customer_email"))
    joined_df = orders.filter(col("status").isin(*OPEN_STATUSES)).join(
        emails_df, "customer_id"
    )
    report_df = joined_df.select(
        "order_id", "status", "customer_email", "totals.grand_total_eur"
    )
    return report_df.orderBy(desc_nulls_last("grand_total_eur"), "order_id")


def _paginate_orders(orders: DataFrame, page_size: int) -> DataFrame:
    entry = struct("order_id", "ordered_at", "status", "totals.grand_total_eur")
    entries_df = orders.select("customer_id", entry.alias("entry"))
    sort_cols = [desc("entry.ordered_at"), asc("entry.order_id")]
    return nest_in_pages(
        entries_df, "customer_id", sort_cols, col("entry"), "order_list", page_size
    )


def _with_order_count(customers: DataFrame) -> DataFrame:
    order_count = length(col("order_list")).cast("bigint")
    return customers.withColumns(
        {"order_list": coalesce("order_list", array()), "order_count": order_count}
    )


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every customer with an array of their orders, newest first, or an empty array if they have none."""
    emails_df = customers.select("customer_id", "email")
    return _with_order_count(
        join_concatenated_pages(
            emails_df, _paginate_orders(orders, BLOCK_ROWS), "customer_id", "order_list"
        )
    )


def customers_with_order_pages(
    customers: DataFrame, orders: DataFrame, page_size: int
) -> DataFrame:
    """Like :func:`customers_with_orders`, but paginated for customers with too many orders for one row.

    Spark can split a skewed customer's pages across tasks only in an inner join, so
    customers without orders are unioned in separately.
    """
    emails_df = customers.select("customer_id", "email")
    with_pages_df = emails_df.join(_paginate_orders(orders, page_size), "customer_id")
    without_orders_df = emails_df.join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return _with_order_count(
        with_pages_df.unionByName(without_orders_df, allowMissingColumns=True)
    ).fillna(1, "page")


def reorder_list(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return active products at or below their reorder level, with their open order and unit counts."""
    active_df = products.filter("active")
    stock_df = active_df.select(
        "sku", "inventory.warehouse", "inventory.in_stock", "inventory.reorder_level"
    )
    items_df = _explode_item_fields(
        orders.filter(col("status").isin(*OPEN_STATUSES)),
        ["sku", "quantity"],
        "order_id",
    )
    demand_df = items_df.groupBy("sku").agg(
        count_distinct("order_id").alias("open_orders"),
        F.sum(to_long_or_zero(col("quantity"))).alias("open_units"),
    )
    return (
        stock_df.filter(col("in_stock") <= col("reorder_level"))
        .join(demand_df, "sku", "left")
        .fillna(0)
    )


def is_unexpired(as_of: datetime) -> Column:
    """Return a predicate for carts that expire after ``as_of``. A cart with a null ``expires_at`` never expires."""
    return isnull("expires_at") | (col("expires_at") > lit(as_of))


def live_cart_values(
    carts: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each unexpired cart's value at catalogue prices and its count of items with no matching product."""
    unexpired_df = carts.filter(is_unexpired(as_of))
    priced_items_df = explode_items(unexpired_df, "session_id").join(
        products.select("sku", "price_eur"), "sku"
    )
    matched_totals_df = priced_items_df.groupBy("session_id").agg(
        count("*").alias("known_lines"),
        F.sum(to_long_or_zero(col("quantity")) * col("price_eur")).alias("value_eur"),
    )
    line_count = length(array_compact("items")).cast("bigint").alias("line_count")
    cart_values_df = (
        unexpired_df.select("session_id", "customer_id", line_count)
        .join(matched_totals_df, "session_id", "left")
        .fillna(0)
    )
    unmatched_count = (col("line_count") - col("known_lines")).alias("unknown_lines")
    return cart_values_df.select(
        "session_id", "customer_id", "line_count", unmatched_count, "value_eur"
    )
