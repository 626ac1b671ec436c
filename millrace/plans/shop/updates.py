"""Bulk updates of products, orders and carts.

Updates target a document by ``collection_name`` and ``doc_key`` and are applied in ``update_id`` order;
null fields are treated as unspecified. Updates are pre-aggregated into net changes per document, so
a hot key cannot skew the join with its collection.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from millrace.functions.arrays import concat_arrays, append_missing_elements
from millrace.functions.numbers import total, to_long_or_zero
from millrace.operators.balances import find_rejected_movements
from millrace.operators.merge import last_non_null, upsert_non_null_fields
from millrace.operators.nesting import join_concatenated_pages, nest_in_pages
from millrace.plans.shop.collections import CARTS, ORDERS, PRODUCTS, Collection
from millrace.plans.shop.validation import filter_by_collection

UPDATE_SCHEMA = """
    update_id bigint, collection_name string, doc_key string, issued_at timestamp, stock_delta int, add_tag string,
    new_status string, note string, customer_id string, items array<struct<sku:string,quantity:int>>,
    expires_at timestamp"""
REJECTED_UPDATE_SCHEMA = f"{UPDATE_SCHEMA}, reason string"
COUNTS_SCHEMA = """
    collection_name string, update_count bigint, matched_count bigint, upserted_count bigint,
    unmatched_count bigint, refused_count bigint"""
STOCK_RANGE = (0, 2**31 - 1)
# Maps each cart column to its source column in the updates.
CART_FIELDS = {
    "customer_id": "customer_id",
    "items": "items",
    "last_seen_at": "issued_at",
    "expires_at": "expires_at",
}


def _validate_product_updates(updates: DataFrame, products: DataFrame) -> DataFrame:
    movements_df = updates.filter(isnotnull("doc_key")).select(
        col("doc_key").alias("key"),
        col("update_id").alias("order"),
        to_long_or_zero(col("stock_delta")).alias("amount"),
    )
    opening_balances_df = products.select(
        col("sku").alias("key"),
        to_long_or_zero(col("inventory.in_stock")).alias("opening"),
    )
    rejected_df = find_rejected_movements(
        movements_df, opening_balances_df, *STOCK_RANGE
    )
    flags_df = rejected_df.select(
        col("order").alias("update_id"), lit(True).alias("refused")
    )
    return updates.join(flags_df, "update_id", "left").fillna(False, "refused")


def _aggregate_product_updates(applied: DataFrame) -> DataFrame:
    timestamped_update_id = when(isnotnull("issued_at"), col("update_id"))
    per_tag_df = applied.groupBy(col("doc_key").alias("sku"), "add_tag").agg(
        F.min("update_id").alias("first_update"),
        F.sum(to_long_or_zero(col("stock_delta"))).alias("stock_delta"),
        F.max(timestamped_update_id).alias("last_dated_update"),
        max_by("issued_at", timestamped_update_id).alias("issued_at"),
    )
    tags = collect_list(when(isnotnull("add_tag"), struct("first_update", "add_tag")))
    return per_tag_df.groupBy("sku").agg(
        F.sum("stock_delta").alias("stock_delta"),
        max_by("issued_at", "last_dated_update").alias("issued_at"),
        when(count("add_tag") > 0, sort_array(tags).getField("add_tag")).alias(
            "new_tags"
        ),
    )


def _apply_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    stock = col("inventory.in_stock")
    new_stock = coalesce(
        (to_long_or_zero(stock) + col("stock_delta")).cast("int"), stock
    )
    updated_cols = {
        "inventory": col("inventory").withField("in_stock", new_stock),
        "tags": append_missing_elements(col("tags"), col("new_tags")),
        "last_change_at": coalesce("issued_at", "last_change_at"),
    }
    return (
        products.join(changes, "sku", "left")
        .withColumns(updated_cols)
        .select(*products.columns)
    )


def _validate_order_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    return updates.withColumn(
        "refused", ~ORDERS.rules["status"](col("new_status")).eqNullSafe(True)
    )


def _aggregate_order_updates(applied: DataFrame) -> DataFrame:
    entry = struct(
        col("new_status").alias("status"), col("issued_at").alias("at"), "note"
    )
    entries_df = applied.select(
        col("doc_key").alias("order_id"), "update_id", entry.alias("entry")
    )
    return nest_in_pages(
        entries_df, "order_id", ["update_id"], col("entry"), "new_entries"
    )


def _apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    updated_cols = {
        "status": coalesce(element_at("new_entries", -1)["status"], "status"),
        "status_history": concat_arrays(col("status_history"), col("new_entries")),
    }
    joined_df = join_concatenated_pages(orders, changes, "order_id", "new_entries")
    return joined_df.withColumns(updated_cols).select(*orders.columns)


def _validate_cart_updates(updates: DataFrame, carts: DataFrame) -> DataFrame:
    return updates.withColumn("refused", lit(False))


def _aggregate_cart_updates(applied: DataFrame) -> DataFrame:
    agg_exprs = [
        last_non_null(col(source), col("update_id")).alias(target)
        for target, source in CART_FIELDS.items()
    ]
    return applied.groupBy(col("doc_key").alias("session_id")).agg(*agg_exprs)


def _apply_cart_changes(carts: DataFrame, changes: DataFrame) -> DataFrame:
    return upsert_non_null_fields(carts, changes, "session_id")


@dataclass(frozen=True)
class Updater:
    """Update strategy for one collection.

    ``flag_refused`` validates updates against existing documents and adds ``refused``, ``reduce`` aggregates
    accepted updates into net changes per key, and ``apply`` merges those changes into the documents.
    """

    collection: Collection
    flag_refused: Callable[[DataFrame, DataFrame], DataFrame]
    reduce: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]
    refusal_reason: str | None = None
    creates_documents: bool = False

    def assess(self, updates: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return this collection's updates, with ``refused`` true for those that would violate its rules."""
        return self.flag_refused(
            filter_by_collection(updates, self.collection), existing_df
        )

    def changes(self, validated_df: DataFrame) -> DataFrame:
        """Aggregate accepted updates with a non-null key into net changes."""
        return self.reduce(validated_df.filter(isnotnull("doc_key") & ~col("refused")))

    def refusals(self, validated_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return rejected updates that match an existing document, with the rejection ``reason``."""
        existing_keys_df = existing_df.select(col(self.collection.key).alias("doc_key"))
        rejected_df = validated_df.filter("refused").join(
            existing_keys_df, "doc_key", "left_semi"
        )
        return rejected_df.withColumn("reason", lit(self.refusal_reason))

    def counts_per_key(self, validated_df: DataFrame) -> DataFrame:
        """Return ``update_count`` and ``refused_count`` for each document key in the updates."""
        return validated_df.groupBy(col("doc_key").alias(self.collection.key)).agg(
            count("*").alias("update_count"), count_if("refused").alias("refused_count")
        )

    def counts(self, validated_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return a single row with the total, matched, upserted, unmatched and rejected update counts."""
        key = self.collection.key
        per_key_df = self.counts_per_key(validated_df).join(
            existing_df.select(key, lit(True).alias("stored")), key, "left"
        )
        is_existing = isnotnull("stored")
        is_created = lit(self.creates_documents) & ~is_existing & isnotnull(key)
        unmatched_count = total(when(~is_existing & ~is_created, col("update_count")))
        return per_key_df.agg(
            lit(self.collection.name).alias("collection_name"),
            total("update_count").alias("update_count"),
            (total("update_count") - unmatched_count - count_if(is_created)).alias(
                "matched_count"
            ),
            count_if(is_created).alias("upserted_count"),
            unmatched_count.alias("unmatched_count"),
            total(when(is_existing, col("refused_count"))).alias("refused_count"),
        )


# Adjust stock within STOCK_RANGE, set the change timestamp and append the tag if not already present.
PRODUCT_UPDATER = Updater(
    PRODUCTS,
    _validate_product_updates,
    _aggregate_product_updates,
    _apply_product_changes,
    "stock_out_of_range",
)
# Set the new status, if valid, and append it to the order's status history.
ORDER_UPDATER = Updater(
    ORDERS,
    _validate_order_updates,
    _aggregate_order_updates,
    _apply_order_changes,
    "invalid_status",
)
# Upsert by session ID, setting only the update's non-null fields.
CART_UPDATER = Updater(
    CARTS,
    _validate_cart_updates,
    _aggregate_cart_updates,
    _apply_cart_changes,
    creates_documents=True,
)
UPDATERS = (PRODUCT_UPDATER, ORDER_UPDATER, CART_UPDATER)
