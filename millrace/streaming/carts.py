"""Apply a stream of partial updates to the shop's carts, accounting for cart expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from millrace.operators.merge import upsert
from millrace.operators.ordering import BLOCK_ROWS, with_previous_non_null
from millrace.plans.shop.collections import CARTS
from millrace.plans.shop.store import Shop
from millrace.plans.shop.updates import CART_FIELDS, UPDATE_SCHEMA
from millrace.plans.shop.validation import filter_by_collection
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_parquet_stream,
    run_batches,
)

MIN_UPDATE_ID = -(2**63)


def select_cart_updates(updates: DataFrame) -> DataFrame:
    """Select cart updates with a non-null session ID, renaming columns to match the cart schema."""
    fields = [col(source).alias(name) for name, source in CART_FIELDS.items()]
    cart_updates = filter_by_collection(updates, CARTS).select(
        col("doc_key").alias("session_id"), "update_id", *fields
    )
    return cart_updates.filter(isnotnull("session_id"))


def apply_with_expiry(
    carts: DataFrame, steps: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Apply the updates in ``steps`` to ``carts``, resetting an expired cart before updating it.

    Updates need no sequential replay. Each expiry time can reset the cart once, at the first
    update issued at or after it. Each field keeps its latest non-null value unless that value
    predates the last reset. An existing cart is treated as its session's first update.
    """
    affected_carts = carts.join(
        steps.select("session_id").distinct(), "session_id", "left_semi"
    )
    steps = steps.unionByName(
        affected_carts.withColumn("update_id", lit(MIN_UPDATE_ID))
    )
    versioned = steps.withColumns(
        {
            name: when(isnotnull(name), struct("update_id", col(name).alias("value")))
            for name in CART_FIELDS
        }
    )
    versioned = with_previous_non_null(
        versioned,
        "session_id",
        "update_id",
        "expires_at",
        "expiry_in_force",
        block_rows,
    )

    latest_values = [F.max(name).alias(name) for name in CART_FIELDS]
    is_expired = col("last_seen_at.value") >= col("expiry_in_force.value")
    per_expiry = versioned.groupBy(
        "session_id", col("expiry_in_force.update_id").alias("set_by")
    ).agg(F.min(when(is_expired, col("update_id"))).alias("emptied_by"), *latest_values)
    per_cart = per_expiry.groupBy("session_id").agg(
        F.max("emptied_by").alias("emptied_by"), *latest_values
    )
    last_reset_id = coalesce("emptied_by", lit(MIN_UPDATE_ID))
    fields = [
        when(col(name)["update_id"] >= last_reset_id, col(name)["value"]).alias(name)
        for name in CART_FIELDS
    ]
    return upsert(carts, per_cart.select("session_id", *fields), ["session_id"])


def consume_cart_updates(
    shop: Shop, input_dir: str, trigger: Pace = AVAILABLE_NOW
) -> None:
    """Apply cart updates from ``input_dir`` exactly once. They must arrive in ``update_id`` order.

    Expired carts are retained until ``Shop.expire_carts`` runs, as a late update may still extend one.
    """
    carts = shop.table(CARTS)
    updates = select_cart_updates(
        read_parquet_stream(shop.spark, input_dir, UPDATE_SCHEMA, trigger)
    )
    checkpoint_dir = f"{shop.location}/progress/cart_updates"
    run_batches(
        updates,
        lambda batch_df, label: carts.merge(batch_df, apply_with_expiry, label=label),
        checkpoint_dir,
        trigger,
    )
