"""Referential integrity and consistency checks that per-document validation does not cover."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, count_if, isnotnull, lit

from millrace.functions.numbers import total, to_long_or_zero
from millrace.operators.quality import check_results
from millrace.plans.shop.reports import explode_items


def _count_orphan_rows(
    child: DataFrame, parent: DataFrame, key: str, check_name: str
) -> DataFrame:
    """Count child rows with no matching parent. Pre-aggregating by key prevents a hot key from skewing the join."""
    return (
        child.groupBy(key)
        .count()
        .join(parent.select(key), key, "left_anti")
        .agg(total("count").alias(check_name))
    )


def audit_consistency(
    orders: DataFrame, customers: DataFrame, products: DataFrame, carts: DataFrame
) -> DataFrame:
    """Count orphaned references between collections and orders with mismatched totals."""
    subtotal, shipping, tax, grand_total = (
        to_long_or_zero(col(f"totals.{name}_eur"))
        for name in ("subtotal", "shipping", "tax", "grand_total")
    )
    items_total = aggregate(
        "items",
        lit(0).cast("decimal(38,0)"),
        lambda acc, item: acc
        + to_long_or_zero(item["quantity"]) * to_long_or_zero(item["unit_price_eur"]),
    )
    metrics = [
        _count_orphan_rows(orders, customers, "customer_id", "orders_without_customer"),
        _count_orphan_rows(
            carts.filter(isnotnull("customer_id")),
            customers,
            "customer_id",
            "carts_without_customer",
        ),
        _count_orphan_rows(
            explode_items(orders), products, "sku", "items_without_product"
        ),
        orders.agg(
            count_if(subtotal != coalesce(items_total, lit(0))).alias(
                "subtotal_mismatch"
            ),
            count_if(grand_total != subtotal + shipping + tax).alias(
                "grand_total_mismatch"
            ),
        ),
    ]
    return reduce(DataFrame.union, map(check_results, metrics))
