"""Schemas, unique keys and validation rules for the shop's four collections."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from millrace.operators.documents import (
    Rule,
    at_least,
    list_of,
    object_with,
    one_of,
    present,
)

# Allowed values of the two enum fields, and the statuses of an open order.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
ORDER_STATUSES = ("created", "paid", "packed", "shipped", "delivered", "cancelled")
OPEN_STATUSES = ("paid", "packed", "shipped")


@dataclass(frozen=True, eq=False)
class Collection:
    """Definition of a document collection. The first of ``unique_keys`` is the primary key.

    Documents are partitioned by the week of ``dated_by`` if set, otherwise by the hash of the primary key.
    """

    name: str
    table: str
    schema: str
    unique_keys: tuple[str, ...]
    rules: Mapping[str, Rule]
    dated_by: str | None = None

    @property
    def key(self) -> str:
        return self.unique_keys[0]


CUSTOMERS = Collection(
    name="customers",
    table="shop_customers",
    schema="""
        customer_id string, email string, loyalty_tier string, name struct<first:string,last:string>,
        address struct<street:string,city:string,postal_code:string,country:string>,
        interests array<string>, preferred_channels array<string>, created_at timestamp""",
    unique_keys=("customer_id", "email"),
    rules={
        "customer_id": present,
        "email": present,
        "loyalty_tier": one_of(*LOYALTY_TIERS),
        "name": object_with(first=present, last=present),
        "address": object_with(city=present, country=present),
        "created_at": present,
    },
)

PRODUCTS = Collection(
    name="products",
    table="shop_products",
    schema="""
        sku string, name string, category string, brand string, price_eur int, tags array<string>,
        description string, inventory struct<in_stock:int,reorder_level:int,warehouse:string>,
        active boolean, created_at timestamp, last_change_at timestamp""",
    unique_keys=("sku",),
    rules={
        "sku": present,
        "name": present,
        "category": present,
        "price_eur": at_least(1),
        "inventory": object_with(
            in_stock=at_least(0), reorder_level=at_least(0), warehouse=present
        ),
        "active": present,
        "created_at": present,
    },
)

ORDERS = Collection(
    name="orders",
    table="shop_orders",
    schema="""
        order_id string, customer_id string, ordered_at timestamp, status string,
        shipping_address struct<city:string,country:string>,
        items array<struct<sku:string,name:string,category:string,quantity:int,unit_price_eur:int>>,
        totals struct<subtotal_eur:int,shipping_eur:int,tax_eur:int,grand_total_eur:int>,
        payment struct<method:string,paid_at:timestamp>,
        status_history array<struct<status:string,at:timestamp,note:string>>""",
    unique_keys=("order_id",),
    rules={
        "order_id": present,
        "customer_id": present,
        "ordered_at": present,
        "status": one_of(*ORDER_STATUSES),
        "shipping_address": object_with(city=present, country=present),
        "items": list_of(
            object_with(
                sku=present,
                name=present,
                category=present,
                quantity=at_least(1),
                unit_price_eur=at_least(1),
            ),
            min_items=1,
        ),
        "totals": object_with(
            subtotal_eur=at_least(0),
            shipping_eur=at_least(0),
            tax_eur=at_least(0),
            grand_total_eur=at_least(0),
        ),
    },
    dated_by="ordered_at",
)

CARTS = Collection(
    name="carts",
    table="cart_sessions",
    schema="""
        session_id string, customer_id string, items array<struct<sku:string,quantity:int>>,
        last_seen_at timestamp, expires_at timestamp""",
    unique_keys=("session_id",),
    rules={"session_id": present},
    dated_by="last_seen_at",
)

COLLECTIONS = (CUSTOMERS, PRODUCTS, ORDERS, CARTS)
