"""Test data builders for shop documents and updates. All people and addresses are fictional."""

import json

from pyspark.sql.types import StructType

from millrace.plans.shop.updates import UPDATE_SCHEMA
from millrace.plans.shop.validation import INBOX_SCHEMA
from millrace.sources.datasets import from_records

TIMESTAMP = "2026-04-24T10:00:00Z"
ADDRESS = {"city": "Berlin", "country": "DE"}


def make_customer(customer_id: str, email: str) -> dict:
    defaults = {
        "loyalty_tier": "gold",
        "name": {"first": "Ada", "last": "Example"},
        "address": ADDRESS,
        "created_at": TIMESTAMP,
    }
    return {"customer_id": customer_id, "email": email} | defaults


def make_product(sku: str, name: str, in_stock: int, **fields) -> dict:
    inventory = {"in_stock": in_stock, "reorder_level": 1, "warehouse": "north"}
    defaults = {
        "category": "video",
        "price_eur": 10,
        "active": True,
        "created_at": TIMESTAMP,
    }
    return {"sku": sku, "name": name, "inventory": inventory} | defaults | fields


def order(order_id: str, **fields) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "status": "paid",
        "items": [
            {
                "sku": "CAM",
                "name": "Camera",
                "category": "video",
                "quantity": 1,
                "unit_price_eur": 10,
            }
        ]
        * 2,
        "totals": {
            "subtotal_eur": 20,
            "shipping_eur": 0,
            "tax_eur": 0,
            "grand_total_eur": 20,
        },
        "shipping_address": ADDRESS,
        "ordered_at": TIMESTAMP,
    } | fields


def make_inbox_df(spark, *lines: tuple[str, dict]):
    """Build an inbox DataFrame from (collection name, document) pairs, with line IDs starting at 0."""
    rows = [(n, name, json.dumps(document)) for n, (name, document) in enumerate(lines)]
    return from_records(spark, rows, INBOX_SCHEMA)


def make_updates_df(spark, *updates: tuple[str, str, dict]):
    """Build an updates DataFrame from (collection name, key, field values) tuples, with update IDs starting at 0."""
    fields = StructType.fromDDL(UPDATE_SCHEMA).names[3:]
    rows = [
        (n, name, key, *map(values.get, fields))
        for n, (name, key, values) in enumerate(updates)
    ]
    return from_records(spark, rows, UPDATE_SCHEMA)
