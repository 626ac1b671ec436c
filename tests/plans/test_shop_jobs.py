"""Tests for the jobs that modify the shop's stored collections. All documents are synthetic."""

import json
import re

import pytest

from millrace.operators.projection import select_with_missing_as_null
from millrace.plans.shop import workday
from millrace.plans.shop.collections import CARTS, CUSTOMERS, ORDERS, PRODUCTS
from millrace.plans.shop.store import Shop
from millrace.plans.shop.validation import (
    InvalidDocumentError,
    read_documents,
    read_inbox,
    store_validated,
)
from millrace.session import settings
from millrace.sources.keyed import KeyedTable
from millrace.sources.tables import BatchTable
from tests.shop_documents import (
    make_customer,
    make_inbox_df,
    order,
    make_product,
    make_updates_df,
)
from tests.support import (
    get_final_plan,
    collect_records,
    stopped_after,
    collect_sorted_tuples,
    utc,
)

CAMERA = make_product("CAM", "Wireless Camera", in_stock=8, tags=["streaming"])
CART = {
    "session_id": "S1",
    "expires_at": "2026-04-30T00:00:00Z",
    "items": [{"sku": "CAM", "quantity": "1"}],
}


@pytest.fixture
def shop(spark, tmp_path):
    shop = Shop(spark, str(tmp_path / "shop"))
    documents = [
        ("customers", make_customer("C1", "one@example.org")),
        ("products", CAMERA),
        ("products", make_product("MUG", "Mug", in_stock=0)),
        ("orders", order("O1", status="created")),
        ("carts", CART),
    ]
    shop.reload(make_inbox_df(spark, *documents))
    return shop


def test_reload_overwrites_all_collections_and_stores_rejected_lines(
    spark, shop, tmp_path
):
    assert collect_sorted_tuples(shop.read(CARTS)) == [
        ("S1", None, [{"sku": "CAM", "quantity": None}], None, utc(2026, 4, 30))
    ]
    invalid_order = order("O2", status="unknown", items=[])
    lines = [
        ("products", CAMERA),
        ("products", CAMERA),
        ("orders", invalid_order),
        ("toys", {}),
    ]
    make_inbox_df(spark, *lines).write.json(str(tmp_path / "inbox"))
    shop.reload(read_inbox(spark, str(tmp_path / "inbox")))
    assert [df.count() for df in shop.read_all().values()] == [0, 1, 0, 0]
    assert collect_sorted_tuples(
        shop.refused_lines.read(), "line_id", "doc", "outcome", "bad_fields"
    ) == [
        (1, json.dumps(CAMERA), "duplicate", []),
        (2, json.dumps(lines[2][1]), "invalid", ["items", "status"]),
        (3, "{}", "unknown_collection", None),
    ]


def test_read_documents_assigns_line_ids_in_file_order(spark, tmp_path):
    lines = [
        (name, json.dumps({"n": n}))
        for name in ("carts", "orders")
        for n in range(300, 0, -1)
    ]
    for file_name, file_lines in [
        ("carts.jsonl", lines[:300]),
        ("orders.1.jsonl", lines[300:]),
    ]:
        (tmp_path / file_name).write_text(
            "".join(f"{text}\n\n" for _, text in file_lines)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted_tuples(read_documents(spark, str(tmp_path))) == [
            (n, *line) for n, line in enumerate(lines, 1)
        ]


def test_rejected_customer_does_not_reserve_keys_and_insert_is_idempotent(spark, shop):
    sign_ups = [
        ("C2", "a"),
        ("C2", "b"),
        ("C3", "b"),
        ("C4", "one@example.org"),
        ("C4", "c"),
    ]
    inbox_df = make_inbox_df(
        spark, *(("customers", make_customer(*sign_up)) for sign_up in sign_ups)
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(
            shop.insert(inbox_df, CUSTOMERS), "line_id", "outcome"
        )
    ]
    assert outcomes == [
        "inserted",
        "duplicate_customer_id",
        "inserted",
        "duplicate_email",
        "inserted",
    ]
    assert collect_sorted_tuples(shop.refused_lines.read(), "line_id") == [(1,), (3,)]
    shop.insert(inbox_df, CUSTOMERS)
    assert collect_sorted_tuples(shop.read(CUSTOMERS), "customer_id", "email") == [
        ("C1", "one@example.org"),
        *sign_ups[::2],
    ]
    assert collect_sorted_tuples(shop.refused_lines.read(), "line_id") == [(1,), (3,)]


def test_insert_retry_does_not_duplicate_rejected_lines(spark, shop):
    inbox_df = make_inbox_df(spark, ("orders", order("O1")), ("orders", order("O2")))
    with stopped_after(BatchTable, "add_once"):
        shop.insert(inbox_df, ORDERS)
    shop.insert(inbox_df, ORDERS)
    assert collect_sorted_tuples(shop.read(ORDERS), "order_id") == [("O1",), ("O2",)]
    assert collect_sorted_tuples(shop.refused_lines.read(), "line_id", "outcome") == [
        (0, "duplicate_order_id")
    ]


def test_small_batch_does_not_shuffle_existing_ids(spark, shop):
    existing_ids_df = spark.range(50_000).selectExpr("concat('O', id) AS order_id")
    shop.table(ORDERS).replace(
        select_with_missing_as_null(existing_ids_df, ORDERS.schema)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        with shop.assess(
            make_inbox_df(spark, ("orders", order("O2")), ("orders", order("new"))),
            ORDERS,
        ) as outcomes_df:
            plan = get_final_plan(outcomes_df)
    assert re.search("BroadcastHashJoin.*LeftSemi", plan) and not re.search(
        "(SortMerge|ShuffledHash)Join", plan
    )


def test_rerun_after_failure_applies_each_update_exactly_once(spark, shop, tmp_path):
    updates_df = make_updates_df(
        spark,
        ("products", "CAM", {"stock_delta": -1, "add_tag": "featured"}),
        ("products", "MUG", {"stock_delta": -1, "add_tag": "featured"}),
        ("orders", "O1", {"new_status": "shipped", "note": "handed over"}),
        ("orders", "O1", {"new_status": "lost"}),
        ("orders", "O9", {"new_status": "lost"}),
        ("carts", "S2", {"customer_id": "C1"}),
    )

    def run():
        return workday.run(
            spark,
            updates_df,
            "monday",
            shop.location,
            str(tmp_path / "reports"),
            phrase="featured",
        )

    def read_report(name, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "reports" / name)), *columns
        )

    with stopped_after(KeyedTable, "merge"):
        run()
    assert collect_sorted_tuples(run()) == [("O1", "shipped", "one@example.org", 20)]
    assert collect_sorted_tuples(
        shop.read(PRODUCTS), "name", "inventory.in_stock", "tags"
    ) == [
        ("Mug", 0, None),
        ("Wireless Camera", 7, ["streaming", "featured"]),
    ]
    (stored_order,) = collect_records(shop.read(ORDERS))
    assert stored_order["status_history"] == [
        {"status": "shipped", "at": None, "note": "handed over"}
    ]
    assert collect_sorted_tuples(
        shop.refused_updates("monday", PRODUCTS).read(), "update_id"
    ) == [(1,)]
    assert collect_sorted_tuples(
        shop.refused_updates("monday", ORDERS).read(), "update_id"
    ) == [(3,)]
    assert read_report("update_counts") == [
        ("carts", 1, 0, 1, 0, 0),
        ("orders", 3, 2, 0, 1, 1),
        ("products", 2, 2, 0, 0, 1),
    ]
    assert read_report("category_revenue") == [("video", 2, 20)]
    assert read_report("customer_revenue") == [("C1", "Ada Example", 20, 1)]
    assert read_report("premium_customers", "customer_id") == [("C1",)]
    assert (
        read_report("tagged_products", "sku")
        == read_report("search_hits", "sku")
        == [("CAM",)]
    )


def test_cart_expiry_cutoff_is_inclusive(shop):
    assert [shop.expire_carts(utc(2026, 4, day)) for day in (29, 30, 30)] == [0, 1, 0]
    assert shop.read(CARTS).count() == 0


def test_strict_validation_failure_writes_no_output(spark, tmp_path):
    inbox_df = make_inbox_df(
        spark, ("products", CAMERA), ("products", CAMERA | {"price_eur": 0})
    )
    path = tmp_path / "checked"
    with pytest.raises(InvalidDocumentError, match="line 1: bad price_eur"):
        store_validated(inbox_df, PRODUCTS, str(path), strict=True)
    assert not path.exists()
    store_validated(inbox_df, PRODUCTS, str(path))
    assert collect_sorted_tuples(
        spark.read.parquet(str(path / "valid=true")), "document.sku"
    ) == [("CAM",)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(path / "valid=false")), "bad_fields"
    ) == [(["price_eur"],)]
