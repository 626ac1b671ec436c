"""Shop tests on a small dataset with hand-computed results. All customers and products are fictional."""

import pytest

from millrace.plans.search.index import TermIndex
from millrace.plans.shop import reports, workday
from millrace.plans.shop.audit import audit_consistency
from millrace.plans.shop.collections import CARTS, CUSTOMERS, ORDERS, PRODUCTS
from millrace.plans.shop.store import Shop
from millrace.plans.shop.updates import PRODUCT_UPDATER
from millrace.sources.keyed import KeyedTable
from tests.shop_documents import (
    make_customer,
    make_inbox_df,
    order,
    make_product,
    make_updates_df,
)
from tests.support import collect_records, stopped_after, collect_sorted_tuples, utc

AS_OF_TIME = utc(2026, 5, 1)
CATALOGUE = {
    "CAM": ("video", 300),
    "MIC": ("audio", 80),
    "LAMP": ("light", 40),
    "GONE": ("audio", 5),
}


def _make_catalogue_product(sku, name, in_stock, **fields):
    return make_product(
        sku,
        name,
        in_stock,
        category=CATALOGUE[sku][0],
        price_eur=CATALOGUE[sku][1],
        **fields,
    )


def _make_order(order_id, customer_id, status, subtotal, grand_total, **quantities):
    items = [
        {
            "sku": sku,
            "name": sku,
            "category": CATALOGUE[sku][0],
            "quantity": quantity,
            "unit_price_eur": CATALOGUE[sku][1],
        }
        for sku, quantity in quantities.items()
    ]
    totals = {
        "subtotal_eur": subtotal,
        "shipping_eur": 5,
        "tax_eur": 0,
        "grand_total_eur": grand_total,
    }
    history = [{"status": "created"}, {"status": status}]
    return order(
        order_id,
        customer_id=customer_id,
        status=status,
        items=items,
        totals=totals,
        status_history=history,
    )


def _make_cart(session_id, customer_id, expires_on, **quantities):
    items = [{"sku": sku, "quantity": quantity} for sku, quantity in quantities.items()]
    expires_at = expires_on and f"{expires_on}T00:00:00Z"
    return {
        "session_id": session_id,
        "customer_id": customer_id,
        "items": items,
        "expires_at": expires_at,
    }


DOCUMENTS = {
    "customers": [
        make_customer("C1", "one@example.org"),
        make_customer("C2", "two@example.org") | {"loyalty_tier": "silver"},
        make_customer("C3", "three@example.org") | {"loyalty_tier": "platinum"},
        make_customer("C4", "four@example.org")
        | {"address": {"city": "Bonn", "country": "DE"}},
    ],
    "products": [
        _make_catalogue_product("CAM", "Wireless Camera", 8, tags=["streaming"]),
        _make_catalogue_product(
            "MIC", "Wireless Microphone", 1, tags=["streaming", "studio"]
        ),
        _make_catalogue_product(
            "LAMP", "Desk Lamp", 0, tags=["Streaming"], active=False
        ),
    ],
    "orders": [
        _make_order("O1", "C1", "delivered", 460, 465, CAM=1, MIC=2),
        _make_order("O2", "C2", "packed", 600, 605, CAM=2),
        _make_order("O3", "C1", "paid", 200, 205, MIC=1, LAMP=3),
        _make_order("O4", "C3", "cancelled", 41, 46, LAMP=1),
        _make_order("O5", "C9", "paid", 245, 999, MIC=3, GONE=1),
    ],
    "carts": [
        _make_cart("S1", "C1", "2026-05-02", CAM=1, LAMP=2, GONE=1),
        _make_cart("S2", "C8", "2026-05-01", MIC=1),
        _make_cart("S3", None, None),
    ],
}


def _create_populated_shop(spark, location) -> Shop:
    shop = Shop(spark, str(location))
    shop.reload(
        make_inbox_df(
            spark,
            *(
                (name, document)
                for name, documents in DOCUMENTS.items()
                for document in documents
            ),
        )
    )
    return shop


def _collect_in_order(df):
    return [tuple(record.values()) for record in collect_records(df)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return _create_populated_shop(spark, tmp_path_factory.mktemp("shop")).read_all()


def test_counts_and_filters(stored):
    assert collect_sorted_tuples(reports.collection_counts(stored)) == [
        ("carts", 3),
        ("customers", 4),
        ("orders", 5),
        ("products", 3),
    ]
    assert _collect_in_order(
        reports.premium_customers(stored[CUSTOMERS], "Berlin", ["gold", "platinum"])
    ) == [
        ("C1", "one@example.org", "gold"),
        ("C3", "three@example.org", "platinum"),
    ]
    assert collect_sorted_tuples(
        reports.products_by_tag(stored[PRODUCTS], "streaming"), "sku"
    ) == [("CAM",), ("MIC",)]


def test_rankings_include_cancelled_orders_and_exclude_unknown_customers(stored):
    orders = stored[ORDERS]
    customers = stored[CUSTOMERS]
    assert _collect_in_order(reports.category_revenue(orders)) == [
        ("video", 3, 900),
        ("audio", 7, 485),
        ("light", 4, 160),
    ]
    assert _collect_in_order(reports.customer_revenue(orders, customers)) == [
        ("C1", "Ada Example", 670, 2),
        ("C2", "Ada Example", 605, 1),
        ("C3", "Ada Example", 46, 1),
    ]
    assert _collect_in_order(reports.open_orders(orders, customers)) == [
        ("O2", "packed", "two@example.org", 605),
        ("O3", "paid", "one@example.org", 205),
    ]


def test_order_pages_include_customers_without_orders(stored):
    pages = reports.customers_with_order_pages(stored[CUSTOMERS], stored[ORDERS], 1)
    assert collect_sorted_tuples(
        pages, "customer_id", "page", "order_list.order_id"
    ) == [
        ("C1", 1, ["O1"]),
        ("C1", 2, ["O3"]),
        ("C2", 1, ["O2"]),
        ("C3", 1, ["O4"]),
        ("C4", 1, []),
    ]


def test_reorder_list_cart_values_and_audit(stored):
    assert collect_sorted_tuples(
        reports.reorder_list(stored[PRODUCTS], stored[ORDERS])
    ) == [("MIC", "north", 1, 1, 2, 4)]
    cart_values = reports.live_cart_values(stored[CARTS], stored[PRODUCTS], AS_OF_TIME)
    assert collect_sorted_tuples(cart_values) == [
        ("S1", "C1", 3, 1, 380),
        ("S3", None, 0, 0, 0),
    ]
    audit = audit_consistency(
        stored[ORDERS], stored[CUSTOMERS], stored[PRODUCTS], stored[CARTS]
    )
    assert collect_sorted_tuples(audit, "metric_value", "status") == [(1, "fail")] * 5


@pytest.mark.parametrize(
    "last_step", [(KeyedTable, "insert"), (Shop, "update"), (Shop, "expire_carts")]
)
def test_end_to_end_run_is_idempotent_after_failure(spark, tmp_path, last_step):
    shop = _create_populated_shop(spark, tmp_path / "shop")
    make_inbox_df(
        spark,
        ("customers", make_customer("C5", "one@example.org")),
        ("customers", make_customer("C9", "nine@example.org")),
        ("orders", _make_order("O6", "C4", "created", 40, 45, LAMP=1)),
        ("orders", _make_order("O7", "C4", "lost", 0, 0)),
        ("carts", _make_cart("S4", None, "2026-04-25")),
        ("toys", {}),
    ).write.json(f"{tmp_path}/inbox")
    make_updates_df(
        spark,
        ("products", "CAM", {"stock_delta": -1, "add_tag": "featured"}),
        ("products", "MIC", {"stock_delta": -2}),
        ("orders", "O6", {"new_status": "shipped"}),
        ("carts", "S5", {"customer_id": "C2"}),
        ("carts", "S5", {"customer_id": "C3"}),
    ).write.parquet(f"{tmp_path}/updates")

    def run():
        inputs = f"{tmp_path}/inbox", f"{tmp_path}/updates"
        return workday.run_with_inserts(
            spark, *inputs, "monday", shop.location, f"{tmp_path}/reports", AS_OF_TIME
        )

    def read_report(name, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/reports/{name}"), *columns
        )

    with stopped_after(*last_step):
        run()
    assert collect_sorted_tuples(run()) == [
        ("carts", 1, 0, 0, 1, 1, 0, 2, 3),
        ("customers", 1, 0, 1, 0, 0, 0, 0, 5),
        ("orders", 1, 1, 0, 1, 0, 0, 0, 6),
        ("products", 0, 0, 0, 1, 0, 1, 0, 3),
    ]
    assert collect_sorted_tuples(
        shop.read(PRODUCTS), "sku", "inventory.in_stock", "tags"
    )[0] == ("CAM", 7, ["streaming", "featured"])
    assert collect_sorted_tuples(
        reports.order_progress(shop.read(ORDERS)).drop("status_history")
    )[-1] == ("O6", "shipped", 3)
    assert collect_sorted_tuples(shop.read(CARTS), "session_id", "customer_id") == [
        ("S1", "C1"),
        ("S3", None),
        ("S5", "C3"),
    ]
    assert collect_sorted_tuples(shop.refused_lines.read(), "line_id", "outcome") == [
        (0, "duplicate_email"),
        (3, "invalid"),
    ]
    assert collect_sorted_tuples(
        shop.refused_updates("monday", PRODUCTS).read(), "update_id", "reason"
    ) == [(1, "stock_out_of_range")]
    assert read_report("open_orders", "order_id") == [
        ("O2",),
        ("O3",),
        ("O5",),
        ("O6",),
    ]
    assert read_report("search_hits", "position", "sku") == [(1, "CAM"), (2, "MIC")]


def test_single_product_update_rewrites_one_bucket_per_table(spark, tmp_path):
    shop = Shop(spark, f"{tmp_path}/shop")
    index = TermIndex(spark, f"{tmp_path}/terms")
    shop.insert(
        make_inbox_df(
            spark, *(("products", make_product(f"P{n}", "Lamp", 1)) for n in range(100))
        ),
        PRODUCTS,
    )
    index.follow(shop.table(PRODUCTS))
    assert collect_sorted_tuples(index.vocabulary()) == [("lamp", 100, 100)]
    shop.update(
        make_updates_df(spark, ("products", "P7", {"add_tag": "new"})),
        PRODUCT_UPDATER,
        "one",
    )
    index.follow(shop.table(PRODUCTS))
    assert collect_sorted_tuples(index.vocabulary()) == [
        ("lamp", 100, 100),
        ("new", 1, 1),
    ]
    for table in (shop.table(PRODUCTS), index.table, index.term_totals):
        assert (
            len(table.version().folders) == 8
            and len(table.version().changed_since(1)) == 1
        )
