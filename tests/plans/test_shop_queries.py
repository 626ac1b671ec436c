"""Test the shop queries on full tables against SQL or Python reference implementations."""

import pytest

from millrace.plans.shop import queries, sql
from tests.support import (
    assert_matches_sql,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)

REFERENCE_SQL = {
    queries.validate_customers: sql.CUSTOMER_VALIDITY,
    queries.validate_products: sql.PRODUCT_VALIDITY,
    queries.validate_orders: sql.ORDER_VALIDITY,
    queries.insert_orders: sql.INSERTED_ORDERS,
    queries.duplicate_keys: sql.DUPLICATE_KEYS,
    queries.product_updates: sql.UPDATED_PRODUCTS,
    queries.order_status_updates: sql.UPDATED_ORDERS,
    queries.cart_upsert: sql.UPSERTED_CARTS,
    queries.update_counts: sql.UPDATE_COUNTS,
    queries.cart_expiry: sql.LIVE_CARTS,
    queries.collection_counts: sql.COLLECTION_COUNTS,
    queries.product_lookup: sql.PRODUCT_LOOKUP,
    queries.order_lookup: sql.ORDER_LOOKUP,
    queries.order_lines: sql.ORDER_LINES,
    queries.customer_orders_nested: sql.CUSTOMERS_WITH_ORDERS,
    queries.customer_order_pages: sql.CUSTOMERS_WITH_ORDER_PAGES,
    queries.top_products_per_category: sql.TOP_PRODUCTS_PER_CATEGORY,
    queries.reorder_list: sql.REORDER_LIST,
    queries.cart_live_value: sql.LIVE_CART_VALUES,
    queries.consistency_audit: sql.CONSISTENCY_AUDIT,
}
ORDERED_REFERENCE_SQL = {
    queries.update_and_report: sql.OPEN_ORDERS_AFTER_UPDATES,
    queries.premium_customers: sql.PREMIUM_CUSTOMERS,
    queries.products_by_tag: sql.PRODUCTS_BY_TAG,
    queries.category_revenue: sql.CATEGORY_REVENUE,
    queries.customer_revenue: sql.CUSTOMER_REVENUE,
    queries.open_orders: sql.OPEN_ORDERS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize("query", ORDERED_REFERENCE_SQL)
def test_matches_sql_in_order(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), ORDERED_REFERENCE_SQL[query], data_dir, ordered=True
    )


def test_customer_batch_insert_matches_sequential_inserts(spark, data_dir):
    _, existing_customers = run_sql(
        "SELECT customer_id, email FROM shop_customers", data_dir
    )
    seen_ids = {row[0] for row in existing_customers}
    seen_emails = {row[1] for row in existing_customers}
    inbox_sql = f"""{sql.INBOX_CTES}
        SELECT line_id, valid, j ->> 'customer_id', j ->> 'email' FROM customer_lines ORDER BY 1"""
    expected = []
    for line_id, is_valid, customer_id, email in run_sql(inbox_sql, data_dir)[1]:
        if not is_valid:
            expected.append((line_id, None, None, "invalid"))
        elif customer_id in seen_ids:
            expected.append((line_id, customer_id, email, "duplicate_customer_id"))
        elif email in seen_emails:
            expected.append((line_id, customer_id, email, "duplicate_email"))
        else:
            expected.append((line_id, customer_id, email, "inserted"))
            seen_ids.add(customer_id)
            seen_emails.add(email)
    assert collect_sorted_tuples(queries.insert_customers(spark, data_dir)) == expected


def test_approx_distinct_buyer_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = f"""{sql.SOLD_ITEMS_CTE} SELECT category, count(*), count(DISTINCT customer_id), count(DISTINCT sku)
        FROM sold WHERE category IS NOT NULL GROUP BY 1"""
    expected = {
        category: counts for category, *counts in run_sql(exact_counts_sql, data_dir)[1]
    }
    result = collect_records(queries.category_buyers_estimate(spark, data_dir))
    assert sorted(row["category"] for row in result) == sorted(expected)
    for row in result:
        line_count, buyer_count, product_count = expected[row["category"]]
        assert row["line_count"] == line_count
        assert row["buyers"] == pytest.approx(buyer_count, rel=0.05, abs=2)
        assert row["products"] == pytest.approx(product_count, rel=0.05, abs=2)


def test_end_to_end_run_reconciles_line_and_document_counts(spark, data_dir):
    initial_counts = dict(run_sql(sql.COLLECTION_COUNTS, data_dir)[1])
    inbox_counts = dict(
        run_sql(
            "SELECT collection_name, count(*) FROM shop_inbox GROUP BY 1", data_dir
        )[1]
    )
    run_summary = {
        row["collection_name"]: row
        for row in collect_records(queries.end_to_end_run(spark, data_dir))
    }
    assert run_summary.keys() == initial_counts.keys()
    assert run_summary["orders"]["inserted_count"] == len(
        run_sql(sql.INSERTED_ORDERS, data_dir)[1]
    )
    for name, row in run_summary.items():
        assert (
            row["inserted_count"] + row["invalid_count"] + row["duplicate_count"]
            == inbox_counts[name]
        )
        assert (
            row["doc_count"]
            == initial_counts[name]
            + row["inserted_count"]
            + row["upserted_count"]
            - row["expired_count"]
        )
