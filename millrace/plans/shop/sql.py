"""DuckDB reference queries that produce the expected results for the shop's Spark job tests."""

from millrace.functions.sql import instant

STATUSES = "('created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled')"
OPEN_STATUSES = "('paid', 'packed', 'shipped')"
IS_UNEXPIRED = "(expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-05-01 00:00:00Z')"


def _string_checks_sql(*paths: str, of: str = "j") -> str:
    return " AND ".join(f"json_type({of}, '$.{path}') = 'VARCHAR'" for path in paths)


def _integer_checks_sql(minimum: int, *paths: str, of: str = "j") -> str:
    return " AND ".join(
        f"json_type({of}, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND try_cast({of} ->> '$.{path}' AS INT) >= {minimum}"
        for path in paths
    )


def _json_timestamp_sql(path: str) -> str:
    return instant(f"(j ->> '$.{path}')", require_time=True)


def _validation_sql(collection: str, **rules: str) -> str:
    violation_exprs = ", ".join(
        f"CASE WHEN ({rules[name]}) IS NOT TRUE THEN '{name}' END"
        for name in sorted(rules)
    )
    return f"""SELECT line_id, j, if(j IS NULL, ['document'], [f FOR f IN [{violation_exprs}] IF f IS NOT NULL]) AS bad_fields,
        len(bad_fields) = 0 AS valid FROM inbox WHERE collection_name = '{collection}'"""


def _last_non_null_sql(field: str) -> str:
    return f"arg_max({field}, update_id) FILTER ({field} IS NOT NULL)"


VALID_ITEM = f"""{_string_checks_sql("sku", "name", "category", of="item")}
    AND {_integer_checks_sql(1, "quantity", "unit_price_eur", of="item")}"""
CUSTOMER_LINES = _validation_sql(
    "customers",
    customer_id=_string_checks_sql("customer_id"),
    email=_string_checks_sql("email"),
    name=_string_checks_sql("name.first", "name.last"),
    address=_string_checks_sql("address.city", "address.country"),
    loyalty_tier="(j ->> '$.loyalty_tier') IN ('bronze', 'silver', 'gold', 'platinum')",
    created_at=f"{_json_timestamp_sql('created_at')} IS NOT NULL",
)
PRODUCT_LINES = _validation_sql(
    "products",
    sku=_string_checks_sql("sku"),
    name=_string_checks_sql("name"),
    category=_string_checks_sql("category"),
    price_eur=_integer_checks_sql(1, "price_eur"),
    inventory=f"{_integer_checks_sql(0, 'inventory.in_stock', 'inventory.reorder_level')} AND {_string_checks_sql('inventory.warehouse')}",
    active="json_type(j, '$.active') = 'BOOLEAN'",
    created_at=f"{_json_timestamp_sql('created_at')} IS NOT NULL",
)
ORDER_DOCUMENT_LINES = _validation_sql(
    "orders",
    order_id=_string_checks_sql("order_id"),
    customer_id=_string_checks_sql("customer_id"),
    status=f"(j ->> '$.status') IN {STATUSES}",
    items=f"list_bool_and([({VALID_ITEM}) IS TRUE FOR item IN json_extract(j, '$.items[*]')])",
    totals=_integer_checks_sql(
        0,
        "totals.subtotal_eur",
        "totals.shipping_eur",
        "totals.tax_eur",
        "totals.grand_total_eur",
    ),
    shipping_address=_string_checks_sql(
        "shipping_address.city", "shipping_address.country"
    ),
    ordered_at=f"{_json_timestamp_sql('ordered_at')} IS NOT NULL",
)

INBOX_CTES = f"""
WITH inbox AS (
    SELECT line_id, collection_name, CASE WHEN json_type(try_cast(doc AS JSON)) = 'OBJECT' THEN doc END::JSON AS j
    FROM shop_inbox
), customer_lines AS ({CUSTOMER_LINES}), product_lines AS ({PRODUCT_LINES}), order_lines AS ({ORDER_DOCUMENT_LINES}),
new_orders AS (
    SELECT j ->> '$.order_id' AS order_id, line_id, j ->> '$.customer_id' AS customer_id,
        {_json_timestamp_sql("ordered_at")} AS ordered_at, j ->> '$.status' AS status,
        from_json(j -> '$.shipping_address', '{{"city": "VARCHAR", "country": "VARCHAR"}}') AS shipping_address,
        from_json(j -> '$.items', '[{{"sku": "VARCHAR", "name": "VARCHAR", "category": "VARCHAR",
            "quantity": "INT", "unit_price_eur": "INT"}}]') AS items,
        from_json(j -> '$.totals', '{{"subtotal_eur": "INT", "shipping_eur": "INT", "tax_eur": "INT",
            "grand_total_eur": "INT"}}') AS totals
    FROM order_lines WHERE valid AND (j ->> '$.order_id') NOT IN (SELECT order_id FROM shop_orders)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY j ->> '$.order_id')
)"""

CUSTOMER_VALIDITY = (
    f"{INBOX_CTES} SELECT line_id, valid, bad_fields FROM customer_lines"
)
PRODUCT_VALIDITY = f"{INBOX_CTES} SELECT line_id, valid, bad_fields FROM product_lines"
ORDER_VALIDITY = f"{INBOX_CTES} SELECT line_id, valid, bad_fields FROM order_lines"
INSERTED_ORDERS = f"{INBOX_CTES} SELECT * FROM new_orders"

DUPLICATE_KEYS = f"""{INBOX_CTES}, offered AS (
    SELECT collection_name, key_name, j ->> key_name AS key_value, line_id
    FROM inbox JOIN (
        VALUES ('customers', 'customer_id'), ('customers', 'email'), ('products', 'sku'), ('orders', 'order_id'),
            ('carts', 'session_id')
    ) AS unique_keys (collection_name, key_name) USING (collection_name)
    WHERE json_type(j, key_name) = 'VARCHAR'
    UNION ALL SELECT 'customers', 'customer_id', customer_id, NULL FROM shop_customers
    UNION ALL SELECT 'customers', 'email', email, NULL FROM shop_customers
    UNION ALL SELECT 'products', 'sku', sku, NULL FROM shop_products
    UNION ALL SELECT 'orders', 'order_id', order_id, NULL FROM shop_orders
    UNION ALL SELECT 'carts', 'session_id', session_id, NULL FROM cart_sessions
)
SELECT collection_name, key_name, key_value, count(*) - count(line_id) AS stored_count,
    count(line_id) AS incoming_count, min(line_id) AS first_line_id
FROM offered GROUP BY 1, 2, 3 HAVING count(*) > 1"""

UPDATED_PRODUCTS = """
WITH RECURSIVE queued AS (
    SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY update_id) AS step
    FROM shop_updates WHERE collection_name = 'products'
), states AS (
    SELECT sku, inventory.in_stock AS in_stock, tags, NULL::TIMESTAMPTZ AS last_change_at,
        0::BIGINT AS applied_count, 0::BIGINT AS step
    FROM shop_products
    UNION ALL
    SELECT sku, if(fits, wanted, in_stock)::INT,
        CASE WHEN fits AND add_tag IS NOT NULL AND list_position(tags, add_tag) IS NULL
            THEN list_append(tags, add_tag) ELSE tags END,
        if(fits, coalesce(issued_at, last_change_at), last_change_at), applied_count + fits::INT, next_step
    FROM (
        SELECT s.*, add_tag, issued_at, q.step AS next_step,
            coalesce(in_stock, 0)::BIGINT + coalesce(stock_delta, 0) AS wanted, wanted BETWEEN 0 AND 2147483647 AS fits
        FROM states s JOIN queued q ON q.doc_key = s.sku AND q.step = s.step + 1
    )
)
SELECT sku, struct_pack(in_stock := s.in_stock, reorder_level := p.inventory.reorder_level,
    warehouse := p.inventory.warehouse) AS inventory, s.tags,
    last_change_at, applied_count, step - applied_count AS refused_count
FROM states s JOIN shop_products p USING (sku) QUALIFY step = max(step) OVER (PARTITION BY sku)"""

UPDATED_ORDERS = f"""
SELECT order_id, status, status_history, coalesce(len(status_history), 0)::INT AS history_length FROM (
    SELECT order_id, coalesce(last_status, status) AS status,
        CASE WHEN entries IS NULL THEN status_history ELSE coalesce(status_history, []) || entries END AS status_history
    FROM shop_orders LEFT JOIN (
        SELECT doc_key AS order_id, arg_max(new_status, update_id) AS last_status,
            list(struct_pack(status := new_status, "at" := issued_at, note := note) ORDER BY update_id) AS entries
        FROM shop_updates WHERE collection_name = 'orders' AND new_status IN {STATUSES} GROUP BY 1
    ) USING (order_id)
)"""

UPSERTED_CARTS = f"""
SELECT session_id, coalesce(u.customer_id, c.customer_id) AS customer_id, coalesce(u.items, c.items) AS items,
    coalesce(u.last_seen_at, c.last_seen_at) AS last_seen_at, coalesce(u.expires_at, c.expires_at) AS expires_at
FROM cart_sessions c FULL JOIN (
    SELECT doc_key AS session_id, {_last_non_null_sql("customer_id")} AS customer_id, {_last_non_null_sql("items")} AS items,
        {_last_non_null_sql("issued_at")} AS last_seen_at, {_last_non_null_sql("expires_at")} AS expires_at
    FROM shop_updates WHERE collection_name = 'carts' AND doc_key IS NOT NULL GROUP BY 1
) u USING (session_id)"""

UPDATE_COUNTS = f"""
WITH assessed AS (
    SELECT u.*, stored.doc_key IS NOT NULL AS is_stored,
        u.collection_name = 'carts' AND u.doc_key IS NOT NULL AND NOT is_stored AS is_new_cart,
        update_id = min(update_id) OVER (PARTITION BY u.collection_name, u.doc_key) AS is_first
    FROM shop_updates u LEFT JOIN (
        SELECT 'products' AS collection_name, sku AS doc_key FROM shop_products
        UNION ALL SELECT 'orders', order_id FROM shop_orders UNION ALL SELECT 'carts', session_id FROM cart_sessions
    ) stored ON u.collection_name = stored.collection_name AND u.doc_key = stored.doc_key
)
SELECT collection_name, count(update_id) AS update_count,
    count(*) FILTER (is_stored OR is_new_cart AND NOT is_first) AS matched_count,
    count(*) FILTER (is_new_cart AND is_first) AS upserted_count,
    count(*) FILTER (NOT is_stored AND NOT is_new_cart) AS unmatched_count,
    CASE collection_name
        WHEN 'products' THEN (SELECT coalesce(sum(refused_count), 0) FROM ({UPDATED_PRODUCTS}))
        WHEN 'orders' THEN count(*) FILTER (is_stored AND (new_status IN {STATUSES}) IS NOT TRUE)
        ELSE 0 END::BIGINT AS refused_count
FROM (VALUES ('products'), ('orders'), ('carts')) AS names (collection_name) LEFT JOIN assessed USING (collection_name)
GROUP BY 1"""

LIVE_CARTS = f"SELECT * FROM cart_sessions WHERE {IS_UNEXPIRED}"

OPEN_ORDERS = f"""
SELECT order_id, status, email AS customer_email, totals.grand_total_eur AS grand_total_eur
FROM shop_orders JOIN shop_customers USING (customer_id) WHERE status IN {OPEN_STATUSES}
ORDER BY grand_total_eur DESC NULLS LAST, order_id"""

OPEN_ORDERS_AFTER_UPDATES = f"""
SELECT order_id, updated.status, email AS customer_email, totals.grand_total_eur AS grand_total_eur
FROM shop_orders JOIN ({UPDATED_ORDERS}) updated USING (order_id) JOIN shop_customers USING (customer_id)
WHERE updated.status IN {OPEN_STATUSES} ORDER BY grand_total_eur DESC NULLS LAST, order_id"""

COLLECTION_COUNTS = """
SELECT 'customers' AS collection_name, count(*) AS doc_count FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'carts', count(*) FROM cart_sessions"""

PREMIUM_CUSTOMERS = """
SELECT customer_id, email, loyalty_tier FROM shop_customers
WHERE address.city = 'Berlin' AND loyalty_tier IN ('gold', 'platinum') ORDER BY customer_id"""

PRODUCTS_BY_TAG = "SELECT sku, name FROM shop_products WHERE list_contains(tags, 'streaming') ORDER BY sku"

PRODUCT_LOOKUP = """
SELECT doc_key AS sku, p.sku IS NOT NULL AS found,
    CASE WHEN found THEN struct_pack(in_stock := p.inventory.in_stock) END AS inventory,
    tags, CASE WHEN found THEN coalesce(len(tags), 0)::INT END AS tag_count,
    CASE WHEN found THEN list_position(tags, 'featured') IS NOT NULL END AS is_featured
FROM (SELECT DISTINCT doc_key FROM shop_updates WHERE collection_name = 'products' AND doc_key IS NOT NULL)
LEFT JOIN shop_products p ON p.sku = doc_key"""

ORDER_LOOKUP = """
SELECT doc_key AS order_id, o.order_id IS NOT NULL AS found, status, status_history,
    CASE WHEN found THEN coalesce(len(status_history), 0)::INT END AS history_length
FROM (SELECT DISTINCT doc_key FROM shop_updates WHERE collection_name = 'orders' AND doc_key IS NOT NULL)
LEFT JOIN shop_orders o ON o.order_id = doc_key"""

ORDER_LINES = """
SELECT order_id, line_no::INT AS line_no, customer_id, ordered_at, status, shipping_address.city AS shipping_city,
    item.sku, item.name, item.category, item.quantity, item.unit_price_eur,
    item.quantity::BIGINT * item.unit_price_eur AS line_revenue_eur
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line_no FROM shop_orders)"""

ORDER_ENTRIES_CTE = """
WITH entries AS (
    SELECT customer_id, struct_pack(order_id := order_id, ordered_at := ordered_at, status := status,
        grand_total_eur := totals.grand_total_eur) AS entry,
        row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id) AS place
    FROM shop_orders
)"""
ORDER_LIST = """coalesce(list(entry ORDER BY place) FILTER (place IS NOT NULL), []) AS order_list,
    count(place) AS order_count FROM shop_customers LEFT JOIN entries USING (customer_id) GROUP BY ALL"""

CUSTOMERS_WITH_ORDERS = f"{ORDER_ENTRIES_CTE} SELECT customer_id, email, {ORDER_LIST}"

CUSTOMERS_WITH_ORDER_PAGES = f"""{ORDER_ENTRIES_CTE}
SELECT customer_id, email, coalesce((place + 49) // 50, 1) AS page, {ORDER_LIST}"""

SOLD_ITEMS_CTE = """
WITH sold AS (
    SELECT order_id, customer_id, status, item.sku, item.category, coalesce(item.quantity, 0)::BIGINT AS units,
        units * coalesce(item.unit_price_eur, 0) AS revenue
    FROM (SELECT *, unnest(items) AS item FROM shop_orders) WHERE item IS NOT NULL
)"""

CATEGORY_REVENUE = f"""{SOLD_ITEMS_CTE}
SELECT category, sum(units)::BIGINT AS units_sold, sum(revenue)::BIGINT AS revenue_eur
FROM sold GROUP BY 1 ORDER BY revenue_eur DESC, category NULLS FIRST"""

CUSTOMER_REVENUE = """
SELECT customer_id, c.name.first || ' ' || c.name.last AS customer_name,
    coalesce(sum(totals.grand_total_eur), 0)::BIGINT AS total_revenue_eur, count(*) AS order_count
FROM shop_orders JOIN shop_customers c USING (customer_id) GROUP BY 1, 2 ORDER BY total_revenue_eur DESC, customer_id"""

TOP_PRODUCTS_PER_CATEGORY = f"""{SOLD_ITEMS_CTE}
SELECT sold.category,
    (row_number() OVER (PARTITION BY sold.category ORDER BY sum(revenue) DESC, sku))::INT AS "position",
    sku, name AS product_name, sum(units)::BIGINT AS units_sold, sum(revenue)::BIGINT AS revenue_eur
FROM sold LEFT JOIN shop_products USING (sku) WHERE sold.category IS NOT NULL AND sku IS NOT NULL
GROUP BY sold.category, sku, name QUALIFY "position" <= 5"""

REORDER_LIST = f"""{SOLD_ITEMS_CTE}
SELECT sku, inventory.warehouse, inventory.in_stock, inventory.reorder_level,
    count(DISTINCT order_id) AS open_orders, coalesce(sum(units), 0)::BIGINT AS open_units
FROM shop_products LEFT JOIN (SELECT * FROM sold WHERE status IN {OPEN_STATUSES}) USING (sku)
WHERE active AND inventory.in_stock <= inventory.reorder_level GROUP BY ALL"""

LIVE_CART_VALUES = f"""
SELECT session_id, customer_id, count(item) AS line_count, count(item) - count(p.sku) AS unknown_lines,
    coalesce(sum(item.quantity::BIGINT * price_eur), 0)::BIGINT AS value_eur
FROM (SELECT *, unnest(list_append(items, NULL)) AS item FROM cart_sessions WHERE {IS_UNEXPIRED})
LEFT JOIN shop_products p ON p.sku = item.sku GROUP BY 1, 2"""

CONSISTENCY_AUDIT = f"""{SOLD_ITEMS_CTE}, metrics AS (
    SELECT count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers)) AS orders_without_customer,
        (SELECT count(customer_id) FROM cart_sessions ANTI JOIN shop_customers USING (customer_id))
            AS carts_without_customer,
        (SELECT count(*) FROM sold ANTI JOIN shop_products USING (sku)) AS items_without_product,
        count(*) FILTER (coalesce(totals.subtotal_eur, 0) <> coalesce(items_total, 0)) AS subtotal_mismatch,
        count(*) FILTER (coalesce(totals.grand_total_eur, 0)
            <> coalesce(list_sum([totals.subtotal_eur, totals.shipping_eur, totals.tax_eur]), 0))
            AS grand_total_mismatch
    FROM shop_orders LEFT JOIN (SELECT order_id, sum(revenue) AS items_total FROM sold GROUP BY 1) USING (order_id)
)
SELECT *, if(metric_value = 0, 'pass', 'fail') AS status
FROM (UNPIVOT metrics ON COLUMNS(*) INTO NAME check_name VALUE metric_value)"""
