"""DuckDB reference queries that the tests use to verify the Spark search jobs."""

from millrace.plans.shop.sql import UPDATED_PRODUCTS


def _term_counts_sql(key: str, texts: str, source: str) -> str:
    return rf"""
    SELECT CASE WHEN length(token) > 3
            THEN regexp_replace(regexp_replace(token, 'ies$', 'y'), '([^su])s$', '\1') ELSE token END AS term,
        {key}, count(*) AS term_count
    FROM (
        SELECT {key}, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{Nd}}]+')) AS token
        FROM (SELECT {key}, unnest({texts}) AS text FROM {source})
    )
    WHERE token NOT IN ('a', 'an', 'and', 'for', 'in', 'of', 'on', 'or', 'the', 'to', 'with') GROUP BY 1, 2"""


PRODUCT_TEXTS = "[name, description] || coalesce(tags, [])"
TERM_INDEX = _term_counts_sql("sku", PRODUCT_TEXTS, "shop_products")


def _bm25_scores_sql(searches: str) -> str:
    return f"""
    WITH entries AS (
        SELECT *, sum(term_count) OVER (PARTITION BY sku) AS size, count(*) OVER (PARTITION BY term) AS holders,
            (SELECT count(*) FROM shop_products) AS products, sum(term_count) OVER () AS all_terms
        FROM ({TERM_INDEX})
    )
    SELECT search_id, sku, sum(ln(1 + (products - holders + 0.5) / (holders + 0.5)) * 2.2 * e.term_count
        / (e.term_count + 1.2 * (0.25 + 0.75 * size / (all_terms / products)))) AS score
    FROM entries e JOIN ({_term_counts_sql("search_id", "[search_text]", searches)}) USING (term) GROUP BY 1, 2"""


RANKED_PRODUCTS = f"""
SELECT sku, name, score, row_number() OVER (ORDER BY score DESC, sku) AS "position"
FROM ({_bm25_scores_sql("(SELECT 0 AS search_id, 'wireless camera' AS search_text)")}) JOIN shop_products USING (sku)
ORDER BY "position" """

TOP_HITS = f"""
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, sku))::INT AS "position",
    sku, score
FROM ({_bm25_scores_sql("shop_searches")}) QUALIFY "position" <= 10"""

RETAGGED_PRODUCTS = f"""(
SELECT sku, name, description, u.tags FROM shop_products JOIN ({UPDATED_PRODUCTS}) u USING (sku))"""

CHANGED_TERM_COUNTS = f"""
SELECT term, sku, coalesce(stored.term_count, 0) AS old_count, coalesce(fresh.term_count, 0) AS new_count
FROM ({TERM_INDEX}) stored FULL JOIN ({_term_counts_sql("sku", PRODUCT_TEXTS, RETAGGED_PRODUCTS)}) fresh USING (term, sku)
WHERE old_count <> new_count"""
