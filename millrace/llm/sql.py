"""DuckDB reference queries that give the tests expected results for operations expressible in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT TRUE AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT FALSE, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id::VARCHAR AS item_id, words, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS gram
    FROM items
), grams AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS gram
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM split WHERE NOT is_item)
), hits AS (
    SELECT id, item_id, unnest(range(first, first + size)) AS word FROM grams JOIN windows USING (gram)
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
"""
