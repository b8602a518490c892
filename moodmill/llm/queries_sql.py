"""DuckDB reference SQL for the corpus queries that have an exact expected result."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark),
worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1), lambda i: array_to_string(words[i:i + 12], ' '))) AS run
    FROM worded WHERE is_item AND len(words) > 0),
placed AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE NOT is_item),
following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed),
runs AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS run
    FROM following, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM runs JOIN windows USING (size, run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found ON id = found.doc_id WHERE NOT is_item
"""
