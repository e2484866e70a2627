"""DuckDB SQL reference implementations of some reports in `jobs`. Intended for tests, not for running at scale."""

BENCHMARK_OVERLAP = r"""
WITH all_texts AS (
    SELECT 'document' AS side, row_number() OVER () AS number, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, number, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM all_texts
), following AS MATERIALIZED (
    SELECT side, number, id, start,
        list(word) OVER (PARTITION BY side, number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT side, number, id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded)
), item_windows AS (
    SELECT id AS item_id, len(words) AS size, words AS phrase
    FROM following WHERE side = 'item' AND (len(words) = 10 OR start = 1)
), document_windows AS (
    SELECT number, start, words[:size] AS phrase
    FROM following JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words) WHERE side = 'document'
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT number, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (number) WHERE side = 'document'
"""

BOILERPLATE_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS number, dense_rank() OVER (ORDER BY doc_id, coalesce(text, '')) AS document, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT number, document, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY number, doc_id
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
