WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, width, unnest(range(len(words) - width + 1)) AS item_start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE item_id IS NULL
), hits AS (
    SELECT DISTINCT doc_id, item_id, start - item_start AS shift, unnest(range(start, start + width)) AS word,
        start - dense_rank() OVER (PARTITION BY doc_id, item_id, start - item_start ORDER BY start) AS run
    FROM doc_windows JOIN item_windows USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids, max(length) AS longest_match
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, item_id, shift, run) AS length FROM hits)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN found USING (doc_id)
WHERE item_id IS NULL
