WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, size, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT id, words, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0)
), stretches AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word FROM stretches JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
