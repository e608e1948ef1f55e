WITH texts AS (
    SELECT 'document' AS side, doc_id::VARCHAR AS id, text FROM documents
    UNION ALL
    SELECT 'item', coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), passages AS (
    SELECT side, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest(list_transform(
            range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')
        )) AS passage
    FROM worded JOIN widths ON side = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM passages d JOIN passages i ON d.passage = i.passage AND d.side = 'document' AND i.side = 'item'
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY id
)
SELECT id::BIGINT AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items, sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE side = 'document'
