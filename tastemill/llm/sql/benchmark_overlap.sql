WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width,
           unnest([{'first': i, 'phrase': array_to_string(words[i:i + width - 1], ' ')}
                   FOR i IN range(1, len(words) - width + 2)], recursive := true)
    FROM worded, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, len(list_distinct(flatten(list(range(d.first, d.first + d.width))))) AS n_hit,
           list_sort(list(DISTINCT i.id::VARCHAR)) AS items
    FROM runs d JOIN runs i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
    GROUP BY d.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
