-- The words of each document that lie in a window of a benchmark item.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[start:start + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM texts WHERE doc_id IS NULL)
    WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
