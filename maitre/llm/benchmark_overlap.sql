WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), places AS MATERIALIZED (
    SELECT text_id, is_item, item_id, place, list(word) OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT text_id, is_item, item_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
), windows AS (
    SELECT DISTINCT item_id, ahead AS passage, len(ahead) AS size
    FROM places
    WHERE is_item AND (len(ahead) = 10 OR place = 0)
), passages AS (
    SELECT text_id, place, ahead[1:size] AS passage
    FROM places JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT text_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT text_id, item_id, unnest(range(place, place + size)) AS hit
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY text_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.text_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_id)
WHERE NOT is_item
